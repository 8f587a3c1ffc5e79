"""Small test campaigns. All customers, offers and malformed rows are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolens.plans.campaign import Campaign
from promolens.sources.schemas import INPUTS

OFFERS = [
    ("bogo", "bogo", 5, 5, 5.0, ["web", "email", "mobile", "social"]),
    ("disc", "discount", 10, 2, 7.0, ["web", "email"]),
    ("inf3", "informational", 0, 0, 3.0, ["email", "social"]),
    ("inf4", "informational", 0, 0, 4.0, ["email", "mobile"]),
]

# Validity windows of a few hours make expiry, overlaps and timestamp ties common in a short random log.
SHORT_OFFERS = [
    ("same-a", "bogo", 5, 5, 0.25, ["web", "web", "Email"]),
    ("same-b", "discount", 2, 2, 0.4, ["mobile", None, "sms"]),
    ("ad-long", "informational", 0, 0, 0.23, ["email"]),
    ("ad-short", "informational", 0, 0, 0.1, ["social", "web"]),
    ("ad-ß'now", "informational", 0, 0, 0.0, ["social"]),
    ("unsent", "discount", 9, 3, 2.0, []),
]

_EVENT_NAMES = {"R": "offer received", "V": "offer viewed", "C": "offer completed"}


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_campaign(spark: SparkSession, **tables: list) -> Campaign:
    tables.setdefault("offers", OFFERS)

    def load_table(name: str) -> DataFrame:
        return make_dataframe(spark, tables.get(name, []), INPUTS[name])

    return Campaign(spark, load_table, reuse_timeline=True)


def write_inputs(
    spark: SparkSession, folder: Path, tables: dict, extension="parquet"
) -> str:
    for name, schema in INPUTS.items():
        rows = tables.get(name, [])
        path = str(folder / f"{name}.{extension}")
        if extension == "parquet":
            pq.write_table(_to_arrow_table(rows, schema), path)
        elif name in tables:
            make_dataframe(spark, rows, schema).write.json(path)
    return str(folder)


def event(person, code: str, hour, payload_value, load_day: int = 0) -> tuple:
    if code == "T":
        return person, "transaction", hour, {"amount": str(payload_value)}, load_day
    payload_key = "offer_id" if code == "C" else "offer id"
    return person, _EVENT_NAMES[code], hour, {payload_key: payload_value}, load_day


def parse_scenario(person: str, scenario: str, load_day: int = 0) -> list[tuple]:
    """Events from 'R 0 bogo; V 6 bogo; C 12 bogo; T 12 15': received, viewed, completed, bought."""
    steps = (step.split() for step in scenario.split(";"))
    return [
        event(person, code, int(hour), payload_value, load_day)
        for code, hour, payload_value in steps
    ]


def member(person: str) -> tuple:
    return person, 40, "F", 50000.0, 20230101


def make_random_log(seed: int, customers: int, busiest: int = 1500) -> list[tuple]:
    """Generate an unordered random event log, heavily skewed toward one customer."""
    rng = random.Random(seed)
    offer_ids = [offer[0] for offer in SHORT_OFFERS[:-1]] + ["unlisted"]
    events = []
    for i in range(customers):
        customer_offers = (
            offer_ids if i == 0 else rng.sample(offer_ids, rng.randint(1, 4))
        )
        max_hour = 40 if i == 0 else rng.choice([3, 10, 30])
        for _ in range(busiest if i == 0 else rng.randint(1, 50)):
            code = rng.choice("RRRVVVCTTT")
            amount = rng.choice([-3, 0, 2, 5, 5, round(rng.uniform(1, 60), 2)])
            payload_value = amount if code == "T" else rng.choice(customer_offers)
            hour = rng.randint(-3, max_hour)
            load_day = rng.randint(0, 34)
            events.append(event(f"p{i}", code, hour, payload_value, load_day))
    events += [
        event("p0", "T", 7, rng.choice([1, 4, 70]), rng.randint(0, 34))
        for _ in range(120)
    ]
    rng.shuffle(events)
    return events


def make_dirty_campaign() -> dict[str, list]:
    """Generate a random campaign with nulls, duplicates, unknown IDs and invalid values throughout."""
    rng = random.Random(5)
    edge_case_ids = ["", " padded ", 'comma, "quote"', "line\nbreak", "P1"]
    events = make_random_log(seed=5, customers=80, busiest=600)
    for person in edge_case_ids:
        events += parse_scenario(
            person, "T 0 3; R 1 same-a; V 2 same-a; C 3 same-a; T 3 8"
        )
    events += [
        event("p1", "T", 2, raw_amount)
        for raw_amount in ["n/a", "NaN", "12,50", " 4", "1e3", "", "7\n"]
    ]
    events += [
        event(None, "R", 1, "same-a"),
        event("p1", "V", None, "same-a"),
        event("p1", "R", 1, ""),
        event("p1", "R", 1, None),
        ("p1", None, 1, {"offer id": "same-a"}, 0),
        ("p1", "OFFER VIEWED", 1, {"offer id": "same-a", "note": "é"}, 0),
        ("p1", "transaction ", 1, {"amount": "5"}, 0),
        ("p1", "transaction", 2, {"amount": "6", "offer_id": "same-b"}, 0),
        (
            "p1",
            "offer received",
            2,
            {"offer_id": "", "offer id": "same-b", "amount": "1"},
            0,
        ),
        ("p1", "offer received", 3, None, 0),
        ("p1", "offer received", 3, {}, 0),
    ]
    profiles = [
        (
            person,
            rng.choice([118, rng.randint(18, 90), rng.randint(18, 90)]),
            rng.choice(["F", "F", "M", "M", "O", None, "f", ""]),
            rng.choice(
                [None, math.nan, 35000.0, 70000.0, 1000.0 * rng.randint(15, 120)]
            ),
            rng.choice(
                [None, 0, 20230229, 99999999, 20240531, 20230601, 20220601, 20221201]
            ),
        )
        for person in [f"p{i}" for i in [*range(70), *range(80, 85)]]
        + edge_case_ids[:-1]
    ] + [("only-x", 33, "X", 20000.0, 20190101)]
    requests = [
        (
            request_id,
            rng.choice(
                ["customer_id"] * 3 + ["new_customer"] * 4 + [None, "Customer_ID"]
            ),
            rng.choice(
                ["p0", "p0", "p1", "p75", "p82", None, "", f"p{rng.randint(0, 99)}"]
            ),
            *rng.choice(
                [
                    (None, None, None, None),
                    (math.nan, None, None, None),
                    (118.0, 40000.0, "M", 20240810),
                    (25.0, 90000.0, "x", 20240601),
                    (25.0, math.nan, "F", 20240601),
                    (25.0, 90000.0, "F", 20240631),
                ]
            ),
        )
        for request_id in range(120)
    ]
    return {
        "offers": SHORT_OFFERS,
        "profiles": profiles,
        "offer_events": events + events[:40],
        "offer_requests": requests + requests[:10],
    }


def make_campaign_with_known_effects(customers: int = 1500) -> dict[str, list]:
    """Generate a campaign with known age and income effects.

    Customers under 50 tend to complete 'twin-young' and the rest 'twin-old'. Spend rises with income.
    """
    rng = random.Random(11)
    offers = [
        ("twin-young", "bogo", 2, 2, 5.0, ["web"]),
        ("twin-old", "discount", 2, 1, 5.0, ["email"]),
        ("rare", "discount", 50, 1, 5.0, ["email"]),
    ]
    profiles, events = [], []
    for i in range(customers):
        person = f"c{i}"
        age = rng.randint(18, 80)
        income = 1000.0 * rng.randint(20, 120)
        profiles.append(
            (person, age, rng.choice("FMO"), income, 20230100 + rng.randint(1, 28))
        )
        events.append(
            event(person, "T", 0, round(income / 10000 * rng.uniform(0.9, 1.1), 2))
        )
        completion_probs = {
            "twin-young": 0.9 if age < 50 else 0.1,
            "twin-old": 0.05 if age < 50 else 0.5,
        }
        if i < 10:
            completion_probs |= {"rare": 1.0, "unlisted": 1.0}
        # Randomize the send order so that a customer's history does not leak which offer was sent.
        for hour, (offer, probability) in zip(
            rng.sample([10, 200, 400, 600], 4), completion_probs.items()
        ):
            events += parse_scenario(person, f"R {hour} {offer}; V {hour + 1} {offer}")
            if rng.random() < probability:
                spend = round((8 + income / 8000) * rng.uniform(0.95, 1.05), 2)
                events += parse_scenario(
                    person, f"C {hour + 2} {offer}; T {hour + 2} {spend}"
                )
    requests = [
        (1, "customer_id", "c20", None, None, None, None),
        (1, "customer_id", "c20", None, None, None, None),
        (2, "new_customer", None, 25.0, 60000.0, "F", 20240701),
        (3, "new_customer", None, 70.0, 60000.0, "M", 20240701),
        (4, "new_customer", None, None, None, None, None),
        (5, "customer_id", "stranger", None, None, None, None),
        (6, "new_customer", None, 25.0, 60000.0, "F", None),
    ]
    return {
        "offers": offers,
        "profiles": profiles,
        "offer_events": events,
        "offer_requests": requests,
    }

import json
import re

from promolens.plans import ingest
from promolens.queries import preparation
from promolens.sources.json_lines import read_lines
from promolens.sources.schemas import PROFILES, RAW_LINES
from promolens.sources.tables import SavedTable, VersionStore, read_input
from tests.campaigns import make_dataframe
from tests.comparisons import assert_same_rows

VALID_LINE = (
    '{"person": "p", "event": "transaction", "time": 7, "value": {"amount": 2.5}}'
)
OVERSIZED_FIELDS = [
    f'"x": {"1" * 1200}',
    f'"{"k" * 60_000}": 0',
    f'"x": {"[" * 1100}{"]" * 1100}',
]

# Synthetic test lines, most of them intentionally malformed or invalid.
EVENT_LINES = [
    VALID_LINE,
    f" \t{VALID_LINE}\r\n",
    *(
        VALID_LINE + suffix
        for suffix in [
            " x",
            VALID_LINE,
            ",",
            "," + VALID_LINE,
            "]",
            "}",
            ",1]",
            " // note",
        ]
    ),
    *[
        "",
        " ",
        "null",
        "4711",
        "[]",
        f"[{VALID_LINE}]",
        '"text"',
        "{}",
        VALID_LINE[:-1],
        "\f" + VALID_LINE,
    ],
    VALID_LINE.replace('"', "'"),
    VALID_LINE.replace("person", "Person"),
    VALID_LINE.replace("person", "p\\u0065rson"),
    VALID_LINE.replace("}}", '}, "device": {"notes": [1, {"x": null}]}}'),
    *(
        VALID_LINE.replace("2.5", f"2.5, {field}") + suffix
        for field in OVERSIZED_FIELDS
        for suffix in ["", " x"]
    ),
    *(
        VALID_LINE.replace("{", f"{{{field}, ", 1)
        for field in [*OVERSIZED_FIELDS, f'{OVERSIZED_FIELDS[0]}, "y": NaN']
    ),
    VALID_LINE.replace("7", "7" * 1200),
    *(
        VALID_LINE.replace('"p"', person)
        for person in ["9", "null", '""', '" \\u00e9\\n"', '"a\tb"']
    ),
    *(
        VALID_LINE.replace("7", hour)
        for hour in ["7.0", "7e0", '"7"', "07", "-7", "true", "NaN"]
    ),
    *(VALID_LINE.replace("7", str(hour)) for hour in [2**63 - 1, 2**63, -(2**63)]),
    *(
        VALID_LINE.replace("2.5", amount)
        for amount in [
            '"2.50"',
            '"1e3"',
            '"n/a"',
            "1e3",
            "-4",
            "true",
            "null",
            "[1]",
            "1" * 45,
        ]
    ),
    *(
        VALID_LINE.replace('{"amount": 2.5}', value)
        for value in [
            "{}",
            "[]",
            "null",
            '"none"',
            '{"offer id": "a"}',
            '{"offer_id": "a", "offer id": "b"}',
            '{"offer_id": "", "offer id": "b"}',
            '{"offer_id": 5, "offer id": "b"}',
            '{"Offer_id": "a", "AMOUNT": 1}',
        ]
    ),
]


def _parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def _expected_event(line):
    if (record := _parse_json_object(line)) is None:
        return "malformed", *[None] * 5
    person, name, hour, value = map(record.get, ["person", "event", "time", "value"])
    if not (
        type(person) is type(name) is str and _is_long(hour) and type(value) is dict
    ):
        return "invalid", *[None] * 5
    candidate_ids = [value.get(key) for key in ("offer_id", "offer id")]
    offer_id = next((x for x in candidate_ids if type(x) is str and x), None)
    amount = value.get("amount")
    is_decimal_string = type(amount) is str and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", amount
    )
    parsed_amount = (
        float(amount) if is_decimal_string or type(amount) in (int, float) else None
    )
    return "ok", person, name, hour, offer_id, parsed_amount


def _expected_profile(line):
    if (record := _parse_json_object(line)) is None:
        return "malformed", *[None] * 5
    fields = [
        record.get(key) for key in ("id", "age", "gender", "income", "became_member_on")
    ]
    person, age, gender, income, became_member_on = fields
    type_checks = [
        type(person) is str,
        _is_long(age),
        gender is None or type(gender) is str,
        income is None or type(income) in (int, float),
        became_member_on is None or _is_long(became_member_on),
    ]
    return ("ok", *fields) if all(type_checks) else ("invalid", *[None] * 5)


def _saved(spark, path):
    return spark.read.parquet(VersionStore(spark, str(path)).latest().folder.path)


def test_event_ingestion_matches_strict_json_parser(spark, tmp_path):
    lines = list(enumerate(EVENT_LINES))
    parsed_df = ingest.ingest_event_lines(
        make_dataframe(spark, lines, RAW_LINES), str(tmp_path)
    )
    expected = [(line_id, *_expected_event(line)) for line_id, line in lines]
    assert_same_rows(parsed_df, expected)
    valid_rows = [(row[0], *row[2:]) for row in expected if row[1] == "ok"]
    quarantined_rows = [
        (row[0], row[1], EVENT_LINES[row[0]]) for row in expected if row[1] != "ok"
    ]
    assert_same_rows(_saved(spark, tmp_path / "events"), valid_rows)
    assert_same_rows(_saved(spark, tmp_path / "quarantine"), quarantined_rows)


def test_sample_ingestion_matches_strict_json_parser(spark, sample_folder):
    for table, query, expected in [
        ("event_lines", preparation.ingest_event_lines, _expected_event),
        ("profile_lines", preparation.ingest_profile_lines, _expected_profile),
    ]:
        lines = read_input(spark, sample_folder, table).collect()
        assert_same_rows(
            query(spark, sample_folder), [(n, *expected(line)) for n, line in lines]
        )


def test_lines_are_numbered_sequentially_across_files_and_splits(
    spark, tmp_path, sql_settings
):
    lines = [f"line {i}" if i % 7 else "" for i in range(3000)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:500]) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(lines[500:]) + "\n")
    sql_settings({"spark.sql.files.maxPartitionBytes": "2k"})
    assert_same_rows(read_lines(spark, str(tmp_path)), enumerate(lines))


def test_upsert_uses_last_valid_line_and_is_idempotent(spark, tmp_path):
    stored = [
        (person, 30, "F", 1000.0, 20200101) for person in ("kept", "same", "changed")
    ]
    unchanged_fields = {
        "age": 30,
        "gender": "F",
        "income": 1000,
        "became_member_on": 20200101,
    }
    records = [
        {"id": "same", **unchanged_fields, "age": 99},
        {"id": "same", **unchanged_fields},
        {"id": "changed", "age": 31},
        {"id": "changed", "age": "forty"},
        {"id": "new", "age": 118, "gender": None},
    ]
    lines_df = make_dataframe(
        spark, list(enumerate([*map(json.dumps, records), "{"])), RAW_LINES
    )
    merged = [
        *stored[:2],
        ("changed", 31, None, None, None),
        ("new", 118, None, None, None),
    ]
    changes = ["unchanged", "unchanged", "updated", "inserted"]

    first_df = ingest.upsert_profiles(
        lines_df, str(tmp_path), make_dataframe(spark, stored, PROFILES)
    )
    assert_same_rows(first_df, [(*row, change) for row, change in zip(merged, changes)])
    rerun_df = ingest.upsert_profiles(lines_df, str(tmp_path))
    assert_same_rows(rerun_df, [(*row, "unchanged") for row in merged])
    assert_same_rows(SavedTable(spark, f"{tmp_path}/profiles", PROFILES).read(), merged)
    quarantine_df = _saved(spark, tmp_path / "quarantine").select("line_id", "status")
    assert_same_rows(quarantine_df, [(3, "invalid"), (5, "malformed")])


def test_split_event_log_accounts_for_all_input_rows(spark, odd_folder, tmp_path):
    events_df = preparation.split_event_log(spark, odd_folder, str(tmp_path))
    valid_count = events_df.selectExpr("sum(copies)").first()[0]
    quarantined_count = _saved(spark, tmp_path / "quarantine").count()
    assert quarantined_count > 0
    assert (
        valid_count + quarantined_count
        == read_input(spark, odd_folder, "offer_events").count()
    )
    assert len(list(tmp_path.glob("events/*/kind=*"))) == 4

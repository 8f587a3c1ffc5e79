"""Parse, validate and deduplicate raw log rows into the four event kinds used for attribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from promolens.functions.expressions import aliased_columns
from promolens.functions.payloads import parse_plain_decimal, coalesce_offer_id

# Maps the event names logged by the app to event kinds.
OFFER_EVENT_KINDS = {
    "offer received": "receipt",
    "offer viewed": "view",
    "offer completed": "completion",
}
PURCHASE_EVENT = "transaction"
KINDS = [*OFFER_EVENT_KINDS.values(), "purchase"]
EVENT_COLUMNS = ["kind", "person", "offer_id", "time", "amount"]
EVENTS_SCHEMA = (
    "kind STRING, person STRING, offer_id STRING, time BIGINT, amount DOUBLE"
)

_IS_OFFER_EVENT = f"event IN {tuple(OFFER_EVENT_KINDS)}"
_IS_PURCHASE = f"event = '{PURCHASE_EVENT}'"
_OFFER_EVENT_KIND = "CASE event {} END".format(
    " ".join(
        f"WHEN '{event}' THEN '{kind}'" for event, kind in OFFER_EVENT_KINDS.items()
    )
)
_REJECTION_REASON = f"""
    CASE WHEN person IS NULL THEN 'missing_person'
         WHEN time IS NULL THEN 'missing_time'
         WHEN {_IS_OFFER_EVENT} THEN if(offer_id IS NULL, 'missing_offer', NULL)
         WHEN {_IS_PURCHASE} THEN if(amount IS NULL, 'missing_amount', NULL)
         ELSE 'unknown_event'
    END
"""


def parse_payloads(log_df: DataFrame) -> DataFrame:
    """Add ``offer_id`` and ``amount`` columns parsed from the ``value`` map."""
    return log_df.select(
        "*",
        *aliased_columns(
            offer_id=coalesce_offer_id("value['offer_id']", "value['offer id']"),
            amount=parse_plain_decimal("value['amount']"),
        ),
    )


def _filter_by_payload_field(parsed_df: DataFrame, field: str) -> DataFrame:
    """Return the rows where the parsed payload ``field`` is not null.

    Spark would inline the parsing into a plain filter and evaluate it before any downstream customer
    filter. The generator blocks that pushdown, so parsing runs once, on rows passing those filters.
    """
    exploded_df = parsed_df.withColumn(field, explode(array(field)))
    return exploded_df.filter(f"{field} IS NOT NULL")


def get_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return valid events labelled with their ``kind``, including duplicates.

    Offer events and purchases are separate union branches, so a query that needs only one scans
    the log once, with the event name predicate pushed down to the file scan.
    """
    non_null_df = parsed_df.filter("person IS NOT NULL AND time IS NOT NULL")
    offer_events_df = _filter_by_payload_field(
        non_null_df.filter(_IS_OFFER_EVENT), "offer_id"
    ).selectExpr(
        f"{_OFFER_EVENT_KIND} AS kind",
        "person",
        "offer_id",
        "time",
        "double(NULL) AS amount",
    )
    purchases_df = _filter_by_payload_field(
        non_null_df.filter(_IS_PURCHASE), "amount"
    ).selectExpr(
        "'purchase' AS kind", "person", "string(NULL) AS offer_id", "time", "amount"
    )
    return offer_events_df.unionByName(purchases_df)


def get_invalid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the raw log rows that :func:`get_valid_events` rejects, with a ``reason`` column."""
    return (
        parsed_df.selectExpr("*", f"{_REJECTION_REASON} AS reason")
        .filter("reason IS NOT NULL")
        .drop("offer_id", "amount")
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate offer events, recording each event's row count in ``copies``.

    All purchases are kept because a redelivery is indistinguishable from a second identical purchase.
    """
    offer_events_df = (
        events_df.filter("kind != 'purchase'")
        .groupBy(*EVENT_COLUMNS)
        .agg(*aliased_columns(copies="count(*)"))
    )
    purchases_df = events_df.filter("kind = 'purchase'").selectExpr(
        *EVENT_COLUMNS, "1L AS copies"
    )
    return offer_events_df.unionByName(purchases_df)

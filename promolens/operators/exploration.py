"""Profile the raw tables: summary statistics, category counts and customer timelines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import DoubleType, NumericType

from promolens.functions.expressions import aliased_columns, nan_to_null
from promolens.functions.frames import combine_aggregates, union_all
from promolens.functions.skew import join_group_summary, prefilter, repeat_rows
from promolens.operators.catalogue import IS_ADVERT, OFFER_TERMS, Catalogue
from promolens.operators.events import PURCHASE_EVENT

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 10

# Sort order of a customer's events within an hour; unknown event names sort last.
_EVENT_ORDER = ("offer received", "offer viewed", PURCHASE_EVENT, "offer completed")


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in one pass, returning type, table size, null count and sum per column.

    NaN counts as null. ``total`` is null for a column that is not numeric or has no values.
    """
    return union_all(_describe_table(name, df) for name, df in tables.items())


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    agg_exprs = {"n_rows": "count(*)"}
    stack_entries = []
    for index, field in enumerate(fields):
        value_expr = f"`{field.name}`"
        if isinstance(field.dataType, DoubleType):
            value_expr = nan_to_null(value_expr)
        numeric_expr = value_expr if isinstance(field.dataType, NumericType) else "NULL"
        agg_exprs[f"nulls_{index}"] = f"count_if({value_expr} IS NULL)"
        agg_exprs[f"total_{index}"] = f"sum(double({numeric_expr}))"
        stack_entries.append(
            f"'{field.name}', '{field.dataType.simpleString()}', nulls_{index}, total_{index}"
        )
    return df.agg(*aliased_columns(**agg_exprs)).selectExpr(
        f"'{name}' AS table_name",
        "n_rows",
        f"{len(fields)} AS n_cols",
        f"stack({len(fields)}, {', '.join(stack_entries)}) AS (column_name, data_type, n_null, total)",
    )


def preview_tables(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Sample rows from each table as JSON, ordering by hash to keep the sample deterministic."""
    samples = []
    for name, df in tables.items():
        json_df = df.select(
            *aliased_columns(table_name=f"'{name}'", row_json="to_json(struct(*))")
        )
        samples.append(
            json_df.orderBy(xxhash64("row_json"), "row_json").limit(num_rows)
        )
    return union_all(samples)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts per column, including nulls, with each value's share of non-null rows."""
    counts_df = (
        df.unpivot([], list(columns), "field", "category")
        .groupBy("field", "category")
        .agg(
            *aliased_columns(n="count(*)", known="if(category IS NULL, NULL, count(*))")
        )
    )
    totals_df = broadcast(
        counts_df.groupBy("field").agg(*aliased_columns(total="sum(known)"))
    )
    return counts_df.join(totals_df, "field").selectExpr(
        "field", "category", "n", "known / total AS share"
    )


def input_ranges(
    offers_df: DataFrame, profiles_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Compute input min/max values to help spot invalid dates or advertisements with rewards."""
    return combine_aggregates(
        profiles_df.agg(
            *aliased_columns(
                first_joined="min(became_member_on)",
                last_joined="max(became_member_on)",
            )
        ),
        log_df.agg(*aliased_columns(first_hour="min(time)", last_hour="max(time)")),
        offers_df.agg(
            *aliased_columns(
                max_channels="max(array_size(channels))",
                max_informational_reward=f"max(reward) FILTER (WHERE {IS_ADVERT})",
            )
        ),
    )


def compute_grouped_histograms(
    df: DataFrame, variables: Sequence[str], by: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms per variable and group, each over its own range.

    Empty bins are included, and the last bin includes its upper edge. A group with one distinct
    value uses a range of width 1 centred on that value.
    """
    group_keys = ["variable", by]
    values_df = (
        df.selectExpr(
            by, *[f"{nan_to_null(f'double({name})')} AS {name}" for name in variables]
        )
        .unpivot(by, list(variables), "variable", "value")
        .filter(f"{by} IS NOT NULL AND value IS NOT NULL")
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*group_keys).agg(
        *aliased_columns(low=f"min(value) - {padding}", high=f"max(value) + {padding}")
    )
    bin_counts = ", ".join(f"count_if(bin = {index})" for index in range(num_bins))
    return (
        join_group_summary(values_df, ranges_df, group_keys)
        .selectExpr(
            "*",
            f"least(floor({num_bins} * (value - low) / (high - low)), {num_bins - 1}) AS bin",
        )
        .groupBy(*group_keys, "low", "high")
        .agg(*aliased_columns(counts=f"array({bin_counts})"))
        .selectExpr("*", "posexplode(counts) AS (bin, n)")
        .selectExpr(
            *group_keys,
            "bin",
            f"low + bin * (high - low) / {num_bins} AS lo",
            f"low + (bin + 1) * (high - low) / {num_bins} AS hi",
            "n",
        )
    )


def control_group_size(profiles_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return exact counts of recipients, buyers and members, and of those never sent an offer."""
    activity_df = log_df.filter(
        f"person IS NOT NULL AND event IN ('offer received', '{PURCHASE_EVENT}')"
    ).selectExpr(
        "person",
        f"event != '{PURCHASE_EVENT}' AS offered",
        f"event = '{PURCHASE_EVENT}' AS bought",
        "false AS member",
    )
    members_df = profiles_df.selectExpr(
        "id AS person", "false AS offered", "false AS bought", "true AS member"
    )
    return (
        activity_df.unionByName(members_df)
        .groupBy("person")
        .agg(
            *aliased_columns(
                offered="max(offered)", bought="max(bought)", member="max(member)"
            )
        )
        .agg(
            *aliased_columns(
                recipients="count_if(offered)",
                buyers="count_if(bought)",
                members="count_if(member)",
                buyers_never_offered="count_if(bought AND NOT offered)",
                members_never_offered="count_if(member AND NOT offered)",
            )
        )
    )


def offer_event_counts(parsed_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count log rows by offer and event name, covering both spellings of the offer ID key."""
    counts_df = (
        parsed_df.filter("offer_id IS NOT NULL AND event IS NOT NULL")
        .groupBy("offer_id", "event")
        .agg(*aliased_columns(n="count(*)"))
    )
    return catalogue.attach(counts_df, ["offer_type"]).select(
        "offer_id", "event", "offer_type", "n"
    )


def events_with_offer_terms(parsed_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the full outer join of events and offers, with each row's source in ``side``.

    A native full join would shuffle the log on the low-cardinality offer ID. A left join unioned
    with the unmatched offers gives the same rows without shuffling the log.
    """
    events_df = parsed_df.select("person", "event", "time", "offer_id", "amount")
    enriched_df = catalogue.attach(
        events_df, [*OFFER_TERMS, "'both' AS side"]
    ).selectExpr(
        *events_df.columns, *OFFER_TERMS, "coalesce(side, 'event_only') AS side"
    )
    unmatched_offers_df = catalogue.offers.selectExpr(
        "id AS offer_id", *OFFER_TERMS, "'offer_only' AS side"
    ).join(events_df.select("offer_id").distinct(), "offer_id", "left_anti")
    return union_all([enriched_df, unmatched_offers_df])


def customer_timelines(
    parsed_df: DataFrame, customers_df: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return all log rows for the given customers, numbered chronologically from 1 in ``seq``.

    Rows are numbered within each hour, then offset by the row count of earlier hours, so sorting
    one customer's history is spread across tasks. A small customer list also prefilters the scan.
    """
    customer_ids_df = customers_df.select("person").distinct()
    events_df = prefilter(
        parsed_df.select("person", "time", "event", "offer_id", "amount"),
        customer_ids_df,
    )
    cumulative_window = (
        "PARTITION BY person ORDER BY time NULLS LAST ROWS UNBOUNDED PRECEDING"
    )
    hour_offsets_df = (
        events_df.groupBy("person", "time")
        .agg(*aliased_columns(size="count(*)"))
        .join(customer_ids_df, "person", "left_semi")
        .selectExpr(
            "person",
            "struct(time) AS hour",
            f"sum(size) OVER ({cumulative_window}) - size AS skipped",
        )
    )
    hour_window = f"""
        PARTITION BY person, hour
        ORDER BY nullif(array_position(array{_EVENT_ORDER}, event), 0) NULLS LAST,
                 event NULLS LAST, offer_id NULLS LAST, amount NULLS LAST
        ROWS UNBOUNDED PRECEDING
    """
    distinct_events_df = (
        events_df.groupBy(*events_df.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr("*", "struct(time) AS hour")
        .join(hour_offsets_df, ["person", "hour"])
        .selectExpr(
            *events_df.columns,
            "copies",
            f"skipped + sum(copies) OVER ({hour_window}) - copies AS skipped",
        )
    )
    return catalogue.attach(
        repeat_rows(distinct_events_df, "copies"), ["offer_type"]
    ).selectExpr(
        "person",
        "skipped + copy + 1 AS seq",
        "time",
        "event",
        "offer_id",
        "offer_type",
        "amount",
    )

"""Training data for the spend models, with high-spend outliers trimmed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from promolens.functions.quantiles import exact_quantile
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES, fill_zero_exprs
from promolens.operators.profiles import PROFILE_ATTRIBUTES
from promolens.settings import TRIM_QUANTILE
from promolens.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def materialize_spend_inputs(features_df: DataFrame) -> DataFrame:
    """Materialize the columns that :func:`offer_spend_rows` reads.

    ``success`` and ``amount`` are kept for all rows; keys and features only for successful ones.
    """
    details_sql = (
        f"if(success = 1, struct({', '.join([*RECEIPT_KEY, *FEATURES])}), NULL)"
    )
    materialized_df = materialize(
        features_df.selectExpr("success", "amount", f"{details_sql} AS details")
    )
    return materialized_df.select("success", "amount", "details.*")


def offer_spend_rows(
    features_df: DataFrame,
    quantile: float = TRIM_QUANTILE,
    among_successes: bool = False,
) -> DataFrame:
    """Return successful receipts with an amount below the quantile, and their twelve features.

    The quantile is computed over all receipts, including the zero amounts of uncompleted ones,
    unless ``among_successes`` is set. ``features_df`` is scanned several times.
    """
    successful_df = features_df.filter("success = 1")
    cutoff = exact_quantile(
        successful_df if among_successes else features_df, "amount", quantile
    )
    return (
        successful_df.withColumn("cutoff", lit(cutoff).cast("double"))
        .filter("amount < cutoff")
        .selectExpr(*RECEIPT_KEY, "amount", "cutoff", *fill_zero_exprs(FEATURES))
    )


def baseline_spend_rows(
    history_df: DataFrame, profiles_df: DataFrame, quantile: float = TRIM_QUANTILE
) -> DataFrame:
    """Return members whose mean organic purchase is below the quantile of all members' means."""
    buyers_df = history_df.filter("purchases > 0").select(
        "person", "purchases", "amount"
    )
    members_df = materialize(
        buyers_df.join(profiles_df.withColumnRenamed("id", "person"), "person")
    )
    cutoff = exact_quantile(members_df, "amount", quantile)
    return (
        members_df.withColumn("cutoff", lit(cutoff).cast("double"))
        .filter(f"cutoff - amount > {_ROUNDING_TOLERANCE}")
        .selectExpr(
            "person",
            "purchases",
            "amount",
            "cutoff",
            *fill_zero_exprs(PROFILE_ATTRIBUTES),
        )
    )

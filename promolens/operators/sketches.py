"""Approximate aggregates from mergeable sketches, for when exact results aren't worth a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.functions.expressions import (
    HOURS_PER_WEEK,
    aliased_columns,
    period_index,
)
from promolens.functions.quantiles import SKETCH_ACCURACY

# 2^14 registers give a relative standard error of about 0.8%.
REACH_PRECISION = 14
PERCENTILES = (50, 75, 90, 95, 99)


def approx_offer_reach(
    events: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Estimate distinct customers per offer, week and event kind.

    HyperLogLog sketches are built once at the finest grain, then merged into rollups for 'all'
    offers and 'all' weeks. Merging a sketch with itself drops its insertion history, so the
    estimate is independent of row order.
    """
    base_sketches = (
        events.filter("kind != 'purchase'")
        .groupBy(
            "offer_id",
            *aliased_columns(week=period_index("time", HOURS_PER_WEEK)),
            "kind",
        )
        .agg(
            *aliased_columns(
                n="count(*)", sketch=f"hll_sketch_agg(xxhash64(person), {precision})"
            )
        )
    )
    return (
        base_sketches.selectExpr("*", "explode(array(offer_id, 'all')) AS scope")
        .selectExpr("*", "explode(array(string(week), 'all')) AS span")
        .groupBy("scope", "span", "kind")
        .agg(*aliased_columns(n_events="sum(n)", merged="hll_union_agg(sketch)"))
        .selectExpr(
            "* EXCEPT (merged)",
            "hll_sketch_estimate(hll_union(merged, merged)) AS customers",
        )
    )


def approx_spend_cutoffs(
    features: DataFrame,
    organic_purchases: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate spend percentiles for all receipts, each offer's successes and organic purchases."""
    by_offer = features.selectExpr(
        "explode(array('all_receipts', if(success = 1, offer_id, NULL))) AS scope",
        "amount",
    ).filter("scope IS NOT NULL")
    percentiles_sql = ", ".join(map(str, percentiles))
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    return (
        by_offer.unionByName(
            organic_purchases.selectExpr("'organic' AS scope", "amount")
        )
        .groupBy("scope")
        .agg(
            *aliased_columns(
                n="count(*)",
                cutoffs=f"percentile_approx(amount, array({fractions_sql}), {SKETCH_ACCURACY})",
            )
        )
        .selectExpr("*", f"posexplode(array({percentiles_sql})) AS (position, pct)")
        .selectExpr("scope", "pct", "n", "cutoffs[position] AS cutoff")
    )

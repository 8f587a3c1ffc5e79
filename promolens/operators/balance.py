"""Covariate balance checks. Comparing lift across offers assumes their recipients are similar."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from promolens.functions.density import kernel_density
from promolens.functions.expressions import aliased_columns
from promolens.operators.catalogue import Catalogue
from promolens.operators.segments import explode_by_segment

COVARIATES = (
    "age",
    "income",
    "gender_f",
    "avg_purch_amt_prior",
    "freq_purch_prior",
    "percent_view_prior",
    "percent_comp_prior",
)

# Dollar range for spend density plots; the long tail would otherwise flatten the curves.
SPEND_RANGE = (0.0, 50.0)
PLOT_RANGES = {"amount": SPEND_RANGE, "avg_purch_amt_prior": SPEND_RANGE}

_MANY_OFFERS_THRESHOLD = 3


def _unpivot_features(features_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    numeric_df = features_df.selectExpr(
        "offer_id", *[f"double({name}) AS {name}" for name in variables]
    )
    return numeric_df.unpivot("offer_id", list(variables), "variable", "value")


def covariate_density_by_offer(
    features_df: DataFrame,
    variables: Sequence[str] = (*COVARIATES, "amount"),
    ranges: Mapping[str, tuple[float, float]] = PLOT_RANGES,
) -> DataFrame:
    """Estimate the density of each variable among each offer's recipients."""

    def build_bound_expr(bound_index: int) -> str:
        map_entries = ", ".join(
            f"'{name}', double({bounds[bound_index]})"
            for name, bounds in ranges.items()
        )
        return f"map({map_entries})[variable]" if ranges else "double(NULL)"

    values_df = _unpivot_features(features_df, variables).select(
        "*",
        *aliased_columns(clip_low=build_bound_expr(0), clip_high=build_bound_expr(1)),
    )
    return kernel_density(values_df, ["variable", "offer_id"])


def spend_density_by_segment(
    features_df: DataFrame, spend_range: tuple[float, float] = SPEND_RANGE
) -> DataFrame:
    """Estimate the density of spend per send, including zeros, by customer segment and offer."""
    low, high = spend_range
    values_df = explode_by_segment(features_df).select(
        "segment",
        "offer_id",
        *aliased_columns(
            value="amount", clip_low=f"double({low})", clip_high=f"double({high})"
        ),
    )
    return kernel_density(values_df, ["segment", "offer_id"])


def treatment_balance(
    features_df: DataFrame, variables: Sequence[str] = COVARIATES
) -> DataFrame:
    """Compute standardised mean differences between each offer's recipients and all others.

    Per-offer moments are computed in one pass, then pooled for the one-vs-rest comparison. Zero
    variance is detected by comparing min and max, which is not affected by floating-point error.
    """
    offer_stats_df = (
        _unpivot_features(features_df, variables)
        .groupBy("variable", "offer_id")
        .agg(
            *aliased_columns(
                n="count(value)",
                offer_mean="avg(value)",
                squares="if(min(value) < max(value), var_pop(value) * count(value), 0D)",
                low="min(value)",
                high="max(value)",
            )
        )
        .selectExpr(
            "*", "offer_mean - avg(offer_mean) OVER (PARTITION BY variable) AS shift"
        )
    )
    window_prefix = "PARTITION BY variable ORDER BY offer_id ROWS BETWEEN"
    preceding_window = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following_window = f"OVER ({window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"

    def sum_other_offers(expr: str) -> str:
        return f"(coalesce(sum({expr}) {preceding_window}, 0) + coalesce(sum({expr}) {following_window}, 0))"

    one_vs_rest_df = offer_stats_df.select(
        "*",
        *aliased_columns(
            rest_n=sum_other_offers("n"),
            rest_mean=f"try_divide({sum_other_offers('n * offer_mean')}, {sum_other_offers('n')})",
            rest_shift=sum_other_offers("n * shift"),
            rest_squares=sum_other_offers("squares + n * shift * shift"),
            rest_low=f"least(min(low) {preceding_window}, min(low) {following_window})",
            rest_high=f"greatest(max(high) {preceding_window}, max(high) {following_window})",
        ),
    )
    rest_sum_squares = (
        "if(rest_low < rest_high, rest_squares - rest_shift * rest_shift / rest_n, 0D)"
    )
    pooled_stddev = f"sqrt((squares / (n - 1) + greatest({rest_sum_squares}, 0D) / (rest_n - 1)) / 2)"
    return one_vs_rest_df.selectExpr(
        "variable",
        "offer_id",
        "n",
        "offer_mean",
        "rest_mean",
        f"""if(n >= 2 AND rest_n >= 2, try_divide(offer_mean - rest_mean, {pooled_stddev}), NULL)
            AS std_diff""",
    )


def offer_overlap(timeline_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute response rates by offer and the customer's number of other active offers at receipt.

    Reports and models assume receipts are independent, which holds if these rates are roughly equal.
    ``others_held`` is capped at 3, so that bucket includes all higher counts. Offers missing from
    the catalogue have no validity period and are excluded.
    """
    boundary_hours = "array(time_rec, floor(time_rec + duration_h) + 1)"
    active_count = (
        "sum(if(expiry = 1, -1, 1)) OVER (PARTITION BY person ORDER BY moment)"
    )
    return (
        catalogue.attach(timeline_df.filter("is_receipt"), ["duration_h"])
        .filter("duration_h >= 0")
        .selectExpr("*", f"posexplode({boundary_hours}) AS (expiry, moment)")
        .selectExpr(
            "*",
            f"int(least({active_count} - 1, {_MANY_OFFERS_THRESHOLD})) AS others_held",
        )
        .filter("expiry = 0")
        .groupBy("offer_id", "others_held")
        .agg(
            *aliased_columns(
                receipts="count(*)",
                view_rate="count(time_view) / count(*)",
                success_rate="count(time_comp) / count(*)",
            )
        )
    )

"""Two-component Gaussian mixture model of each offer's spend: low and high spenders."""

import math
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from promolens.functions.expressions import json_literal, aliased_columns, ratio_or_zero
from promolens.functions.skew import join_group_summary

MIN_AMOUNTS = 30
MIN_DEVIATION = 0.1
EM_STEPS = 300

_BINS_PER_SCALE = 2048
_COMPONENTS_TYPE = (
    "MAP<STRING, ARRAY<STRUCT<weight: DOUBLE, mean_amount: DOUBLE, deviation: DOUBLE>>>"
)


def _build_histograms(amounts_df: DataFrame) -> DataFrame:
    """Build a histogram per offer, with the count, mean and variance of up to about 4,000 bins.

    Bin edges are evenly spaced on both a linear and a log scale, which keeps the resolution high
    for large amounts as well as for small amounts in a long-tailed distribution.
    """
    ranges_df = (
        amounts_df.groupBy("offer_id")
        .agg(*aliased_columns(n="count(*)", low="min(amount)", high="max(amount)"))
        .filter(f"n >= {MIN_AMOUNTS}")
    )
    linear_position = ratio_or_zero("amount - low", "high - low")
    log_position = ratio_or_zero("ln(amount / low)", "ln(high / low)")
    bin_index = f"floor({_BINS_PER_SCALE} * {linear_position}) + floor({_BINS_PER_SCALE} * {log_position})"
    return (
        join_group_summary(amounts_df, ranges_df, ["offer_id"])
        .groupBy("offer_id", *aliased_columns(bin=bin_index))
        .agg(*aliased_columns(moments="array(count(*), avg(amount), var_pop(amount))"))
    )


def _fit_histogram(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> list[dict]:
    """Run expectation-maximisation on ascending bins, initialised with a median split."""
    lower_half_counts = np.clip(
        counts.sum() // 2 - (np.cumsum(counts) - counts), 0, counts
    )
    soft_counts = np.array([lower_half_counts, counts - lower_half_counts])
    for _ in range(EM_STEPS):
        mass = np.maximum(soft_counts.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        mu = (soft_counts * means).sum(axis=1, keepdims=True) / mass
        sq_deviations = (means - mu) ** 2 + variances
        sigma_sq = np.maximum(
            (soft_counts * sq_deviations).sum(axis=1, keepdims=True) / mass,
            MIN_DEVIATION**2,
        )
        log_prob = np.log(mass) - (np.log(sigma_sq) + sq_deviations / sigma_sq) / 2
        soft_counts = counts * np.exp(log_prob - np.logaddexp(*log_prob))
    return [
        {"weight": weight, "mean_amount": mean, "deviation": math.sqrt(variance)}
        for mean, weight, variance in sorted(
            np.hstack([mu, mass / mass.sum(), sigma_sq]).tolist()
        )
    ]


def _log_density_sql(component: str) -> str:
    z_score = f"((amount - {component}.mean_amount) / {component}.deviation)"
    peak_density = (
        f"{component}.weight / ({component}.deviation * {math.sqrt(2 * math.pi)}D)"
    )
    return f"ln(greatest({peak_density}, 1e-300)) - {z_score} * {z_score} / 2"


def spend_mixture_by_offer(spend_df: DataFrame) -> DataFrame:
    """Return two components and the mean log-likelihood per offer with enough positive amounts.

    Spark aggregates the amounts into a fine-grained histogram of bounded size. EM iterates on that
    instead of scanning the rows hundreds of times, and a final pass computes the exact likelihood.
    """
    amounts_df = spend_df.filter("amount > 0").select("offer_id", "amount")
    bins_by_offer = groupby(
        sorted(_build_histograms(amounts_df).collect()), key=lambda row: row.offer_id
    )
    mixtures = {
        offer_id: _fit_histogram(*np.array([row.moments for row in bins]).T)
        for offer_id, bins in bins_by_offer
    }
    components_sql = f"{json_literal(mixtures, _COMPONENTS_TYPE)}[offer_id]"
    return (
        amounts_df.selectExpr("*", f"{components_sql} AS parts")
        .filter("parts IS NOT NULL")
        .select(
            "offer_id",
            *aliased_columns(
                low=_log_density_sql("parts[0]"), high=_log_density_sql("parts[1]")
            ),
        )
        .groupBy("offer_id")
        .agg(
            *aliased_columns(
                n="count(*)",
                log_likelihood="avg(greatest(low, high) + log1p(exp(-abs(low - high))))",
            )
        )
        .selectExpr("*", f"posexplode({components_sql}) AS (component, part)")
        .select("offer_id", "component", "n", "part.*", "log_likelihood")
    )

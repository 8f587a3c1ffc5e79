"""Offer lift relative to viewers' prior spend.

Almost every member receives offers, so there is no control group. These metrics compare
customers with their own history and measure association, not causation.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from promolens.functions.expressions import (
    HOURS_PER_WEEK,
    aliased_columns,
    period_index,
    uniform_draw,
)
from promolens.functions.frames import rank_offers
from promolens.functions.skew import repartition_by_hash
from promolens.operators.segments import explode_by_segment
from promolens.settings import HORIZON_HOURS, SEED

MIN_COMPLETERS = 30
BOOTSTRAP_DRAWS = 500
BOOTSTRAP_BLOCKS = 2048
_Z_95 = 1.96

_NET_AMOUNT = "if(success = 1, amount - reward, NULL)"
# Prior spend is averaged over all viewers, except completers with a net amount of exactly 0.
_PRIOR_AVG_AMOUNT = (
    f"if(time_view IS NOT NULL AND NOT {_NET_AMOUNT} <=> 0, avg_purch_amt_prior, NULL)"
)


def _lift(
    features: DataFrame, group_cols: Sequence[str] = (), **extra_metrics: str
) -> DataFrame:
    metrics = {
        "receipts": "count(*)",
        "exposed": "count(time_view)",
        "successes": "sum(success)",
        "prob_comp": "avg(success)",
        "net_amt": f"avg({_NET_AMOUNT})",
        "prior_amt": f"avg({_PRIOR_AVG_AMOUNT})",
        "expected_uplift": f"avg(success) * (avg({_NET_AMOUNT}) - avg({_PRIOR_AVG_AMOUNT}))",
    }
    aggregated = features.groupBy(*group_cols, "offer_id").agg(
        *aliased_columns(**metrics, **extra_metrics)
    )
    ranked = rank_offers(
        aggregated, "lift_rank", "expected_uplift DESC NULLS LAST", group_cols
    )
    return ranked.select(*group_cols, "offer_id", *metrics, "lift_rank", *extra_metrics)


def offer_lift(features: DataFrame) -> DataFrame:
    """Rank offers by completion rate times (net spend on completion minus prior mean spend)."""
    return _lift(features)


def lift_by_segment(features: DataFrame) -> DataFrame:
    """Rank offers by lift within each customer segment."""
    return _lift(explode_by_segment(features), ["segment"])


def lift_by_send_week(
    features: DataFrame, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Rank offers by lift per send week; ``still_open`` counts sends that may yet be completed."""
    weekly = features.selectExpr(
        "*", f"{period_index('time_rec', HOURS_PER_WEEK)} AS send_week"
    )
    still_open = f"count_if(success = 0 AND time_rec + duration_h > {horizon_hours})"
    return _lift(weekly, ["send_week"], still_open=still_open)


def offer_lift_deltas(features: DataFrame) -> DataFrame:
    """Compare viewers' purchase rate, spend and hours between purchases with their own history."""
    prior_buyer = "time_view IS NOT NULL AND num_purch_prior > 0"
    rates = {
        "view_rate": "count(time_view) / count(*)",
        "comp_rate": "try_divide(sum(success), count(time_view))",
        "prior_buy_rate": f"try_divide(count_if({prior_buyer}), count(time_view))",
        "prior_freq": f"avg(if({prior_buyer}, freq_purch_prior, NULL))",
        "new_freq": f"avg(if({prior_buyer}, time_comp / (num_purch_prior + 1), NULL))",
    }
    return (
        features.groupBy("offer_id")
        .agg(
            *aliased_columns(
                **rates,
                net_amt=f"avg({_NET_AMOUNT})",
                prior_amt=f"avg({_PRIOR_AVG_AMOUNT})",
            )
        )
        .selectExpr(
            "offer_id",
            *rates,
            "comp_rate - prior_buy_rate AS lift_comp",
            "try_divide(net_amt - prior_amt, prior_amt) AS incre_amt",
            "try_divide(new_freq - prior_freq, prior_freq) AS incre_freq",
        )
    )


def _poisson_weight(uniform_expr: str) -> str:
    """Return a SQL expression that maps a uniform draw to a Poisson count with mean 1."""
    thresholds = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))
    cases = " ".join(
        f"WHEN {uniform_expr} < {p}D THEN {k}" for k, p in enumerate(thresholds)
    )
    return f"CASE {cases} ELSE {len(thresholds)} END"


def lift_standard_errors(
    features: DataFrame,
    num_draws: int = BOOTSTRAP_DRAWS,
    num_blocks: int = BOOTSTRAP_BLOCKS,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each offer's expected uplift.

    Resampling is clustered by customer, since one customer's receipts are not independent.
    Customers are hashed into random blocks and pre-aggregated; resampling the blocks with Poisson
    weights gives the same variance at a cost that does not grow with the data. Draw 0 is the
    original sample.
    """
    agg_exprs = {
        "receipts": "count(*)",
        "successes": "sum(success)",
        "net": f"sum({_NET_AMOUNT})",
        "priors": f"count({_PRIOR_AVG_AMOUNT})",
        "prior": f"sum({_PRIOR_AVG_AMOUNT})",
        "completers": "max(success)",
    }
    per_block = (
        features.groupBy("person", "offer_id")
        .agg(*aliased_columns(**agg_exprs))
        .groupBy(
            "offer_id",
            *aliased_columns(block=f"pmod(xxhash64(person, {seed}), {num_blocks})"),
        )
        .agg(*aliased_columns(**{name: f"sum({name})" for name in agg_exprs}))
    )
    uplift = """
        try_divide(successes, receipts) * (try_divide(net, successes) - try_divide(prior, priors))
    """
    per_draw = (
        repartition_by_hash(per_block, "block")
        .selectExpr("*", f"explode(sequence(0, {num_draws})) AS draw")
        .selectExpr("*", f"{uniform_draw(['block', 'draw'], seed)} AS chance")
        .selectExpr("*", f"if(draw = 0, 1, {_poisson_weight('chance')}) AS weight")
        .groupBy("offer_id", "draw")
        .agg(*aliased_columns(**{name: f"sum(weight * {name})" for name in agg_exprs}))
        .selectExpr("offer_id", "draw", "completers", f"{uplift} AS uplift")
    )
    completers = "max(completers) FILTER (WHERE draw = 0)"
    uplift_stddev = "stddev_samp(uplift) FILTER (WHERE draw > 0)"
    return (
        per_draw.groupBy("offer_id")
        .agg(
            *aliased_columns(
                expected_uplift="max(uplift) FILTER (WHERE draw = 0)",
                completers=completers,
                std_error=f"if({completers} >= {MIN_COMPLETERS}, {uplift_stddev}, NULL)",
            )
        )
        .selectExpr(
            "*",
            f"expected_uplift - {_Z_95} * std_error AS lower_bound",
            f"expected_uplift + {_Z_95} * std_error AS upper_bound",
        )
    )

"""Recommend offers by expected net revenue uplift, from any source of scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import rank_offers, union_all
from promolens.operators.catalogue import Catalogue
from promolens.operators.profiles import GENDER_FLAGS
from promolens.settings import TOP_OFFERS

_INCOME_BAND = "CASE WHEN income < 35000 THEN 'low' WHEN income >= 70000 THEN 'high' ELSE 'mid' END"
_ROUNDING_TOLERANCE = 1e-9


def net_uplift(scores: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Subtract each offer's minimum spend from the predicted incremental spend ``uplift_rev``."""
    return catalogue.attach(scores, ["difficulty"], "inner").selectExpr(
        "*", "uplift_rev - difficulty AS net_uplift"
    )


def _rank_candidates(candidates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    scored = candidates.selectExpr("*", "net_uplift * probability AS expected_uplift")
    return rank_offers(
        scored, "offer_rank", "expected_uplift DESC NULLS LAST", key_cols
    )


def _top_offer_condition(limit: int) -> str:
    return f"offer_rank <= {limit} AND expected_uplift >= 0"


def select_top_offers(
    candidates: DataFrame, key_cols: Sequence[str], limit: int = TOP_OFFERS
) -> DataFrame:
    """Return the top offers per key by ``net_uplift * probability``, excluding expected losses.

    Losses are filtered out after ranking: an earlier filter would be pushed down into the scoring
    step and evaluate every model twice.
    """
    return _rank_candidates(candidates, key_cols).filter(_top_offer_condition(limit))


def mark_top_offers(
    candidates: DataFrame, key_cols: Sequence[str], limit: int = TOP_OFFERS
) -> DataFrame:
    """Return all candidates, with ``offer_rank`` only on those :func:`select_top_offers` keeps."""
    rank = expr(f"if({_top_offer_condition(limit)}, offer_rank, NULL)")
    return _rank_candidates(candidates, key_cols).withColumn("offer_rank", rank)


def recommend_default(
    routed_requests: DataFrame, lift: DataFrame, limit: int = TOP_OFFERS
) -> DataFrame:
    """Recommend the offers with the highest overall lift for requests without profile details."""
    top_offers = lift.filter(
        f"lift_rank <= {limit} AND expected_uplift IS NOT NULL"
    ).selectExpr(
        """collect_list(struct(lift_rank AS offer_rank, offer_id, prob_comp AS probability,
                               net_amt - prior_amt AS net_uplift, expected_uplift))"""
    )
    return (
        routed_requests.filter("route = 'default'")
        .select("request_id", top_offers.scalar().alias("best"))
        .selectExpr("request_id", "inline(best)")
    )


def recommend_by_group_means(
    profiles: DataFrame,
    features: DataFrame,
    offer_spend_rows: DataFrame,
    baseline_spend_rows: DataFrame,
    catalogue: Catalogue,
    limit: int = TOP_OFFERS,
) -> DataFrame:
    """Recommend offers from each gender and income cohort's mean response, without fitted models.

    Offers are ranked once per cohort (at most twelve), then broadcast joined to the members.
    """
    members = profiles.selectExpr(
        "id AS person",
        f"concat_ws('/', {', '.join(GENDER_FLAGS)}, {_INCOME_BAND}) AS cohort",
    )
    observations = union_all(
        [
            features.select("person", "offer_id", "success"),
            offer_spend_rows.selectExpr("person", "offer_id", "amount AS spend"),
            baseline_spend_rows.selectExpr("person", "amount AS usual_spend"),
        ]
    )
    cohort_means = (
        observations.join(members, "person")
        .groupBy("cohort", "offer_id")
        .agg(
            *aliased_columns(
                probability="avg(success)", spend="avg(spend)", usual="avg(usual_spend)"
            )
        )
        .selectExpr("*", "spend - max(usual) OVER (PARTITION BY cohort) AS uplift_rev")
    )
    candidates = net_uplift(cohort_means, catalogue).selectExpr(
        "cohort",
        "offer_id",
        "probability",
        f"if(abs(net_uplift) <= {_ROUNDING_TOLERANCE}, 0D, net_uplift) AS net_uplift",
    )
    top_offers = broadcast(select_top_offers(candidates, ["cohort"], limit))
    return members.join(top_offers, "cohort").select(
        "person",
        "offer_rank",
        "offer_id",
        "probability",
        "net_uplift",
        "expected_uplift",
    )


def send_plan_forecast(
    recommendations: DataFrame, profiles: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Forecast sends, completions, reward cost and uplift per offer.

    Assumes each member is sent their top-ranked offer. Members without a recommendation are counted
    under the offer 'none', computed as the total member count minus one for each send.
    """
    sends = recommendations.filter("offer_rank = 1").selectExpr(
        """stack(2, offer_id, 1, probability, expected_uplift, 'none', -1, 0D, 0D)
           AS (offer_id, members, probability, expected_uplift)"""
    )
    member_total = profiles.selectExpr(
        "'none' AS offer_id", "0L AS reward", "count(*) AS members"
    )
    completions = "coalesce(sum(probability), 0)"
    return (
        union_all(
            [
                sends,
                member_total,
                catalogue.offers.selectExpr("id AS offer_id", "reward"),
            ]
        )
        .groupBy("offer_id")
        .agg(
            *aliased_columns(
                reward="max(reward)",
                sends="coalesce(sum(members), 0)",
                expected_completions=completions,
                expected_reward_cost=f"{completions} * max(reward)",
                expected_uplift="coalesce(sum(expected_uplift), 0)",
            )
        )
    )

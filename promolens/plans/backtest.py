"""Backtest the recommender: train on earlier events and evaluate on later sends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promolens.functions.expressions import aliased_columns
from promolens.models.scoring import score_offers
from promolens.models.store import ModelStore
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.recommend import mark_top_offers
from promolens.plans.campaign import Campaign
from promolens.plans.train import UNTUNED, TrainingSettings, train_models
from promolens.settings import BACKTEST_HOUR, SCORING_DATE
from promolens.sources.tables import save_table

_PREDICTIONS = [
    "probability",
    "offer_spend",
    "net_uplift",
    "expected_uplift",
    "offer_rank",
]


def outcomes_by_rank(sends: DataFrame) -> DataFrame:
    """Compare predicted and observed completion rate and spend on completion by ``offer_rank``.

    Sends that were not recommended have a null rank. Sends of offers without a model are grouped
    separately (``scored`` is false), so predicted and observed metrics cover the same sends.
    """
    return sends.groupBy(
        "offer_rank", *aliased_columns(scored="probability IS NOT NULL")
    ).agg(
        *aliased_columns(
            sends="count(*)",
            predicted_rate="avg(probability)",
            observed_rate="avg(success)",
            predicted_spend="avg(offer_spend) FILTER (WHERE success = 1)",
            observed_spend="avg(amount) FILTER (WHERE success = 1)",
        )
    )


def with_predictions(sends: DataFrame, ranked_offers: DataFrame) -> DataFrame:
    """Left join each send to the predictions in ``ranked_offers`` for its customer and offer.

    Using the offer as a second join key would make Spark reshuffle every scored pair. It is matched
    with a non-equi condition instead, so the join reuses the existing partitioning by customer.
    """
    predictions = ranked_offers.selectExpr(
        "person AS member", "offer_id AS offer", *_PREDICTIONS
    )
    join_condition = expr("person = member AND array_contains(array(offer), offer_id)")
    return sends.join(predictions.hint("merge"), join_condition, "left").drop(
        "member", "offer"
    )


def backtest_recommendations(
    campaign: Campaign,
    output_folder: str,
    split_hour: int = BACKTEST_HOUR,
    settings: TrainingSettings = UNTUNED,
) -> tuple[DataFrame, DataFrame]:
    """Save and return ``sends`` (receipts at or after ``split_hour``) and ``outcomes_by_rank``.

    Attribution, features and models use only events before the split. Each later send gets its
    outcome from the full log and the predictions for its customer and offer. Predictions are null
    if the offer had no spend model yet, and ``offer_rank`` is set only if it was recommended.
    """
    train_campaign = campaign.before(split_hour)
    training = train_models(train_campaign, settings, evaluate=False)
    ModelStore(campaign.spark, f"{output_folder}/models").save(
        training.models, training.searches
    )

    member_features = train_campaign.customer_features(
        train_campaign.tenure_date or SCORING_DATE, split_hour
    )
    scores = score_offers(
        member_features, "person", training.models, train_campaign.catalogue
    )
    holdout = campaign.features.filter(f"time_rec >= {split_hour}")
    outcomes = holdout.select(*RECEIPT_KEY, "success", "amount")
    sends = with_predictions(outcomes, mark_top_offers(scores, ["person"]))
    sends = save_table(sends, f"{output_folder}/sends")
    return sends, save_table(
        outcomes_by_rank(sends), f"{output_folder}/outcomes_by_rank"
    )

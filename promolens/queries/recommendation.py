"""Queries that score customers and recommend offers."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.skew import repartition_by_hash
from promolens.models import scoring
from promolens.models.store import (
    BASELINE_SPEND,
    COMPLETION,
    OFFER_SPEND,
    ROLES,
    ModelSet,
    ModelStore,
)
from promolens.operators import recommend, requests
from promolens.operators.lift import offer_lift
from promolens.plans import serve
from promolens.plans.campaign import Campaign
from promolens.plans.train import UNTUNED, TrainingSettings, train_models
from promolens.settings import HORIZON_HOURS, SCORING_DATE
from promolens.sources.scratch import new_scratch_path


def _route_campaign_requests(campaign: Campaign) -> DataFrame:
    members = campaign.table("profiles").selectExpr("id AS person")
    return requests.route_requests(campaign.table("offer_requests"), members)


def _load_or_train_models(
    spark: SparkSession,
    campaign: Campaign,
    models_folder: str | None,
    roles: Collection[str],
) -> ModelSet:
    """Load models from ``models_folder``; if it is None, train and save default models first."""
    if models_folder is None:
        models_folder = new_scratch_path(spark, "models")
        models = train_models(campaign, roles=roles, evaluate=False).models
        ModelStore(spark, models_folder).save(models)
    return ModelStore(spark, models_folder).load()


def _recommend_top_offers(
    spark: SparkSession, campaign: Campaign, models_folder: str | None
) -> DataFrame:
    models = _load_or_train_models(spark, campaign, models_folder, ROLES)
    return scoring.recommend(
        campaign.customer_features(), "person", models, campaign.catalogue
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return offer event counts and mean organic spend per customer, with or without a profile."""
    return Campaign.read(spark, folder).history


def customer_features(
    spark: SparkSession,
    folder: str,
    scoring_date: date = SCORING_DATE,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Compute each member's twelve features as of the scoring date, using their full history."""
    return Campaign.read(spark, folder).customer_features(scoring_date, horizon_hours)


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving route or rejection reason for each request."""
    return _route_campaign_requests(Campaign.read(spark, folder)).select(
        "request_id", "route", "reason"
    )


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected requests with their original fields and the rejection reason."""
    return requests.rejected_requests(
        _route_campaign_requests(Campaign.read(spark, folder))
    )


def request_features(
    spark: SparkSession, folder: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Build the twelve features for each request from an existing or new customer."""
    campaign = Campaign.read(spark, folder)
    members = campaign.customer_features(scoring_date)
    routed_requests = requests.route_requests(campaign.table("offer_requests"), members)
    return requests.request_features(routed_requests, scoring_date)


def score_completion(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Predict each member's completion probability for every offer that has been sent."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    models = _load_or_train_models(spark, campaign, models_folder, [COMPLETION])
    scores = scoring.score_completion(
        repartition_by_hash(campaign.customer_features(), "person"), models
    )
    return scores.select("person", "offer_id", "probability")


def score_spend_uplift(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Predict spend uplift over the no-offer baseline for each member and offer."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    models = _load_or_train_models(
        spark, campaign, models_folder, [OFFER_SPEND, BASELINE_SPEND]
    )
    scores = scoring.score_spend_uplift(
        repartition_by_hash(campaign.customer_features(), "person"), models
    )
    return scores.select(
        "person", "offer_id", "offer_spend", "baseline_spend", "uplift_rev"
    )


def recommend_all_customers(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Recommend up to three offers per member, ranked by expected net revenue uplift."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    return _recommend_top_offers(spark, campaign, models_folder).select(
        "person",
        "offer_rank",
        "offer_id",
        "difficulty",
        "probability",
        "uplift_rev",
        "net_uplift",
        "expected_uplift",
    )


def send_plan_forecast(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Forecast sends, completions, reward cost and uplift by offer for members' top offers."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    return recommend.send_plan_forecast(
        _recommend_top_offers(spark, campaign, models_folder),
        campaign.table("profiles"),
        campaign.catalogue,
    )


def recommend_default(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top three offers by overall lift for requests without customer details."""
    campaign = Campaign.read(spark, folder)
    return recommend.recommend_default(
        _route_campaign_requests(campaign), offer_lift(campaign.features)
    )


def recommend_by_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three offers per member using gender and income segment means, not models."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    return recommend.recommend_by_group_means(
        campaign.clean_profiles,
        campaign.stored_features,
        campaign.offer_spend_rows,
        campaign.baseline_spend_rows,
        campaign.catalogue,
    )


def recommend_offers(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    scoring_date: date = SCORING_DATE,
    models_folder: str | None = None,
    settings: TrainingSettings = UNTUNED,
) -> DataFrame:
    """Save the prepared tables and serve every request using saved or newly trained models."""
    output_folder = output_folder or new_scratch_path(spark, "recommendations")
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    tables_folder, models_folder = serve.deploy(
        campaign, output_folder, settings, models_folder
    )
    return serve.recommend_offers(
        campaign.table("offer_requests"),
        tables_folder,
        models_folder,
        output_folder,
        scoring_date,
    )

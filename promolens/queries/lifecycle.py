"""Queries for incremental study updates, model releases, backtesting and drift monitoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.models import drift
from promolens.models.candidates import Candidate
from promolens.operators.requests import request_features, route_requests
from promolens.plans import backtest, release
from promolens.plans.campaign import Campaign
from promolens.plans.train import UNTUNED, TrainingSettings
from promolens.plans.update import SavedStudy
from promolens.settings import BACKTEST_HOUR, HORIZON_HOURS, SCORING_DATE
from promolens.sources.scratch import materialize, new_scratch_path


def update_campaign_study(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save the study, ingest raw event and profile lines, and return the changes per offer."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    study = SavedStudy(spark, output_folder or new_scratch_path(spark, "study"))
    study.begin(campaign)
    return study.apply(campaign.table("event_lines"), campaign.table("profile_lines"))


def release_tuned_models(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    classifiers: Sequence[Candidate] = (),
    regressors: Sequence[Candidate] = (),
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Run one full grid search per model, save the best models and serve the requests with them."""
    return release.release_tuned_models(
        Campaign.read(spark, folder, reuse_timeline=True),
        output_folder or new_scratch_path(spark, "release"),
        release.build_full_search_settings(classifiers, regressors),
        scoring_date,
    )


def backtest_recommendations(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    split_hour: int = BACKTEST_HOUR,
    settings: TrainingSettings = UNTUNED,
) -> DataFrame:
    """Train on data up to ``split_hour``; return predicted and actual outcomes for later sends."""
    campaign = Campaign.read(spark, folder)
    output_folder = output_folder or new_scratch_path(spark, "backtest")
    sends, _ = backtest.backtest_recommendations(
        campaign, output_folder, split_hour, settings
    )
    return sends.drop("offer_spend")


def feature_drift(
    spark: SparkSession,
    folder: str,
    scoring_date: date = SCORING_DATE,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Measure drift in member and request features relative to the training data."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    members = materialize(campaign.customer_features(scoring_date, horizon_hours))
    routed = route_requests(campaign.table("offer_requests"), members)
    requests = materialize(request_features(routed, scoring_date))
    by_route = {
        route: requests.filter(f"route = '{route}'") for route in ("existing", "new")
    }
    return drift.feature_drift(campaign.features, {"members": members, **by_route})

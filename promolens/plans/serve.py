"""Serve recommendation requests from saved tables and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.frames import union_all
from promolens.models.scoring import recommend
from promolens.models.store import ModelSet, ModelStore
from promolens.operators.recommend import recommend_default
from promolens.operators.requests import (
    rejected_requests,
    request_features,
    route_requests,
)
from promolens.plans.campaign import Campaign, CampaignTables, SavedCampaign
from promolens.plans.prepare import save_tables
from promolens.plans.train import UNTUNED, TrainingSettings, train_models
from promolens.settings import HORIZON_HOURS, SCORING_DATE
from promolens.sources.schemas import OFFER_REQUESTS
from promolens.sources.scratch import materialize
from promolens.sources.tables import SavedTable

_ANSWER_TYPES = {
    "request_id": "BIGINT",
    "offer_rank": "INT",
    "route": "STRING",
    "offer_id": "STRING",
    "probability": "DOUBLE",
    "offer_spend": "DOUBLE",
    "baseline_spend": "DOUBLE",
    "net_uplift": "DOUBLE",
    "expected_uplift": "DOUBLE",
}
ANSWERS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _ANSWER_TYPES.items()
)
REJECTED_SCHEMA = f"{OFFER_REQUESTS}, reason STRING"


class Recommender:
    """Reusable batch recommender backed by saved member features, the lift table and models."""

    def __init__(
        self,
        tables: CampaignTables,
        models: ModelSet,
        scoring_date: date = SCORING_DATE,
        horizon_hours: int = HORIZON_HOURS,
    ):
        self._catalogue = tables.catalogue
        self._models = models
        self._scoring_date = scoring_date
        self._members = tables.customer_features(scoring_date, horizon_hours)
        self._lift = tables.lift

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        tables_folder: str,
        models_folder: str,
        scoring_date: date = SCORING_DATE,
        horizon_hours: int = HORIZON_HOURS,
    ) -> "Recommender":
        """Load a recommender from the prepared tables and saved models."""
        models = ModelStore(spark, models_folder).load()
        return cls(
            SavedCampaign(spark, tables_folder), models, scoring_date, horizon_hours
        )

    def route(self, requests: DataFrame) -> DataFrame:
        """Route each distinct request and join features for the requested members only."""
        return route_requests(requests, self._members)

    def answer(self, routed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the recommendations (up to three offers per request) and the rejected requests.

        ``routed`` should be the materialized output of :meth:`route`.
        """
        features = request_features(routed, self._scoring_date)
        model_recs = recommend(features, "request_id", self._models, self._catalogue)
        default_recs = recommend_default(routed, self._lift).selectExpr(
            "*", "'default' AS route"
        )
        return union_all(
            [model_recs.select(*_ANSWER_TYPES), default_recs]
        ), rejected_requests(routed)


def deploy(
    campaign: Campaign,
    folder: str,
    settings: TrainingSettings = UNTUNED,
    models_folder: str | None = None,
) -> tuple[str, str]:
    """Save a campaign's tables for serving and return the tables and models folders.

    If ``models_folder`` is omitted, models are trained with ``settings`` and saved next to the
    tables. The CSV files are gzipped because they would otherwise dominate the output size.
    """
    tables_folder = f"{folder}/tables"
    save_tables(campaign, SavedCampaign(campaign.spark, tables_folder, "gzip"))
    if models_folder is None:
        models_folder = f"{folder}/models"
        training = train_models(campaign, settings, evaluate=False)
        ModelStore(campaign.spark, models_folder).save(
            training.models, training.searches
        )
    return tables_folder, models_folder


def get_answers_table(spark: SparkSession, output_folder: str) -> SavedTable:
    """Return the recommendations table written by :func:`recommend_offers`."""
    return SavedTable(spark, f"{output_folder}/recommendations", ANSWERS_SCHEMA)


def recommend_offers(
    requests: DataFrame,
    tables_folder: str,
    models_folder: str,
    output_folder: str,
    scoring_date: date = SCORING_DATE,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Write ``rejected_requests``, then write and return ``recommendations``."""
    spark = requests.sparkSession
    recommender = Recommender.load(
        spark, tables_folder, models_folder, scoring_date, horizon_hours
    )
    recommendations, rejected = recommender.answer(
        materialize(recommender.route(requests))
    )
    SavedTable(spark, f"{output_folder}/rejected_requests", REJECTED_SCHEMA).write(
        rejected
    )
    return get_answers_table(spark, output_folder).write(recommendations)

"""Run the end-to-end campaign study as a resumable job, from raw files to recommendations."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import json_literal, aliased_columns
from promolens.models.store import OFFER_SPEND, ModelStore
from promolens.plans.campaign import SavedCampaign
from promolens.plans.prepare import prepare_campaign_data
from promolens.plans.serve import recommend_offers, get_answers_table
from promolens.plans.train import UNTUNED, TrainingSettings, train_models
from promolens.settings import HORIZON_HOURS, SCORING_DATE
from promolens.sources.schemas import OFFER_LIFT
from promolens.sources.tables import CsvTable, VersionStore, read_input

logger = logging.getLogger(__name__)

_ARGUMENTS_FILE = "arguments.json"


class ArgumentMismatchError(ValueError):
    """Raised when a study is resumed with arguments that differ from those of a saved stage."""


def run_campaign_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: TrainingSettings = UNTUNED,
    scoring_date: date = SCORING_DATE,
    horizon_hours: int = HORIZON_HOURS,
    strict: bool = False,
    extension: str = "json",
) -> DataFrame:
    """Prepare tables, report lift, train models and recommend offers; return a summary per offer.

    Each stage reads upstream outputs from ``output_folder`` and is skipped if its own output is
    complete, so an interrupted run resumes at the first incomplete stage. Arguments are persisted
    per stage. Resuming with different values raises ``ArgumentMismatchError``; use a new output
    folder to change them.
    """
    tables_folder = f"{output_folder}/tables"
    models_folder = f"{output_folder}/models"

    def pin_stage_arguments(stage: str, has_output: bool, **arguments: object) -> None:
        _validate_and_record_arguments(
            VersionStore(spark, f"{output_folder}/arguments/{stage}"),
            has_output,
            arguments,
        )

    has_prepare_output = SavedCampaign(spark, tables_folder).invariants.exists()
    pin_stage_arguments(
        "prepare",
        has_prepare_output,
        input_folder=input_folder.rstrip("/"),
        extension=extension,
    )
    tables = prepare_campaign_data(
        spark, input_folder, tables_folder, strict, extension
    )

    lift_table = CsvTable(spark, f"{output_folder}/offer_lift", OFFER_LIFT)
    lift_df = lift_table.ensure(lambda: tables.lift)

    model_store = ModelStore(spark, models_folder)
    pin_stage_arguments("train", model_store.exists(), **settings.describe())
    if not model_store.exists():
        logger.info("Training the models")
        train_models(tables, settings).save(models_folder)

    answers_table = get_answers_table(spark, output_folder)
    pin_stage_arguments(
        "recommend",
        answers_table.exists(),
        scoring_date=str(scoring_date),
        horizon_hours=horizon_hours,
    )
    if not answers_table.exists():
        logger.info("Answering the requests")
        requests_df = read_input(spark, input_folder, "offer_requests", extension)
        recommend_offers(
            requests_df,
            tables_folder,
            models_folder,
            output_folder,
            scoring_date,
            horizon_hours,
        )
    return _build_summary(lift_df, model_store, answers_table.read())


def _validate_and_record_arguments(
    version_store: VersionStore, has_output: bool, arguments: dict
) -> None:
    saved_arguments = (
        version_store.latest().folder.read_json(_ARGUMENTS_FILE)
        if version_store.finished()
        else {}
    )
    changed_keys = sorted(
        key for key in arguments if arguments[key] != saved_arguments.get(key)
    )
    if changed_keys and has_output:
        raise ArgumentMismatchError(
            f"The saved study was run with other values of {changed_keys}."
        )
    if changed_keys:
        with version_store.publish() as version:
            version.folder.write_json(_ARGUMENTS_FILE, arguments)


def _build_summary(
    lift_df: DataFrame, model_store: ModelStore, answers: DataFrame
) -> DataFrame:
    modelled_offer_ids = [
        entry["scope"]
        for entry in model_store.manifest()
        if entry["role"] == OFFER_SPEND
    ]
    spend_counts_df = (
        model_store.scores()
        .filter(f"role = '{OFFER_SPEND}' AND metric = 'n'")
        .groupBy(*aliased_columns(offer_id="scope"))
        .agg(*aliased_columns(spend_rows="sum(bigint(value))"))
    )
    recommendation_counts_df = answers.groupBy("offer_id").agg(
        *aliased_columns(
            default_picks="count_if(route = 'default')",
            model_picks="count_if(route != 'default')",
        )
    )
    return (
        lift_df.join(spend_counts_df, "offer_id", "left")
        .join(recommendation_counts_df, "offer_id", "left")
        .selectExpr(
            "offer_id",
            "prob_comp",
            "expected_uplift",
            "lift_rank",
            "coalesce(spend_rows, 0) AS spend_rows",
            f"array_contains({json_literal(modelled_offer_ids, 'ARRAY<STRING>')}, offer_id) AS has_model",
            "coalesce(default_picks, 0) AS default_picks",
            "coalesce(model_picks, 0) AS model_picks",
        )
    )

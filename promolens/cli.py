"""Run offer attribution, lift reports, model training and recommendations on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.quality import InvariantViolationError
from promolens.plans.backtest import backtest_recommendations
from promolens.plans.campaign import Campaign, SavedCampaign
from promolens.plans.ingest import ingest_event_lines, upsert_profiles
from promolens.plans.prepare import compute_control_totals, prepare_campaign_data
from promolens.plans.refresh import FunnelStore, StaleFunnelError
from promolens.plans.release import release_tuned_models
from promolens.plans.serve import Recommender, recommend_offers
from promolens.plans.study import ArgumentMismatchError, run_campaign_study
from promolens.plans.train import TrainingSettings, train_models
from promolens.plans.update import SavedStudy
from promolens.queries.directory import all_queries
from promolens.session import build_session
from promolens.settings import BACKTEST_HOUR, HORIZON_HOURS, SCORING_DATE
from promolens.sources.json_lines import read_lines
from promolens.sources.tables import read_input, save_table
from promolens.streaming.deliveries import DeliveryStream
from promolens.streaming.funnel import FunnelStream
from promolens.streaming.intake import DailyOfferActivityStream, EventIngestionStream
from promolens.streaming.recommendations import RecommendationStream

logger = logging.getLogger(__name__)


def _parse_grid_option(text: str) -> tuple[str, list]:
    name, values = text.split("=")
    return name, json.loads(f"[{values}]")


_MAX_DISPLAY_ROWS = 60
_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--lines": {"required": True, "help": "file or folder of raw JSON Lines"},
    "--event-lines": {"required": True, "help": "file or folder of raw event lines"},
    "--profile-lines": {
        "required": True,
        "help": "file or folder of raw profile lines",
    },
    "--inbox": {"required": True, "help": "folder in which deliveries arrive"},
    "--tables": {"required": True, "help": "folder of the prepared tables"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--format": {
        "choices": ["json", "parquet"],
        "default": "json",
        "help": "format of the inputs",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if the log breaks a rule of attribution",
    },
    "--tune": {
        "action": "store_true",
        "help": "choose model settings by cross-validation",
    },
    "--trees": {"type": int, "help": "boosted trees per model"},
    "--depth": {"type": int, "help": "depth of each tree"},
    "--grid": {
        "type": _parse_grid_option,
        "nargs": "+",
        "default": [],
        "metavar": "NAME=A,B",
        "help": "values of boosting parameters to search, such as maxDepth=3,5; implies --tune",
    },
    "--tasks-per-fit": {
        "type": int,
        "help": "tasks per tree fit (default: by the number of rows)",
    },
    "--scoring-date": {
        "type": date.fromisoformat,
        "default": SCORING_DATE,
        "help": "day on which tenure is measured (default: %(default)s)",
    },
    "--horizon-hours": {
        "type": int,
        "default": HORIZON_HOURS,
        "help": "hours that the log covers (default: %(default)s)",
    },
    "--split-hour": {
        "type": int,
        "default": BACKTEST_HOUR,
        "help": "first hour that the models may not see (default: %(default)s)",
    },
    "--through-day": {
        "type": int,
        "help": "last load day to merge (default: the latest)",
    },
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
}

Arguments = argparse.Namespace


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of Parquet inputs."""
    query = all_queries()[args.name]
    query_params = inspect.signature(query).parameters
    if args.models and "models_folder" not in query_params:
        raise SystemExit(f"{args.name} does not use saved models.")
    paths = {"output_folder": args.output, "models_folder": args.models}
    df = query(
        spark, args.input, **{name: paths[name] for name in paths.keys() & query_params}
    )
    return save_table(df, f"{args.output}/result") if args.output else df


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Transform the raw inputs into the four prepared CSV tables."""
    prepared = prepare_campaign_data(
        spark, args.input, args.output, args.strict, args.format
    )
    return compute_control_totals(prepared)


def _training_settings(args: Arguments, always_tune: bool = False) -> TrainingSettings:
    params = {"maxIter": args.trees, "maxDepth": args.depth}
    grid = {
        name: [value] for name, value in params.items() if value is not None
    } | dict(args.grid)
    tune = always_tune or args.tune or bool(args.grid)
    return TrainingSettings.production(tune, grid, args.tasks_per_fit)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save all models from the prepared tables."""
    train_models(SavedCampaign(spark, args.tables), _training_settings(args)).save(
        args.models
    )


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recommend offers for the input requests using prepared tables and saved models."""
    requests_df = read_input(spark, args.input, "offer_requests", args.format)
    return recommend_offers(
        requests_df,
        args.tables,
        args.models,
        args.output,
        args.scoring_date,
        args.horizon_hours,
    )


def _run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume the end-to-end study, from raw inputs to recommendations."""
    return run_campaign_study(
        spark,
        args.input,
        args.output,
        _training_settings(args),
        args.scoring_date,
        args.horizon_hours,
        args.strict,
        args.format,
    )


def _update_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge raw event and profile lines into a saved study initialized from the input."""
    study = SavedStudy(spark, args.output)
    study.begin(Campaign.read(spark, args.input, args.format, reuse_timeline=True))
    return study.apply(
        read_lines(spark, args.event_lines), read_lines(spark, args.profile_lines)
    )


def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune each model by grid search, save the best models and score the input requests."""
    campaign = Campaign.read(spark, args.input, args.format, reuse_timeline=True)
    settings = _training_settings(args, always_tune=True)
    return release_tuned_models(
        campaign, args.output, settings, args.scoring_date, args.horizon_hours
    ).filter("is_best")


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on events before the split hour and evaluate predictions on offers sent later."""
    campaign = Campaign.read(spark, args.input, args.format)
    settings = _training_settings(args)
    _, by_rank_df = backtest_recommendations(
        campaign, args.output, args.split_hour, settings
    )
    return by_rank_df


def _refresh_funnel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new daily event loads into the saved funnel."""
    campaign = Campaign.read(spark, args.input, args.format)
    store = FunnelStore(spark, args.output, campaign.catalogue)
    previous_version = store.version()
    store.merge_days(campaign.table("offer_events"), args.through_day)
    return store.changes_since(previous_version).groupBy("change_type").count()


def _ingest_events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse a batch of raw event lines and quarantine invalid records."""
    return (
        ingest_event_lines(read_lines(spark, args.lines), args.output)
        .groupBy("status")
        .count()
    )


def _upsert_profiles(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a batch of raw profile lines into a stored copy of the input profiles."""
    initial_df = read_input(spark, args.input, "profiles", args.format)
    merged_df = upsert_profiles(read_lines(spark, args.lines), args.output, initial_df)
    return merged_df.groupBy("change_type").count()


def _run_stream(stream: DeliveryStream, args: Arguments) -> None:
    stream.start(args.inbox, args.format, args.every).awaitTermination()


def _stream_intake(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append incoming events to the cleaned events table."""
    stream = EventIngestionStream(spark, args.output)
    _run_stream(stream, args)
    return stream.events()


def _stream_activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain daily counts of incoming offer events."""
    stream = DailyOfferActivityStream(spark, args.output)
    _run_stream(stream, args)
    return stream.counts()


def _stream_funnel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the funnel from incoming events, using the input offer catalogue."""
    catalogue = Campaign.read(spark, args.input, args.format).catalogue
    stream = FunnelStream(spark, args.output, catalogue)
    _run_stream(stream, args)
    return stream.store.receipts()


def _stream_recommendations(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recommend offers for incoming requests."""
    recommender = Recommender.load(
        spark, args.tables, args.models, args.scoring_date, args.horizon_hours
    )
    stream = RecommendationStream(spark, args.output, recommender)
    _run_stream(stream, args)
    return stream.answers()


_SCORING_OPTIONS = "--scoring-date --horizon-hours"
_MODEL_OPTIONS = "--trees --depth --grid --tasks-per-fit"
_TRAINING_OPTIONS = f"--tune {_MODEL_OPTIONS}"
_STREAM_OPTIONS = "--inbox --output --format --every"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame | None], str]
] = {
    "prepare": (_prepare, "--input --output --format --strict"),
    "train": (_train, f"--tables --models {_TRAINING_OPTIONS}"),
    "recommend": (
        _recommend,
        f"--input --tables --models --output --format {_SCORING_OPTIONS}",
    ),
    "study": (
        _run_study,
        f"--input --output --format --strict {_TRAINING_OPTIONS} {_SCORING_OPTIONS}",
    ),
    "update": (
        _update_study,
        "--input --output --format --event-lines --profile-lines",
    ),
    "release": (
        _release,
        f"--input --output --format {_MODEL_OPTIONS} {_SCORING_OPTIONS}",
    ),
    "backtest": (
        _backtest,
        f"--input --output --format --split-hour {_TRAINING_OPTIONS}",
    ),
    "refresh": (_refresh_funnel, "--input --output --format --through-day"),
    "ingest-events": (_ingest_events, "--lines --output"),
    "upsert-profiles": (_upsert_profiles, "--lines --input --output --format"),
    "stream-intake": (_stream_intake, _STREAM_OPTIONS),
    "stream-activity": (_stream_activity, _STREAM_OPTIONS),
    "stream-funnel": (_stream_funnel, f"--input {_STREAM_OPTIONS}"),
    "stream-recommendations": (
        _stream_recommendations,
        f"--tables --models {_STREAM_OPTIONS} {_SCORING_OPTIONS}",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="promolens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    query_parser = subparsers.add_parser("query", help=_run_query.__doc__)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--input", **_OPTIONS["--input"])
    query_parser.add_argument(
        "--output", help="folder in which to save the whole result"
    )
    query_parser.add_argument(
        "--models", help="folder of saved models to use instead of new ones"
    )
    query_parser.set_defaults(run=_run_query)

    for name, (handler, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=handler.__doc__)
        for option in options.split():
            command_parser.add_argument(option, **_OPTIONS[option])
        command_parser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("promolens").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except (
        InvariantViolationError,
        ArgumentMismatchError,
        FileNotFoundError,
        StaleFunnelError,
    ) as error:
        logger.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0

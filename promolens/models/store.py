"""Persist fitted models and load them from a self-describing directory."""

import importlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession

from promolens.functions.frames import run_concurrently
from promolens.models.boosting import BoostedPredictor
from promolens.models.estimators import Predictor, SparkPredictor
from promolens.models.linear import LinearPredictor
from promolens.models.logistic import LogisticPredictor
from promolens.sources.files import Folder
from promolens.sources.tables import VersionStore

COMPLETION = "completion"
OFFER_SPEND = "offer_spend"
BASELINE_SPEND = "baseline_spend"
ROLES = (COMPLETION, OFFER_SPEND, BASELINE_SPEND)
ALL_OFFERS = "all"

SCORES = "scores"
COMPLETION_SEARCH = "completion_search"
SPEND_SEARCH = "spend_search"
SCORES_SCHEMA = "role STRING, scope STRING, split STRING, metric STRING, value DOUBLE"
_MANIFEST_FILE = "manifest.json"
_PREDICTOR_CLASSES = {
    "linear": LinearPredictor,
    "logistic": LogisticPredictor,
    "boosted": BoostedPredictor,
}


@dataclass(frozen=True)
class Model:
    """A fitted predictor with its role, scope (offer ID or 'all'), ordered inputs and setting."""

    role: str
    scope: str
    inputs: tuple[str, ...]
    setting: str
    predictor: Predictor


class ModelSet:
    """The models used for recommendations. Roles without training data have no model."""

    def __init__(self, models: Iterable[Model]):
        self._models = {(model.role, model.scope): model for model in models}

    def __iter__(self) -> Iterator[Model]:
        return iter(self._models.values())

    @property
    def completion(self) -> Model | None:
        """The model that predicts whether a customer completes an offer."""
        return self._models.get((COMPLETION, ALL_OFFERS))

    @property
    def baseline_spend(self) -> Model | None:
        """The model that predicts spend without an offer."""
        return self._models.get((BASELINE_SPEND, ALL_OFFERS))

    @property
    def offer_spend(self) -> dict[str, Model]:
        """The models that predict spend on completion, keyed by full offer ID."""
        return {model.scope: model for model in self if model.role == OFFER_SPEND}


class ModelStore:
    """A directory of saved models. Each save atomically replaces the whole set."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether a fully saved model set exists."""
        return bool(self.versions.finished())

    def save(
        self, models: ModelSet, reports: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Save the models, their manifest and any named reports as a new version."""
        with self.versions.publish() as version:
            actions = [partial(_save_model, model, version.folder) for model in models]
            num_models = len(actions)
            for name, report_df in (reports or {}).items():
                actions.append(
                    partial(report_df.write.parquet, (version.folder / name).path)
                )
            version.folder.write_json(
                _MANIFEST_FILE, run_concurrently(self.spark, actions)[:num_models]
            )

    def manifest(self) -> list[dict[str, Any]]:
        """Read the manifest listing each saved model's role, scope, inputs and setting."""
        return self.versions.latest().folder.read_json(_MANIFEST_FILE)

    def load(self) -> ModelSet:
        """Load the latest saved model set."""
        folder = self.versions.latest().folder
        actions = [
            partial(_load_model, entry, folder)
            for entry in folder.read_json(_MANIFEST_FILE)
        ]
        return ModelSet(run_concurrently(self.spark, actions))

    def scores(self) -> DataFrame:
        """Read the training and test metrics saved with the models."""
        path = (self.versions.latest().folder / SCORES).path
        return self.spark.read.schema(SCORES_SCHEMA).parquet(path)

    def search(self, name: str) -> DataFrame:
        """Read the per-fold tuning results for :data:`COMPLETION_SEARCH` or :data:`SPEND_SEARCH`."""
        return self.spark.read.parquet((self.versions.latest().folder / name).path)


def _save_model(model: Model, folder: Folder) -> dict[str, Any]:
    entry = {
        name: getattr(model, name) for name in ("role", "scope", "inputs", "setting")
    }
    for kind, predictor_class in _PREDICTOR_CLASSES.items():
        if isinstance(model.predictor, predictor_class):
            return {**entry, "kind": kind, "parameters": asdict(model.predictor)}
    escaped_scope = re.sub(
        r"[^0-9a-z]", lambda match: f"-{ord(match[0]):x}-", model.scope
    )
    relative_path = f"{model.role}/{escaped_scope}"
    spark_model = model.predictor.model
    spark_model.write().save((folder / relative_path).path)
    kind = f"{type(spark_model).__module__}.{type(spark_model).__name__}"
    return {**entry, "kind": kind, "location": relative_path}


def _load_model(entry: dict[str, Any], folder: Folder) -> Model:
    if entry["kind"] in _PREDICTOR_CLASSES:
        predictor = _PREDICTOR_CLASSES[entry["kind"]](**entry["parameters"])
    else:
        module_name, _, class_name = entry["kind"].rpartition(".")
        model_class = getattr(importlib.import_module(module_name), class_name)
        if not issubclass(model_class, MLReadable):
            raise TypeError(f"{entry['kind']} is not a Spark ML model.")
        predictor = SparkPredictor(model_class.load((folder / entry["location"]).path))
    return Model(
        entry["role"],
        entry["scope"],
        tuple(entry["inputs"]),
        entry["setting"],
        predictor,
    )

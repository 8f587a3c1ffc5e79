"""Feature importance and probability calibration diagnostics for fitted models."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import double_literal, aliased_columns
from promolens.functions.frames import literal_table
from promolens.models.boosting import BoostedPredictor
from promolens.models.estimators import SparkPredictor
from promolens.models.metrics import with_overall_scope
from promolens.models.scoring import predict
from promolens.models.store import Model, ModelSet
from promolens.operators.features import FEATURES

CALIBRATION_BANDS = 10


def calibration(predictions: DataFrame, n_bins: int = CALIBRATION_BANDS) -> DataFrame:
    """Compare predicted and observed completion rates per offer and predicted probability bin.

    Expected uplift multiplies by the probability, so a model that ranks well but is miscalibrated
    still recommends the wrong offers. An absolute ``z_score`` above about 3 is significant.
    """
    bin_sql = f"least(int(probability * {n_bins}), {n_bins - 1})"
    std_dev = "sqrt(sum(probability * (1 - probability)))"
    return (
        with_overall_scope(predictions)
        .groupBy("scope", *aliased_columns(band=bin_sql))
        .agg(
            *aliased_columns(
                n="count(*)",
                predicted_rate="avg(probability)",
                observed_rate="avg(success)",
                z_score=f"try_divide(sum(success - probability), {std_dev})",
            )
        )
    )


def _split_gains(model: Model) -> Counter:
    gains = Counter()
    if isinstance(model.predictor, SparkPredictor | BoostedPredictor):
        importances = getattr(model.predictor.model, "featureImportances", [])
        for name, importance in zip(model.inputs, importances):
            gains[name.partition(":")[0]] += float(importance)
    return gains


def _sensitivities(model: Model, df: DataFrame) -> Counter:
    """Return, per feature, the mean squared change in prediction when it is set to its mean."""
    features = [name for name in FEATURES if name in model.inputs]
    means = df.selectExpr(*[f"coalesce(avg({name}), 0D)" for name in features]).first()
    ablation_exprs = {
        name: f"if(held = '{name}', {double_literal(mean)}, {name})"
        for name, mean in zip(features, means)
    }
    passthrough_cols = [name for name in df.columns if name not in ablation_exprs]
    ablated_df = (
        predict(model, df, "as_is")
        .selectExpr("*", f"explode(array{tuple(features)}) AS held")
        .select(*passthrough_cols, "as_is", "held", *aliased_columns(**ablation_exprs))
    )
    grouped = predict(model, ablated_df, "without").groupBy("held")
    return Counter(
        dict(
            grouped.agg(
                *aliased_columns(change="avg(pow(without - as_is, 2))")
            ).collect()
        )
    )


def feature_importances(
    spark: SparkSession, models: ModelSet, get_input_df: Callable[[Model], DataFrame]
) -> DataFrame:
    """Return feature importances, normalised to sum to 1 per model.

    Tree models use split gain: feature-offer interactions count towards the feature, and the offer
    indicators are reported as 'offer'. Other models use the sensitivity of their predictions on
    ``get_input_df(model)``. A model that uses no features gets a single 'constant' row.
    """
    records = []
    for model in models:
        importances = _split_gains(model) or _sensitivities(model, get_input_df(model))
        importances = importances if importances.total() else Counter(constant=1.0)
        model_key = {"role": model.role, "scope": model.scope}
        records += [
            model_key
            | {"feature": name, "importance": importance / importances.total()}
            for name, importance in importances.items()
        ]
    schema = "role STRING, scope STRING, feature STRING, importance DOUBLE"
    return literal_table(spark, records, schema)

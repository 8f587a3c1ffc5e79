"""Interpretable linear models of each offer's spend, fitted on all of its rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from promolens.functions.expressions import json_literal, aliased_columns
from promolens.functions.frames import literal_table, run_concurrently
from promolens.functions.skew import join_group_summary
from promolens.models.linear import LinearLearner
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES

LEAST_SQUARES_LEARNERS = {
    "linear_fit": LinearLearner(),
    "ridge_fit": LinearLearner(penalty=1.0),
}
SKEWED_LOSS_LEARNERS = {
    "gamma_fit": LinearLearner("gamma"),
    "tweedie_fit": LinearLearner("tweedie"),
}
MIN_ROWS_FOR_SKEWED_FIT = 30

WEIGHTS_SCHEMA = """
    offer_id STRING, model STRING, log_link BOOLEAN, intercept DOUBLE, weights MAP<STRING, DOUBLE>
"""
_ZERO_TOLERANCE = 1e-6


def fit_offer_regressions(
    df: DataFrame, learners: Mapping[str, LinearLearner], min_rows: int = 1
) -> DataFrame:
    """Fit each learner to every offer with enough rows, and return the intercepts and weights."""
    counts_df = df.groupBy("offer_id").count().filter(f"count >= {min_rows}")
    offer_ids = sorted(row.offer_id for row in counts_df.collect())
    position_sql = (
        f"int(array_position({json_literal(offer_ids, 'ARRAY<STRING>')}, offer_id))"
    )
    train_df = df.filter(f"{position_sql} > 0").selectExpr(
        *FEATURES, "amount AS y", f"{position_sql} - 1 AS model"
    )
    actions = [
        partial(learner.fit_all, train_df, FEATURES)
        for learner in learners.values()
        if offer_ids
    ]
    fitted = run_concurrently(df.sparkSession, actions)
    for name, predictors in zip(learners, fitted):
        if failed := [
            offer_id
            for offer_id, predictor in zip(offer_ids, predictors)
            if predictor is None
        ]:
            raise ArithmeticError(f"{name} did not converge for the offers {failed}.")
    weight_records = [
        {
            "offer_id": offer_id,
            "model": name,
            "log_link": learner.log_link,
            "intercept": predictor.intercept,
            "weights": dict.fromkeys(FEATURES, 0.0)
            | dict(zip(predictor.inputs, predictor.weights)),
        }
        for (name, learner), predictors in zip(learners.items(), fitted)
        for offer_id, predictor in zip(offer_ids, predictors)
    ]
    return literal_table(df.sparkSession, weight_records, WEIGHTS_SCHEMA)


def add_fitted_values(
    df: DataFrame, weights_df: DataFrame, model_names: list[str]
) -> DataFrame:
    """Score the rows of the offers in ``weights_df``, with one prediction column per model."""
    weight_exprs = {f"per_{name}": f"weights['{name}']" for name in FEATURES}
    score_sql = " + ".join(
        ["intercept", *(f"per_{name} * {name}" for name in FEATURES)]
    )
    prediction_sql = (
        f"if(log_link, exp(score), if(abs(score) < {_ZERO_TOLERANCE}, 0D, score))"
    )
    for model_name in model_names:
        model_df = weights_df.filter(f"model = '{model_name}'").select(
            "*", *aliased_columns(**weight_exprs)
        )
        df = (
            join_group_summary(df, model_df.drop("model", "weights"), ["offer_id"])
            .selectExpr("*", f"{score_sql} AS score")
            .selectExpr(*df.columns, f"{prediction_sql} AS {model_name}")
        )
    return df.select(*RECEIPT_KEY, "amount", *model_names)

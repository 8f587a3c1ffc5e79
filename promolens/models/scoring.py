"""Score customers against every offer with a set of fitted models.

Each customer row is exploded over the models' own list of offers, so scoring needs no join.
"""

from pyspark.sql import DataFrame

from promolens.functions.expressions import string_literal
from promolens.functions.skew import repartition_by_hash
from promolens.models.boosting import BoostedPredictor
from promolens.models.completion import predict_completion
from promolens.models.design import CompletionDesign
from promolens.models.linear import LinearPredictor
from promolens.models.spend_fits import predict_spend
from promolens.models.store import COMPLETION, Model, ModelSet
from promolens.operators.catalogue import Catalogue
from promolens.operators.recommend import net_uplift, select_top_offers
from promolens.settings import TOP_OFFERS


def predict(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the prediction of a completion or spend model as ``output_col``."""
    if model.role == COMPLETION:
        return predict_completion(model, df, output_col)
    return predict_spend({output_col: model.predictor}, model.inputs, df)


def score_completion(customers_df: DataFrame, models: ModelSet) -> DataFrame:
    """Return the completion ``probability`` for each customer and each offer in the model."""
    model = models.completion
    design = (
        CompletionDesign.from_terms(model.inputs) if model else CompletionDesign(())
    )
    candidates_df = customers_df.selectExpr(
        "*", f"explode({design.offer_list}) AS offer_id"
    )
    return predict_completion(model, candidates_df, "probability")


def score_spend_uplift(customers_df: DataFrame, models: ModelSet) -> DataFrame:
    """Predict spend with and without each offer that has a spend model.

    Returns one row per customer and offer. If there are no organic purchases, there is no baseline
    model and baseline spend is 0.
    """
    return _explode_by_offer(
        _with_spend_predictions(customers_df, models), customers_df.columns, models
    )


def _with_spend_predictions(customers_df: DataFrame, models: ModelSet) -> DataFrame:
    """Add ``baseline_spend`` and one ``spend_<index>`` column per offer, indexed from 0."""
    baseline = models.baseline_spend
    offer_models = models.offer_spend
    if baseline:
        scored_df = predict_spend(
            {"baseline_spend": baseline.predictor}, baseline.inputs, customers_df
        )
    else:
        scored_df = LinearPredictor(0.0).predict(customers_df, "baseline_spend")

    models_by_col = {
        f"spend_{index}": model for index, model in enumerate(offer_models.values())
    }
    for inputs in {model.inputs for model in models_by_col.values()}:
        predictors = {
            name: model.predictor
            for name, model in models_by_col.items()
            if model.inputs == inputs
        }
        scored_df = predict_spend(predictors, inputs, scored_df)
    return scored_df


def _explode_by_offer(
    scored_df: DataFrame, columns: list[str], models: ModelSet, *array_cols: str
) -> DataFrame:
    """Explode the output of :func:`_with_spend_predictions` to one row per customer and offer.

    Each of the ``array_cols`` is replaced by its element for that offer.
    """
    offer_structs = []
    for index, offer_id in enumerate(models.offer_spend):
        fields = [
            f"{string_literal(offer_id)} AS offer_id",
            f"spend_{index} AS offer_spend",
        ]
        fields += [f"{name}[{index}] AS {name}" for name in array_cols]
        offer_structs.append(f"struct({', '.join(fields)})")
    numeric_schema = ", ".join(
        f"{name}: DOUBLE" for name in ("offer_spend", *array_cols)
    )
    offers_sql = f"CAST(array({', '.join(offer_structs)}) AS ARRAY<STRUCT<offer_id: STRING, {numeric_schema}>>)"
    spend_df = scored_df.selectExpr(*columns, "baseline_spend", f"inline({offers_sql})")
    return spend_df.selectExpr("*", "offer_spend - baseline_spend AS uplift_rev")


def score_offers(
    customers_df: DataFrame, key_col: str, models: ModelSet, catalogue: Catalogue
) -> DataFrame:
    """Return the ``probability`` and ``net_uplift`` of every modelled offer for each customer.

    Rows are repartitioned by ``key_col`` before they are exploded by offer. Ranking reuses that
    partitioning, which avoids shuffling the scored pairs. Spark loses track of the partitioning at
    a Python UDF, so boosted trees score each customer for all offers before the repartition.
    """
    if models.completion and isinstance(
        predictor := models.completion.predictor, BoostedPredictor
    ):
        probabilities = predictor.for_offers(list(models.offer_spend))
        scored_df = repartition_by_hash(
            _with_spend_predictions(customers_df, models).withColumn(
                "probability", probabilities
            ),
            key_col,
        )
        return net_uplift(
            _explode_by_offer(scored_df, customers_df.columns, models, "probability"),
            catalogue,
        )
    spend_df = _explode_by_offer(
        repartition_by_hash(_with_spend_predictions(customers_df, models), key_col),
        customers_df.columns,
        models,
    )
    return net_uplift(
        predict_completion(models.completion, spend_df, "probability"), catalogue
    )


def recommend(
    customers_df: DataFrame,
    key_col: str,
    models: ModelSet,
    catalogue: Catalogue,
    limit: int = TOP_OFFERS,
) -> DataFrame:
    """Return the top offers for each customer, identified by ``key_col``."""
    return select_top_offers(
        score_offers(customers_df, key_col, models, catalogue), [key_col], limit
    )

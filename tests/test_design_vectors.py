"""Tests for single-step feature vector assembly in CompletionDesign."""

import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Interaction, VectorAssembler

from promolens.models.design import CompletionDesign
from promolens.operators.features import FEATURES
from tests.test_boosting import make_synthetic_receipts


def test_vectorize_stores_nonzero_terms_without_per_row_udf(spark, capsys):
    receipts = make_synthetic_receipts(spark, 60)
    design = CompletionDesign.of(receipts)
    vectors = design.vectorize(receipts).select("person", "features")
    vectors.explain()
    assert "UDF(struct" not in capsys.readouterr().out
    rows = vectors.collect()
    assert {vector.size for _, vector in rows} == {len(design.terms)}
    actual = [
        (person, *term)
        for person, vector in rows
        for term in zip(vector.indices, vector.values)
    ]
    terms = design.nonzero_terms(receipts).select("person", "term_index", "term_value")
    assert sorted(actual) == sorted(map(tuple, terms.collect()))


def test_vectorize_yields_same_random_forest_as_spark_ml_pipeline(spark):
    receipts = make_synthetic_receipts(spark, 600).selectExpr(
        "*", "int(time_rec % 6 < 2) AS label"
    )
    design = CompletionDesign.of(receipts)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="own"),
        Interaction(inputCols=["_offer"], outputCol="offers"),
        Interaction(inputCols=["_offer", "own"], outputCol="products"),
        VectorAssembler(inputCols=["own", "offers", "products"], outputCol="features"),
    ]
    assembled = PipelineModel(stages).transform(design.number_offers(receipts))
    forest = RandomForestClassifier(
        numTrees=3, maxDepth=3, featureSubsetStrategy="0.5", seed=1
    )
    expected = forest.fit(assembled).toDebugString
    assert forest.fit(design.vectorize(receipts)).toDebugString == expected


def test_vectorize_raises_on_null_feature(spark):
    receipts = make_synthetic_receipts(spark, 6).selectExpr(
        "* EXCEPT (age)", "double(NULL) AS age"
    )
    with pytest.raises(PythonException, match="null or NaN"):
        CompletionDesign.of(receipts).vectorize(receipts).collect()

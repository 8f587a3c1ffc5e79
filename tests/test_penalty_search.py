"""Tests that a penalty search needs one copy of each row and matches the SQL predictions."""

import pytest

from promolens.models.linear import LinearLearner
from tests.comparisons import to_pandas


def test_batched_penalty_fits_match_individual_fits(spark):
    df = spark.range(400).selectExpr(
        "int(id % 2) AS model", "id / 50 - 2 AS x", "1 + id AS y"
    )
    pdf = to_pandas(df)
    fit_specs = [(1, 0.0), (0, 100.0), (1, 100.0)]
    batched_fits = LinearLearner("gamma", log_inputs=True).fit_all(df, ["x"], fit_specs)
    for (model_index, penalty), batched_fit in zip(
        fit_specs, batched_fits, strict=True
    ):
        individual_fit = LinearLearner("gamma", penalty, True).fit_all(df, ["x"])[
            model_index
        ]
        expected = to_pandas(individual_fit.predict(df, "spend")).spend.to_numpy()
        assert batched_fit.function({"x": pdf.x.to_numpy()}) == pytest.approx(expected)

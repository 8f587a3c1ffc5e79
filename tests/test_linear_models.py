"""Test grouped Newton's method fits against NumPy reference solutions."""

import numpy as np
import pandas as pd
import pytest

from promolens.models import offer_regressions
from promolens.models.completion import logistic_coefficients
from promolens.models.design import CompletionDesign
from promolens.models.linear import LinearLearner
from promolens.models.logistic import LogisticLearner
from promolens.operators.features import FEATURES
from tests.campaigns import make_dataframe
from tests.comparisons import to_pandas

SCHEMA = f"""
    person STRING, offer_id STRING, time_rec BIGINT, amount DOUBLE, success INT,
    {", ".join(f"{name} DOUBLE" for name in FEATURES)}
"""
# Offers with plenty of rows, with fewer rows than features, and with a single row.
SIZES = {"large": 800, "small": 35, "tiny": 5, "single": 1}


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(4)
    size = sum(SIZES.values())
    pdf = pd.DataFrame({name: rng.uniform(0, 1, size) for name in FEATURES})
    pdf[["null_info", "gender_f", "gender_m"]] = np.eye(3)[rng.integers(0, 3, size)]
    pdf["gender_o"] = 0.0
    pdf["days_joined"] = 0.1 + 0.2
    pdf["income"] = 1000.0 * rng.integers(20, 120, size)
    pdf["num_rec_prior"] = rng.choice(
        [0.0, 1, 2, 3, 2000], size, p=[0.3, 0.3, 0.2, 0.18, 0.02]
    )
    labels = pd.DataFrame(
        {
            "person": [f"c{i}" for i in range(size)],
            "offer_id": np.repeat(list(SIZES), list(SIZES.values())),
            "time_rec": 0,
            "amount": rng.gamma(0.7, np.exp(pdf.income / 40000 + pdf.gender_f)) + 0.01,
            "success": (rng.uniform(size=size) < pdf.age).astype(int),
        }
    )
    return pd.concat([labels, pdf], axis=1)


@pytest.fixture(scope="module")
def rows(spark, table):
    return make_dataframe(spark, list(table.itertuples(index=False)), SCHEMA)


def _fit(df, table, learners, min_rows):
    weights = offer_regressions.fit_offer_regressions(df, learners, min_rows)
    fitted_pdf = to_pandas(
        offer_regressions.add_fitted_values(df, weights, list(learners))
    )
    return fitted_pdf.merge(table[["person", *FEATURES]], on="person").groupby(
        "offer_id"
    )


def _basis(group):
    inputs = np.column_stack(
        [np.ones(len(group)), group[FEATURES] / (group[FEATURES].max() + 1)]
    )
    left_vectors, singular_values, _ = np.linalg.svd(inputs, full_matrices=False)
    return left_vectors[:, singular_values > 1e-10 * singular_values[0]]


def test_least_squares_and_ridge_are_exact_with_collinear_features(rows, table):
    groups = _fit(rows, table, offer_regressions.LEAST_SQUARES_LEARNERS, 1)
    assert groups.size().to_dict() == SIZES
    for _, group in groups:
        amount = group.amount.to_numpy()
        basis = _basis(group)
        assert group.linear_fit.to_numpy() == pytest.approx(
            basis @ basis.T @ amount, abs=1e-8
        )

        centred = (group[FEATURES] - group[FEATURES].mean()).to_numpy()
        padded_target = np.r_[amount - amount.mean(), np.zeros(len(FEATURES))]
        weights = np.linalg.lstsq(
            np.vstack([centred, np.eye(len(FEATURES))]), padded_target
        )[0]
        expected_ridge = amount.mean() + centred @ weights
        assert group.ridge_fit.to_numpy() == pytest.approx(expected_ridge, abs=1e-8)


def test_gamma_and_tweedie_fits_converge_to_zero_gradient(rows, table):
    groups = _fit(rows, table, offer_regressions.SKEWED_LOSS_LEARNERS, 30)
    assert set(groups.groups) == {"large", "small"}
    for _, group in groups:
        gamma_gradient = 1 - group.amount / group.gamma_fit
        tweedie_gradient = np.sqrt(group.tweedie_fit) - group.amount / np.sqrt(
            group.tweedie_fit
        )
        for gradient in (gamma_gradient, tweedie_gradient):
            assert np.abs(_basis(group).T @ gradient).max() < 1e-5


def test_log_link_does_not_overflow_on_extreme_feature_values(rows):
    train_df = rows.selectExpr(*FEATURES, "amount AS y", "0 AS model")
    (predictor,) = LinearLearner("gamma").fit_all(train_df, FEATURES)
    outlier_df = rows.selectExpr("* EXCEPT (income)", "1e15 AS income")
    assert (
        0
        < predictor.predict(outlier_df, "spend").selectExpr("max(spend)").first()[0]
        < 1000
    )


def _design_matrix(table):
    inputs = table[FEATURES].to_numpy()
    indicators = pd.get_dummies(table.offer_id).to_numpy(dtype=float)
    return np.hstack(
        [inputs, indicators, *(inputs * column[:, None] for column in indicators.T)]
    )


def test_design_vectors_match_term_order(rows, table):
    design = CompletionDesign.of(rows)
    vectors = dict(design.vectorize(rows).select("person", "features").collect())
    assert np.array_equal(
        [vectors[p].toArray() for p in table.person], _design_matrix(table)
    )
    assert design.terms[11:14] == ("percent_comp_prior", "offer:large", "offer:single")
    assert design.terms[15:18] == ("offer:tiny", "age:large", "income:large")
    assert CompletionDesign.from_terms(design.terms) == design
    with pytest.raises(ValueError, match="other inputs"):
        CompletionDesign.from_terms(design.terms[::-1])


def test_logistic_coefficients_minimize_penalized_loss(rows, table):
    design = CompletionDesign.of(rows)
    coefficients = dict(logistic_coefficients(rows).collect())
    weights = np.array(
        [coefficients.pop(term) for term in ("intercept", *design.terms)]
    )
    assert not coefficients

    inputs = np.column_stack([np.ones(len(table)), _design_matrix(table)])
    labels = table.success.to_numpy()
    penalty = np.r_[0, np.ones(len(design.terms))]
    optimum = np.zeros(len(weights))
    for _ in range(25):
        prob = 1 / (1 + np.exp(-inputs @ optimum))
        hessian = (inputs.T * prob * (1 - prob)) @ inputs + np.diag(penalty)
        optimum -= np.linalg.solve(
            hessian, inputs.T @ (prob - labels) + penalty * optimum
        )

    def objective(w):
        return (
            np.sum(np.logaddexp(0, inputs @ w) - labels * (inputs @ w))
            + penalty @ w**2 / 2
        )

    assert objective(weights) == pytest.approx(objective(optimum), rel=1e-6)

    predictor = LogisticLearner().fit(rows, design, "success")
    probabilities = dict(
        predictor.predict(rows, "chance").select("person", "chance").collect()
    )
    expected = 1 / (1 + np.exp(-inputs @ weights))
    assert [probabilities[person] for person in table.person] == pytest.approx(
        expected, abs=1e-6
    )


def test_logistic_coefficients_are_empty_for_constant_labels(rows):
    assert logistic_coefficients(rows.where("success = 1")).isEmpty()

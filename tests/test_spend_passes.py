"""Tests that spend model training avoids redundant scans, parsing and materialization."""

from itertools import product

import pytest
from pyspark.sql.functions import expr, udf

from promolens.functions.skew import KeyLoad
from promolens.models.candidates import Candidate
from promolens.models.linear import LinearLearner
from promolens.models.spend import SpendTrainer, label_offer_spend
from promolens.models.spend_fits import FitSpec, ScopeVectors, summarise_scopes, fit_all
from promolens.models.spend_rows import offer_spend_rows
from promolens.operators.attribution import attribute_receipts
from promolens.operators.events import parse_payloads, get_valid_events
from promolens.operators.features import FEATURES
from promolens.plans.campaign import Campaign
from tests.campaigns import SHORT_OFFERS, make_campaign, make_random_log
from tests.comparisons import assert_same_rows
from tests.test_boosting import make_synthetic_receipts


def test_newton_iterations_share_one_input_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def label_udf(row_id):
        rows_read.add(1)
        return 1.0 + row_id

    df = (
        spark.range(400)
        .withColumn("y", label_udf("id"))
        .selectExpr("0 AS model", "id AS x", "y")
    )
    (fitted,) = LinearLearner("gamma").fit_all(df, ["x"])
    assert fitted.weights[0] > 0
    assert rows_read.value == 400


def test_fits_on_shared_blocks_apply_their_own_fold_and_amount_filters(spark):
    with_refunds = make_synthetic_receipts(spark, 900).withColumn(
        "amount", expr("amount - 8")
    )
    spend_df = SpendTrainer(label_offer_spend(with_refunds)).rows
    scopes = summarise_scopes(spend_df)
    candidates = [Candidate(loss, LinearLearner(loss)) for loss in ("squared", "gamma")]
    fit_specs = [FitSpec(*args) for args in product(scopes, candidates, (1, None))]
    with ScopeVectors(spend_df) as vectors:
        batched_fits = fit_all(vectors, fit_specs)
        _, blocks = vectors.blocks(scopes)
        assert vectors.blocks(scopes[1:])[1] is blocks
    assert not blocks.matrices.is_cached
    for spec in fit_specs[-4:]:
        filtered_df = spend_df.filter(f"{spec.scope.condition} AND {spec.condition}")
        train_df = filtered_df.selectExpr("0 AS model", "amount AS y", *FEATURES)
        (individual_fit,) = spec.candidate.learner.fit_all(train_df, FEATURES)
        assert batched_fits[spec].intercept == pytest.approx(individual_fit.intercept)
        assert batched_fits[spec].weights == pytest.approx(individual_fit.weights)


def test_all_offer_models_are_evaluated_in_one_scan(spark, capsys):
    trainer = SpendTrainer(label_offer_spend(make_synthetic_receipts(spark, 900)))
    report = trainer.compare([Candidate("linear", LinearLearner())])
    report.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    mse_by_scope = dict(report.select("scope", "train_mse").collect())
    assert mse_by_scope == pytest.approx({f"offer-{i}": 1.0 for i in range(3)}, abs=0.3)


def test_customer_filter_is_applied_before_payload_parsing(spark):
    value_expr = "if(id % 3 = 0, '1', raise_error('A payload was read.'))"
    events_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 'till', string(id)) AS person",
        "if(id % 2 = 0, 'transaction', 'offer viewed') AS event",
        "id AS time",
        f"map('amount', {value_expr}, 'offer id', {value_expr}) AS value",
    )
    _, hot_key_df = KeyLoad("person", "person = 'till'", 2).split(
        get_valid_events(parse_payloads(events_df))
    )
    assert hot_key_df.count() == 100


def test_colocated_events_are_deduplicated_without_aggregation(spark, capsys):
    log = make_random_log(seed=5, customers=40, busiest=200)
    campaign = make_campaign(
        spark, offers=SHORT_OFFERS, offer_events=log + log[::2] + log[::3]
    )
    result_df = attribute_receipts(
        campaign.load.gather(campaign.events), campaign.catalogue, True
    )
    result_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert_same_rows(result_df, attribute_receipts(campaign.events, campaign.catalogue))


def test_offer_spend_rows_do_not_materialize_full_feature_table(spark, odd_folder):
    campaign = Campaign.read(spark, odd_folder)
    spend_df = campaign.offer_spend_rows
    assert "stored_features" not in vars(campaign)
    assert not spend_df.isEmpty()
    assert_same_rows(spend_df, offer_spend_rows(campaign.stored_features))

"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from promolens.models.candidates import Candidate
from promolens.models.linear import LinearLearner
from promolens.models.spend import SpendTrainer, label_offer_spend
from promolens.plans.campaign import Campaign
from promolens.queries import attribution, exploration, preparation, reports


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(query):
        query(spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def _shuffle_keys(plan):
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return sorted(tuple(re.findall(r"(\w+)#", keys))[:3] for keys in shuffles)


def test_lift_report_aggregates_before_shuffling_by_customer(plan_of):
    assert _shuffle_keys(plan_of(reports.offer_lift)) == [
        ("kind", "person", "offer_id"),
        ("offer_id",),
        *[("person",)] * 3,
        *[("person", "time")] * 2,
        *[("person", "time", "amount")] * 2,
    ]


def test_event_filters_are_pushed_down_and_plan_has_no_python_udfs(plan_of):
    plan = plan_of(reports.offer_lift)
    assert "EqualTo(event,transaction)" in plan
    assert "In(event, [offer completed,offer received,offer viewed])" in plan
    assert "load_day" not in plan
    assert "Python" not in plan


def test_offer_terms_join_does_not_shuffle_event_log(plan_of):
    assert _shuffle_keys(plan_of(preparation.events_with_offer_terms)) == [
        ("offer_id",)
    ]


def test_unused_payload_column_is_pruned(plan_of):
    assert "map<string,string>" not in plan_of(exploration.control_group_size)


def test_top_purchases_per_hour_use_partial_limit_before_shuffle(plan_of):
    plan = plan_of(attribution.offer_funnel)
    assert re.search(
        r"\[amount#\d+ DESC NULLS LAST\], row_number\(\), \d+, Partial", plan
    )


def test_each_spend_model_reads_only_its_scope_partition(plan_of):
    def predict_spend(spark, input_dir):
        trainer = SpendTrainer(
            label_offer_spend(Campaign.read(spark, input_dir).offer_spend_rows)
        )
        return trainer.predictions(trainer.fit(Candidate("linear", LinearLearner())))

    filters = re.findall(r"PartitionFilters: (.*)", plan := plan_of(predict_spend))
    assert len(set(filters)) == plan.count("ReadSchema") > 1
    assert all(
        re.search(r"scope_hash#\d+L = -?\d+", predicate) for predicate in filters
    )

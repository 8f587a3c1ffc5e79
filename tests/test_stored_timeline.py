"""Tests that a materialized timeline stays partitioned by customer."""

import re

from promolens.operators.quality import funnel_invariants
from tests.campaigns import make_campaign, member, parse_scenario


def test_downstream_queries_do_not_reshuffle_materialized_timeline(spark, capsys):
    events = parse_scenario("ann", "T 0 4; R 1 bogo; V 2 bogo") + parse_scenario(
        "bob", "R 1 bogo"
    )
    campaign = make_campaign(
        spark, profiles=[member("ann"), member("bob")], offer_events=events
    )
    invariants_df = funnel_invariants(campaign.events, campaign.timeline)
    for df in (campaign.features, campaign.history, invariants_df):
        df.explain()
        assert not re.search(r"hashpartitioning\(person", capsys.readouterr().out)
    prior_purchases_df = campaign.features.select("person", "num_purch_prior")
    assert dict(prior_purchases_df.collect()) == {"ann": 1, "bob": 0}
    assert not spark.catalog.listTables(pattern="promolens_*")

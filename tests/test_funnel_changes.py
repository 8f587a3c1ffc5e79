"""Test the shuffle cost of computing changes from a saved funnel."""

import re

from promolens.plans.refresh import FunnelStore
from tests.campaigns import make_campaign, parse_scenario


def test_changes_since_shuffles_once_by_customer_without_previous_state(
    spark, tmp_path, capsys
):
    campaign = make_campaign(
        spark, offer_events=parse_scenario("ann", "R 0 bogo; V 1 bogo")
    )
    store = FunnelStore(spark, str(tmp_path), campaign.catalogue)
    store.merge(campaign.parsed_log, "first")
    store.changes_since(0).explain("formatted")
    shuffle_pattern = (
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\((\w+)#\d+, \d+\)"
    )
    plan = capsys.readouterr().out
    assert re.findall(shuffle_pattern, plan) == [("5", "person")]
    assert plan.count("hashpartitioning") == 1

"""Test shuffle behaviour when merging a batch into a saved funnel."""

import re
from itertools import groupby

from promolens.operators.timeline import select_attribution_events
from promolens.plans.refresh import FunnelStore
from tests.campaigns import make_campaign, event


def _make_interleaved_campaign(spark):
    log = [event(f"p{i}", "R", hour, "bogo") for hour in range(5) for i in range(20)]
    return make_campaign(spark, offer_events=log)


def test_offer_events_are_contiguous_per_customer(spark):
    campaign = _make_interleaved_campaign(spark)
    events = select_attribution_events(campaign.events, campaign.catalogue).collect()
    assert [len(list(group)) for _, group in groupby(row.person for row in events)] == [
        5
    ] * 20


def test_state_aggregation_partitions_scale_with_row_count(
    spark, tmp_path, capsys, monkeypatch
):
    campaign = _make_interleaved_campaign(spark)
    store = FunnelStore(spark, str(tmp_path), campaign.catalogue)
    store.merge(campaign.parsed_log, "first")
    monkeypatch.setattr("promolens.functions.skew.MAX_ROWS_PER_TASK", 4)
    store.changes_since(0).explain()
    assert re.findall(
        r"hashpartitioning\(person#\d+, (\d+)\)", capsys.readouterr().out
    ) == ["25"]

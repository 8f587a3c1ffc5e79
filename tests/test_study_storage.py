"""Tests for the data written and shuffled for each version of a saved study."""

import pytest

from promolens.functions.skew import anti_join, semi_join
from promolens.plans.update import SavedStudy
from tests.campaigns import make_campaign, member, parse_scenario


def test_study_version_writes_compressed_tables(spark, tmp_path):
    study = SavedStudy(spark, str(tmp_path))
    events = parse_scenario("ann", "T 0 4; R 1 bogo")
    study.begin(make_campaign(spark, profiles=[member("ann")], offer_events=events))
    assert {file.suffix for file in tmp_path.glob("*/tables/*/*/part-*")} == {".gz"}
    assert (
        study.tables().features.count() == study.tables().organic_purchases.count() == 1
    )


@pytest.mark.parametrize("join", [semi_join, anti_join])
def test_join_uses_bloom_filter_when_keys_exceed_broadcast_limit(spark, capsys, join):
    facts = spark.range(100).selectExpr("id", "string(id) AS person")
    join(
        facts, spark.range(10).selectExpr("string(id) AS person"), "id", max_bytes=0
    ).explain()
    assert "bit_or" in capsys.readouterr().out

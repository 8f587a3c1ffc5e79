"""Tests for the tables written by a deployment."""

from promolens.plans.campaign import SavedCampaign
from promolens.plans.serve import deploy
from tests.campaigns import make_campaign, member, parse_scenario
from tests.comparisons import assert_same_rows


def test_deployed_tables_are_compressed_and_complete(spark, tmp_path):
    log = parse_scenario("ann", "T 0 4; R 1 bogo")
    campaign = make_campaign(spark, profiles=[member("ann")], offer_events=log)
    folder, _ = deploy(campaign, str(tmp_path), models_folder=str(tmp_path / "models"))
    assert {file.suffix for file in tmp_path.glob("tables/*/*/part-*")} == {".gz"}
    saved = SavedCampaign(spark, folder)
    assert_same_rows(saved.features, campaign.features)
    assert_same_rows(saved.organic_purchases, campaign.organic_purchases)

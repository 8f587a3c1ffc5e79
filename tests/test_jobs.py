"""End-to-end tests for the batch jobs and CLI, from raw files to saved results."""

from datetime import date

import pytest

from promolens.cli import main
from promolens.models.store import COMPLETION_SEARCH, ModelStore
from promolens.operators.quality import InvariantViolationError
from promolens.plans import study
from promolens.plans.campaign import Campaign, SavedCampaign
from promolens.plans.prepare import compute_control_totals, prepare_campaign_data
from promolens.plans.serve import get_answers_table
from promolens.plans.train import TUNED
from promolens.queries.directory import all_queries
from tests.campaigns import (
    make_dirty_campaign,
    make_campaign_with_known_effects,
    write_inputs,
)
from tests.comparisons import assert_same_rows


def _write_raw_files(spark, tmp_path_factory, tables):
    return write_inputs(spark, tmp_path_factory.mktemp("raw"), tables, "json")


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    return _write_raw_files(spark, tmp_path_factory, make_dirty_campaign())


@pytest.fixture(scope="module")
def planted_files(spark, tmp_path_factory):
    return _write_raw_files(
        spark, tmp_path_factory, make_campaign_with_known_effects(customers=400)
    )


def _get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_prepared_tables_match_operator_output(spark, odd_files, odd_folder, tmp_path):
    saved = prepare_campaign_data(spark, odd_files, str(tmp_path))
    expected = Campaign.read(spark, odd_folder, reuse_timeline=True)
    assert_same_rows(saved.catalogue.offers, expected.catalogue.offers)
    assert_same_rows(saved.clean_profiles, expected.clean_profiles)
    assert_same_rows(saved.features, expected.features)
    assert_same_rows(
        saved.tables["organic_purchases"].read(), expected.organic_purchases
    )
    assert_same_rows(
        saved.customer_features(), expected.customer_features(), tolerance=0
    )

    totals = {row[:2]: row[2:] for row in compute_control_totals(saved).collect()}
    assert len(totals) == 9 + 8 + 31 + 3
    view_totals_df = expected.features.selectExpr(
        "count(*)", "count_if(time_view IS NULL)", "sum(time_view)"
    )
    assert totals["receipt_features", "time_view"] == tuple(view_totals_df.first())
    assert totals["clean_offers", "id"] == (6, 0, None)

    mtimes_before = _get_file_mtimes(tmp_path)
    prepare_campaign_data(spark, "no-such-folder", str(tmp_path))
    assert _get_file_mtimes(tmp_path) == mtimes_before


def test_strict_preparation_writes_no_tables_on_invariant_violation(
    spark, odd_files, tmp_path
):
    with pytest.raises(InvariantViolationError, match="one_row_per_receipt"):
        prepare_campaign_data(spark, odd_files, str(tmp_path), strict=True)
    assert not any(
        table.exists() for table in SavedCampaign(spark, str(tmp_path)).tables.values()
    )
    assert (
        main(["prepare", "--input", odd_files, "--output", str(tmp_path), "--strict"])
        == 1
    )


def test_interrupted_study_resumes_without_rewriting_completed_stages(
    spark, planted_files, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "recommend_offers", interrupt)
        study.run_campaign_study(spark, planted_files, str(tmp_path))
    mtimes_before_resume = _get_file_mtimes(tmp_path)

    summary_df = study.run_campaign_study(spark, planted_files, str(tmp_path))
    changed_files = _get_file_mtimes(tmp_path).items() ^ mtimes_before_resume.items()
    changed_dirs = {path.relative_to(tmp_path).parts[0] for path, _ in changed_files}
    assert changed_dirs == {"recommendations", "rejected_requests"}

    offers = {row.offer_id: row for row in summary_df.collect()}
    spend_df = Campaign.read(spark, planted_files, "json").offer_spend_rows
    expected_counts = dict(spend_df.groupBy("offer_id").count().collect()) | {
        "unlisted": 0
    }
    assert {offer: row.spend_rows for offer, row in offers.items()} == expected_counts
    assert all(row.has_model == (row.spend_rows > 0) for row in offers.values())
    assert (offers["twin-young"].default_picks, offers["twin-young"].model_picks) == (
        1,
        3,
    )
    assert (offers["unlisted"].default_picks, offers["unlisted"].model_picks) == (0, 0)

    mtimes_after_resume = _get_file_mtimes(tmp_path)
    for overrides in ({"settings": TUNED}, {"scoring_date": date(2025, 1, 1)}):
        with pytest.raises(study.ArgumentMismatchError, match="tune|scoring_date"):
            study.run_campaign_study(spark, planted_files, str(tmp_path), **overrides)
    with pytest.raises(study.ArgumentMismatchError, match="input_folder"):
        study.run_campaign_study(spark, "other-input", str(tmp_path))
    assert _get_file_mtimes(tmp_path) == mtimes_after_resume


def test_cli_runs_prepare_train_and_recommend_end_to_end(
    spark, planted_files, tmp_path
):
    tables, models, output = (
        str(tmp_path / name) for name in ("tables", "models", "answers")
    )
    path_args = ["--tables", tables, "--models", models]
    assert main(["prepare", "--input", planted_files, "--output", tables]) == 0
    assert (
        main(["recommend", "--input", planted_files, "--output", output, *path_args])
        == 1
    )
    assert main(["train", *path_args]) == 0
    assert (
        main(["recommend", "--input", planted_files, "--output", output, *path_args])
        == 0
    )
    request_ids_df = (
        get_answers_table(spark, output).read().select("request_id").distinct()
    )
    assert_same_rows(request_ids_df, [(1,), (2,), (3,), (4,)])

    store = ModelStore(spark, models)
    assert store.load().completion.predictor.model.getNumTrees == 40
    tuning_args = [
        "--trees",
        "1",
        "--depth",
        "2",
        "--grid",
        "stepSize=0.1",
        "subsamplingRate=0.9",
    ]
    assert main(["train", *path_args, *tuning_args]) == 0
    assert {row.setting for row in store.search(COMPLETION_SEARCH).collect()} == {
        "boosted(maxIter=1, maxDepth=2, stepSize=0.1, subsamplingRate=0.9)"
    }


def test_cli_lists_and_runs_queries(spark, odd_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert (
        main(
            ["query", "clean_offers", "--input", odd_folder, "--output", str(tmp_path)]
        )
        == 0
    )
    assert "ad-long" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {"clean_offers", "result"}

import pytest

from promolens.models import scoring
from promolens.models.completion import logistic_coefficients
from promolens.models.design import CompletionDesign
from promolens.models.store import ModelStore
from promolens.operators.lift import offer_lift
from promolens.operators.recommend import (
    net_uplift,
    send_plan_forecast,
    select_top_offers,
)
from promolens.plans import serve
from promolens.plans.campaign import Campaign
from promolens.plans.train import train_models
from promolens.sources.files import Folder
from promolens.sources.scratch import get_shared_folder
from promolens.sources.tables import SavedTable
from promolens.streaming.recommendations import RecommendationStream
from tests.campaigns import (
    make_campaign,
    make_dataframe,
    make_campaign_with_known_effects,
    parse_scenario,
)
from tests.comparisons import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def campaign(spark, planted_folder):
    return Campaign.read(spark, planted_folder, reuse_timeline=True)


@pytest.fixture(scope="module")
def folders(campaign, tmp_path_factory):
    return serve.deploy(campaign, str(tmp_path_factory.mktemp("serving")))


@pytest.fixture(scope="module")
def models(spark, folders):
    return ModelStore(spark, folders[1]).load()


@pytest.fixture(scope="module")
def best(campaign, models):
    return scoring.recommend(
        campaign.customer_features(), "person", models, campaign.catalogue
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("answers"))


@pytest.fixture(scope="module")
def answers(campaign, folders, output):
    return serve.recommend_offers(campaign.table("offer_requests"), *folders, output)


def test_ranking_keeps_only_non_negative_uplift_and_breaks_ties_by_offer_id(spark):
    scores = [
        ("a", "bogo", 0.5, 9.0),
        ("a", "inf3", 0.25, 6.0),
        ("a", "disc", 0.9, 10.0),
    ]
    scores += [
        ("a", "inf4", 0.8, -1.0),
        ("b", "inf4", 0.5, 2.0),
        ("b", "inf3", 0.5, 2.0),
    ]
    scores += [("b", "disc", 0.5, 2.0), ("c", "disc", 0.5, 2.0)]
    scores_df = make_dataframe(
        spark,
        scores,
        "who STRING, offer_id STRING, probability DOUBLE, uplift_rev DOUBLE",
    )
    ranked_df = select_top_offers(
        net_uplift(scores_df, make_campaign(spark).catalogue), ["who"]
    )
    assert_same_rows(
        ranked_df.select("who", "offer_rank", "offer_id", "expected_uplift"),
        [
            ("a", 1, "bogo", 2),
            ("a", 2, "inf3", 1.5),
            ("a", 3, "disc", 0),
            ("b", 1, "inf3", 1),
            ("b", 2, "inf4", 1),
        ],
    )


def test_recommendations_match_top_ranked_scored_pairs(campaign, models, best):
    customers = campaign.customer_features()
    completion_pdf = to_pandas(scoring.score_completion(customers, models))
    spend_pdf = to_pandas(scoring.score_spend_uplift(customers, models))
    assert (len(completion_pdf), len(spend_pdf)) == (
        4 * customers.count(),
        3 * customers.count(),
    )

    pairs = spend_pdf.merge(completion_pdf[["person", "offer_id", "probability"]])
    difficulty = pairs.offer_id.map(
        dict(campaign.catalogue.offers["id", "difficulty"].collect())
    )
    pairs["expected"] = (
        pairs.offer_spend - pairs.baseline_spend - difficulty
    ) * pairs.probability
    pairs = pairs[pairs.expected >= 0]
    pairs = pairs.sort_values(["expected", "offer_id"], ascending=[False, True])
    pairs["place"] = pairs.groupby("person").cumcount() + 1
    assert_same_rows(
        best.select("person", "offer_id", "offer_rank", "expected_uplift"),
        pairs[["person", "offer_id", "place", "expected"]].itertuples(index=False),
    )


def test_forecast_accounts_for_every_member(campaign, best):
    young_df = best.where("age < 50")
    forecast = to_pandas(
        send_plan_forecast(young_df, campaign.clean_profiles, campaign.catalogue)
    )
    forecast = forecast.set_index("offer_id")
    top_offers = to_pandas(young_df.where("offer_rank = 1 AND offer_id = 'twin-young'"))
    assert forecast.sends.sum() == campaign.clean_profiles.count()
    expected_completions = top_offers.probability.sum()
    uplift = top_offers.expected_uplift.sum()
    assert list(forecast.loc["twin-young"]) == pytest.approx(
        [2, len(top_offers), expected_completions, 2 * expected_completions, uplift]
    )
    assert list(forecast.loc["rare"]) == [1, 0, 0, 0, 0]
    older_count = campaign.clean_profiles.where("age >= 50").count()
    assert list(forecast.loc["none"]) == [0, older_count, 0, 0, 0]


def test_each_route_returns_expected_response(spark, campaign, best, answers, output):
    columns = ["offer_rank", "offer_id", "probability", "expected_uplift"]

    def get_response(request_id):
        return (
            answers.where(f"request_id = {request_id}")
            .orderBy("offer_rank")
            .select(*columns)
        )

    assert get_response(1).count() > 0
    assert_same_rows(
        get_response(1), best.where("person = 'c20'").select(*columns), tolerance=0
    )
    assert get_response(2).first().offer_id == "twin-young"
    assert get_response(3).first().offer_id == "twin-old"
    lift_df = offer_lift(campaign.stored_features).where("lift_rank <= 3")
    assert_same_rows(
        get_response(4),
        lift_df.select("lift_rank", "offer_id", "prob_comp", "expected_uplift"),
    )
    assert answers.where("request_id > 4").isEmpty()

    rejected_df = SavedTable(
        spark, f"{output}/rejected_requests", serve.REJECTED_SCHEMA
    ).read()
    assert_same_rows(
        rejected_df.select("request_id", "reason"),
        [(5, "unknown_customer"), (6, "missing_detail")],
    )


def test_stream_processes_requests_exactly_once_and_matches_batch(
    spark, campaign, folders, answers, tmp_path
):
    requests = campaign.table("offer_requests")
    input_dir = str(tmp_path / "inbox")
    scratch = Folder(spark, get_shared_folder(spark))
    names_before = scratch.names()
    recommender = serve.Recommender.load(spark, *folders)
    for batch_filter in ("request_id IN (1, 4, 5)", "true"):
        requests.where(batch_filter).write.mode("append").parquet(input_dir)
        stream = RecommendationStream(spark, str(tmp_path / "out"), recommender)
        stream.start(input_dir).awaitTermination()
    stream.take_in(requests, "batch-1")
    assert_same_rows(stream.answers(), answers)
    assert sorted(row.request_id for row in stream.rejected().collect()) == [5, 6]
    assert scratch.names() == names_before


def test_serving_reads_only_saved_summary_tables(
    campaign, folders, tmp_path, monkeypatch
):
    tables_read = set()
    original_read = SavedTable.read

    def spy_read(table):
        tables_read.add(table.versions.folder.path.rpartition("/")[2])
        return original_read(table)

    monkeypatch.setattr(SavedTable, "read", spy_read)
    serve.recommend_offers(campaign.table("offer_requests"), *folders, str(tmp_path))
    assert tables_read == {"members", "offer_lift", "clean_offers", "tenure"}


def test_hundreds_of_unknown_offer_ids_are_all_modelled(spark):
    tables = make_campaign_with_known_effects(customers=600)
    for i in range(600):
        tables["offer_events"] += parse_scenario(f"c{i}", f"R 700 stray-{i}")
    campaign = make_campaign(spark, **tables)
    num_offers = 604
    design = CompletionDesign.of(campaign.stored_features)
    indicators = design.nonzero_terms(campaign.stored_features).where(
        "term LIKE 'offer:%'"
    )
    assert indicators.select("term_index").distinct().count() == num_offers

    weights = dict(logistic_coefficients(campaign.stored_features).collect())
    assert len(weights) == 1 + 12 + 13 * num_offers
    assert weights["age:twin-young"] < 0 < weights["age:twin-old"]

    models = train_models(campaign, evaluate=False).models
    ranked_df = scoring.recommend(
        campaign.customer_features(), "person", models, campaign.catalogue
    )
    top_offers = to_pandas(ranked_df.where("offer_rank = 1 AND age < 45"))
    assert (top_offers.offer_id == "twin-young").mean() > 0.9

import pytest

from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.funnel import OUTCOME_COLUMNS, offer_funnel
from promolens.operators.lift import offer_lift
from promolens.operators.quality import (
    InvariantViolationError,
    funnel_invariants,
    enforce_invariants,
)
from promolens.operators.timeline import select_attribution_events
from tests import brute_force
from tests.campaigns import (
    SHORT_OFFERS,
    make_campaign,
    event,
    member,
    make_random_log,
    parse_scenario,
)
from tests.comparisons import assert_same_rows

# Per customer: input events, expected receipts as "offer sent viewed completed amount", and
# expected organic purchases as "hour amount".
CASES = {
    "plain_success": (
        "T 0 4; R 0 bogo; V 6 bogo; C 12 bogo; T 12 15",
        "bogo 0 6 12 15",
        "0 4",
    ),
    "completed_before_viewing": (
        "R 0 bogo; C 6 bogo; T 6 9; V 12 bogo",
        "bogo 0 12 - -",
        "6 9",
    ),
    "bounds_are_inclusive": (
        "R 0 bogo; V 120 bogo; C 120 bogo; T 120 11",
        "bogo 0 120 120 11",
        "",
    ),
    "view_after_expiry_counts": (
        "R 0 inf3; V 78 inf3; T 84 7",
        "inf3 0 78 - -",
        "84 7",
    ),
    "latest_receipt_gets_the_view": (
        "R 0 disc; R 24 disc; V 30 disc",
        "disc 0 - - -; disc 24 30 - -",
        "",
    ),
    "repeated_completion_counts_once": (
        "R 0 disc; V 6 disc; R 24 disc; V 30 disc; C 36 disc; C 36 disc; T 36 22",
        "disc 0 6 - -; disc 24 30 36 22",
        "",
    ),
    "second_completion_falls_back": (
        "R 0 disc; V 6 disc; R 24 disc; V 30 disc; C 36 disc; T 36 12; C 48 disc; T 48 14",
        "disc 0 6 48 14; disc 24 30 36 12",
        "",
    ),
    "one_purchase_serves_two_offers": (
        "R 0 bogo; R 0 disc; R 0 inf4; V 6 bogo; V 6 disc; V 6 inf4; C 12 bogo; C 12 disc; T 12 20",
        "bogo 0 6 12 20; disc 0 6 12 20; inf4 0 6 - -",
        "",
    ),
    "adverts_take_turns": (
        "R 0 inf4; R 0 inf3; V 6 inf4; V 12 inf3; T 18 3; T 24 5; T 30 8",
        "inf3 0 12 18 3; inf4 0 6 24 5",
        "30 8",
    ),
    "expired_advert_blocks_nothing": (
        "R 0 inf4; R 0 inf3; V 6 inf4; V 12 inf3; T 84 6",
        "inf3 0 12 - -; inf4 0 6 84 6",
        "",
    ),
    "net_of_zero": (
        "T 0 100; R 6 bogo; V 6 bogo; C 12 bogo; T 12 5",
        "bogo 6 6 12 5",
        "0 100",
    ),
    "same_hour_history": (
        "R 0 bogo; T 6 10; T 24 20; V 24 bogo; R 24 disc; V 30 disc",
        "bogo 0 24 - -; disc 24 30 - -",
        "6 10; 24 20",
    ),
    "buyer_without_offers": ("T 6 2", "", "6 2"),
}


def _parse(text):
    def parse_token(token):
        return None if token == "-" else int(token) if token.isdigit() else token

    return [tuple(map(parse_token, row.split())) for row in text.split(";") if row]


def _get_outcomes(campaign):
    return offer_funnel(campaign.timeline, campaign.catalogue).select(
        *RECEIPT_KEY, *OUTCOME_COLUMNS
    )


@pytest.fixture(scope="module")
def cases(spark):
    log = [
        row
        for person, (events, _, _) in CASES.items()
        for row in parse_scenario(person, events)
    ]
    return make_campaign(
        spark, offer_events=log, profiles=[member(person) for person in CASES]
    )


@pytest.fixture(scope="module")
def case_results(cases):
    return (
        _get_outcomes(cases).drop("time_trans").collect(),
        cases.organic_purchases.collect(),
    )


@pytest.mark.parametrize("person", CASES)
def test_attribution_rule(case_results, person):
    for rows, expected in zip(case_results, CASES[person][1:]):
        assert_same_rows(
            [row[1:] for row in rows if row.person == person], _parse(expected)
        )


def test_prior_features_include_same_hour_purchases_but_not_views(cases):
    row = cases.features.filter(
        "person = 'same_hour_history' AND offer_id = 'disc'"
    ).first()
    assert (row.num_purch_prior, row.avg_purch_amt_prior, row.freq_purch_prior) == (
        2,
        15,
        12,
    )
    assert (row.num_rec_prior, row.num_view_prior, row.num_comp_prior) == (1, 0, 0)


def test_lift_excludes_zero_net_receipts_from_prior_spend(cases):
    expected = [
        ("disc", 8, 7, 4, 1 / 2, 15.0, 15 / 7, 45 / 7, 1),
        ("bogo", 6, 6, 4, 2 / 3, 7.75, 0.8, 13.9 / 3, 2),
        ("inf4", 3, 3, 2, 2 / 3, 5.5, 0.0, 11 / 3, 3),
        ("inf3", 3, 3, 1, 1 / 3, 3.0, 0.0, 1.0, 4),
    ]
    assert_same_rows(offer_lift(cases.features), expected)


def test_valid_log_passes_strict_mode(cases):
    enforce_invariants(funnel_invariants(cases.events, cases.timeline))


@pytest.mark.parametrize(
    ("events", "outcome", "rule"),
    [
        ("R 0 bogo; R 0 bogo", "0 - - - -", "one_row_per_receipt"),
        ("V 0 bogo; R 6 bogo", "6 - - - -", "every_view_attributed"),
        ("R 0 bogo; V 6 bogo; V 12 bogo", "0 6 - - -", "every_view_attributed"),
        ("R 0 bogo; V 6 bogo; C 12 bogo", "0 6 12 - -", "completion_has_purchase"),
        (
            "R 0 bogo; V 6 bogo; C 9 bogo; T 9 6; T 9 8",
            "0 6 9 9 8",
            "completion_purchase_unique",
        ),
    ],
)
def test_invalid_log_is_attributed_but_fails_strict_mode(spark, events, outcome, rule):
    campaign = make_campaign(spark, offer_events=parse_scenario("p", events))
    assert_same_rows(_get_outcomes(campaign), _parse(f"p bogo {outcome}"))
    with pytest.raises(InvariantViolationError) as exc_info:
        enforce_invariants(funnel_invariants(campaign.events, campaign.timeline))
    assert exc_info.value.rules == [rule]


@pytest.mark.parametrize("seed", [1, 2])
def test_attribution_matches_brute_force_on_random_logs(spark, seed):
    log = make_random_log(seed, customers=1500)
    campaign = make_campaign(spark, offers=SHORT_OFFERS, offer_events=log)
    expected_funnel, expected_organic = brute_force.attribute(SHORT_OFFERS, log)
    assert_same_rows(_get_outcomes(campaign), expected_funnel)
    assert_same_rows(campaign.organic_purchases, expected_organic)


def test_attributed_purchases_per_hour_can_reach_catalogue_limit(spark):
    offers = [("bogo", "bogo", 1, 1, 1.0, []), ("ad", "informational", 0, 0, 0.25, [])]
    log = [event("p", code, hour, "ad") for hour in range(10) for code in "RV"]
    log += parse_scenario("p", "R 0 bogo; V 0 bogo; C 9 bogo")
    log += [event("p", "T", 9, amount) for amount in range(1, 31)]
    campaign = make_campaign(spark, offers=offers, offer_events=log)
    assert campaign.catalogue.claims_per_hour == 8
    attributed = _get_outcomes(campaign).filter("amount IS NOT NULL")
    assert sorted(row.amount for row in attributed.collect()) == list(range(23, 31))
    assert_same_rows(
        campaign.organic_purchases, [("p", 9, amount) for amount in range(1, 23)]
    )


def test_hot_key_timeline_scales_with_hours_not_purchases(spark):
    log = [event("till", "T", i % 5, i / 100) for i in range(20_000)]
    campaign = make_campaign(spark, offers=SHORT_OFFERS, offer_events=log)
    hourly_rows = campaign.timeline.collect()
    assert len(hourly_rows) == 5
    assert all(
        len(row.organic_amounts) == campaign.catalogue.claims_per_hour
        for row in hourly_rows
    )
    assert sum(row.organic_spend for row in hourly_rows) == pytest.approx(
        sum(range(20_000)) / 100
    )
    assert campaign.organic_purchases.count() == 20_000
    attribution_events = select_attribution_events(campaign.events, campaign.catalogue)
    assert attribution_events.count() == 5 * campaign.catalogue.claims_per_hour

"""Tests that joining backtest sends to ranked predictions reuses the ranking's partitioning."""

import re

from promolens.operators.recommend import mark_top_offers
from promolens.plans.backtest import with_predictions
from tests.campaigns import make_dataframe


def test_join_does_not_reshuffle_ranked_predictions(spark, capsys):
    scores = make_dataframe(
        spark,
        [
            ("ann", "a", 0.5, 9.0, 2.0),
            ("ann", "b", 0.5, 9.0, 4.0),
            ("bob", "a", 0.5, 9.0, -2.0),
        ],
        "person STRING, offer_id STRING, probability DOUBLE, offer_spend DOUBLE, net_uplift DOUBLE",
    )
    expected = [
        ("ann", "a", 1.0, 2),
        ("ann", "a", 1.0, 2),
        ("ann", "c", None, None),
        ("bob", "a", -1.0, None),
        ("eve", "a", None, None),
    ]
    sends = make_dataframe(
        spark, [row[:2] for row in expected], "person STRING, offer_id STRING"
    )
    joined = with_predictions(sends, mark_top_offers(scores, ["person"]))
    joined.explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"hashpartitioning\(\w+#\d+, \d+\)", plan))
        == plan.count("Exchange")
        == 2
    )
    actual = joined.select(
        "person", "offer_id", "expected_uplift", "offer_rank"
    ).collect()
    assert sorted(map(tuple, actual)) == expected

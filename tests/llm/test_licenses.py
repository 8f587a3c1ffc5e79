import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm.license_templates import TEMPLATES
from promolens.llm.licenses import MIN_COVERAGE, LicenseScanner, scan_licenses
from promolens.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import documents, make_edge_case_texts, prose

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)


@given(st.permutations(range(8)))
@settings(deadline=None)
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    longer_candidates = itertools.combinations(values, len(subsequence) + 1)
    assert not any(
        list(candidate) == sorted(candidate) for candidate in longer_candidates
    )


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
@settings(deadline=None)
def test_align_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_align_matches_repeated_tokens_between_anchors():
    pairs = align("the x one the y two the".split(), "the one the two the".split())
    assert pairs == [(0, 0), (2, 1), (3, 2), (5, 3), (6, 4)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_scanner_detects_consecutive_occurrences_of_each_template(template):
    rng = random.Random(17)
    matches = SCANNER.scan(
        f"{prose(rng, 50)} {template.text.upper()} {template.text} the end"
    )
    assert [(m["license"], m["coverage"]) for m in matches] == [
        (template.license, 1.0)
    ] * 2


def test_scan_licenses_detects_licenses_and_returns_null_for_edge_cases(spark):
    rng = random.Random(18)
    scattered_text = " ".join(
        f"{word} {prose(rng, 9)}" for word in "all rights reserved".split()
    )
    texts = [
        "🙂 é. Distributed under the MIT license!",
        f"{prose(rng, 30_000)} Licensed under CC BY-NC 4.0.",
        "Released under the Example License, says MIT.",
        scattered_text,
    ]
    actual = scan_licenses(
        documents(spark, [*enumerate(texts), *make_edge_case_texts()])
    ).collect()
    assert [row[1:3] for row in actual[:2]] == [("MIT", 0.8), ("CC-BY-NC-4.0", 1.0)]
    (match,) = actual[0].matches
    assert texts[0][match.start : match.end] == "under the MIT license"
    assert [row[1:] for row in actual[2:]] == [(None, 0.0, [])] * (
        2 + len(make_edge_case_texts())
    )

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from promolens.llm.markov import MarkovModel, count_ngrams
from promolens.llm.url_filter import UrlModel, classify_urls, seed_examples
from tests.llm.corpora import PAGES_SCHEMA, table, with_conflicting_columns


def make_synthetic_urls(rng: random.Random, stems: str, count: int) -> list[str]:
    return [
        f"https://{''.join(rng.sample(stems.split(), 2))}{rng.randrange(99)}.example.com/{n}"
        for n in range(count)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/a://b\nc": (
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        "://org/fr/#": ("org", "/fr/", "org/fr/", "allow"),
        "http://É.internet/": ("É.internet", "/", None, "allow"),
        "http://a.org/" + "p" * 400_000: ("a.org", "/" + "p" * 400_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        table(spark, [(None, url, None) for url in cases] * 2, PAGES_SCHEMA)
    )
    actual = classify_urls(pages, UrlModel.fit(seed_examples(pages))).collect()
    assert [row[1:5] for row in actual] == [*cases.values()] * 2


def test_likelihoods_match_witten_bell_smoothing(spark):
    training, order = ["abab", "abc", "", "cé"], 2

    def get_ngrams(string):
        symbols = [256] * order + [*string.encode(), 256]
        return [tuple(symbols[i : i + order + 1]) for i in range(len(symbols) - order)]

    counts = Counter(
        ngram[i:] for s in training for ngram in get_ngrams(s) for i in range(order + 1)
    )

    def probability(ngram):
        if not ngram:
            return 1 / 257
        next_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff = probability(ngram[1:])
        return (
            (counts[ngram] + len(next_counts) * backoff)
            / (sum(next_counts) + len(next_counts))
            if next_counts
            else backoff
        )

    examples = table(
        spark, [(True, s) for s in training], "label boolean, string string"
    )
    model = MarkovModel.fit(count_ngrams(examples, order), order, max_grams=1000)
    strings = ["abab", "", "zzz", "éa"]
    expected = [
        np.mean([-np.log2(probability(ngram)) for ngram in get_ngrams(s)])
        for s in strings
    ]
    assert model.bits_per_character(pa.array(strings)) == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [200_000, 600])
def test_classifies_held_out_urls_accurately(spark, max_grams):
    rng = random.Random(16)
    benign_urls = make_synthetic_urls(
        rng, "news garden library recipe science travel museum school", 900
    )
    spam_urls = make_synthetic_urls(
        rng, "casino lucky win bets pills cheap jackpot bonus", 300
    )
    examples = [(url, False) for url in benign_urls[200:]] + [
        (url, True) for url in spam_urls[200:]
    ]
    examples += [(None, True), (benign_urls[0], None)]
    labelled_df = table(spark, examples, "url string, rejected boolean")
    model = UrlModel.fit(labelled_df, max_grams=max_grams)
    assert len(model.accepted.grams) <= max_grams
    pages = table(
        spark,
        [(n, url, "") for n, url in enumerate(benign_urls[:200] + spam_urls[:200])],
        PAGES_SCHEMA,
    )
    verdicts = classify_urls(pages, model, rules=[]).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id >= 200) for row in verdicts) >= 396
    )


def test_scores_are_independent_of_in_memory_ngram_limit(spark, monkeypatch):
    monkeypatch.setattr("promolens.llm.markov.SLICE_BYTES", 2000)
    rng = random.Random(23)
    urls = make_synthetic_urls(rng, "news garden library recipe science travel", 300)
    urls += make_synthetic_urls(rng, "casino- lucky- pills-", 40)
    urls += ["http://é.example/" + "z" * 5000, None]
    pages = table(spark, [(n, url, "") for n, url in enumerate(urls)], PAGES_SCHEMA)
    examples = seed_examples(pages.filter("page_id < 330"))
    full_model = UrlModel.fit(examples)
    expected = sorted(classify_urls(pages, full_model).collect())
    assert 50 < len(full_model.rejected.grams) < len(full_model.accepted.grams)
    for max_grams in (50, len(full_model.rejected.grams)):
        model = UrlModel.fit(examples, max_grams=max_grams)
        assert (
            len(model.accepted.grams) == max_grams
            and model.threshold == full_model.threshold
        )
        assert sorted(classify_urls(pages, model).collect()) == expected

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from promolens.llm import quality
from promolens.llm.workspace import store
from tests.llm.corpora import documents, make_edge_case_texts, prose, table, words

LABELS_SCHEMA = "doc_id long, quality int"


def counts_by_brute_force(text: str | None) -> tuple:
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens),
    )


def make_text_with_symbols(rng: random.Random, ratio: float) -> str:
    """Generate 100 words of synthetic prose, appending a symbol to the given fraction of them."""
    return " ".join(
        w + "#" * (i < ratio * 100) for i, w in enumerate(prose(rng, 100).split())
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(11)
    texts = [
        "a b c a b c d",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
        "ha " * 30_000,
        "😀 " * 3,
    ]
    texts += [" ".join(rng.choices("abcde\n", k=size)) for size in range(2, 120, 3)]
    rows = [*enumerate(texts), *make_edge_case_texts()]
    actual = quality.assess_quality(
        documents(spark, rows), table(spark, [], LABELS_SCHEMA)
    ).collect()
    expected = Counter((doc_id, *counts_by_brute_force(text)) for doc_id, text in rows)
    assert Counter((*row[:6], row.base_failed) for row in actual) == expected
    assert all(row.kept != row.base_failed for row in actual)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 10), (3, 200), (10, 10), (900, 20_000)]
    cdf = quality.binomial_cdf(col("k"), col("n"), 0.05)
    actual = [
        row[0] for row in table(spark, cases, "k long, n long").select(cdf).collect()
    ]
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_per_stratum_cutoffs_generalize_to_unlabelled_documents(spark):
    rng = random.Random(12)
    symbol_ratio_ranges = {
        ("prose", 1): (0, 0.02),
        ("prose", 0): (0.15, 0.6),
        (None, 1): (0, 0.35),
        (None, 0): (0.2, 0.6),
    }
    groups = [group for group in symbol_ratio_ranges for _ in range(800)]
    rows = [
        (
            n,
            make_text_with_symbols(rng, rng.uniform(*symbol_ratio_ranges[group])),
            group[0],
        )
        for n, group in enumerate(groups)
    ]
    labels = [(n, label) for n, (_, label) in enumerate(groups) if n % 2]
    labels += [(None, 0), (0, None), (1, 0), (1, 1)]
    docs = documents(spark, rows)
    filtered_df = quality.filter_quality(docs, table(spark, labels, LABELS_SCHEMA))
    assert filtered_df.dtypes == docs.dtypes
    pass_counts = Counter(
        groups[row.doc_id] for row in filtered_df.filter("doc_id % 2 = 0").collect()
    )
    assert pass_counts["prose", 1] == 400 and pass_counts["prose", 0] == 0
    assert pass_counts[None, 1] >= 0.95 * 400 and pass_counts[None, 0] < 0.5 * 400


def test_per_stratum_cutoffs_require_enough_independent_labels(spark):
    rng = random.Random(13)
    # With zero rejections, a single hypothesis test needs 59 trials, but three tests need 80 each.
    rows = [(prose(rng, 60), "enough") for _ in range(80)]
    rows += [(prose(rng, 60), "few") for _ in range(79)] + [
        (prose(rng, 60), "copies")
    ] * 200
    graded_df = store(
        quality.grade_documents(documents(spark, [(n, *r) for n, r in enumerate(rows)]))
    )
    labels_df = table(spark, [(n, 1) for n in range(len(rows))], LABELS_SCHEMA)

    def get_pooled_flags(**options):
        cutoffs_df = quality.choose_cutoffs(
            graded_df, labels_df, quality.QualitySettings(**options)
        )
        return dict(
            cutoffs_df.selectExpr(
                "get_json_object(stratum, '$.lang')", "pooled"
            ).collect()
        )

    assert get_pooled_flags(pool_small_strata=False) == {"enough": False}
    assert get_pooled_flags() == {"enough": False, "few": True, "copies": True}

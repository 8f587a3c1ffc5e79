import math
from collections import Counter

import pytest

from promolens.llm.mixing import sample_copy_counts, mix_sources, source_rates
from tests.llm.corpora import documents, make_edge_case_texts, words


def make_sized_documents(sizes: dict) -> list[tuple]:
    return [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]


def test_default_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    docs_df = documents(
        spark, make_sized_documents({None: 400, "é": 0, "a": 300, "Z": 10, "b": 290})
    )
    actual = {
        row.source: (row.weight, row.target) for row in source_rates(docs_df).collect()
    }
    assert actual == {
        "Z": (3, 20),
        "a": (1, 450),
        "b": (2, 580),
        "é": (3, 0),
        None: (1, 450),
    }


def test_explicit_weights_exclude_unlisted_sources_and_respect_max_rate(spark):
    docs_df = documents(spark, make_sized_documents({"a": 100, None: 50, "c": 850}))
    rates_df = source_rates(docs_df, {"a": 1, None: 1}, budget=1.0, max_rate=3.0)
    assert {row.source: row.rate for row in rates_df.collect()} == {
        "a": 3,
        None: 3,
        "c": 0,
    }


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(
    spark, no_broadcasts
):
    sources = ["hot"] * 3 + ["a", "b", None]
    rows = [(n, "w " * (5 + n % 11), "en", sources[n % 6]) for n in range(12_000)]
    docs_df = documents(spark, rows)
    rates_df = source_rates(docs_df)
    mixed_df = mix_sources(docs_df, rates_df)
    assert mixed_df.dtypes == docs_df.dtypes
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    for source, _, _, target, rate in rates_df.collect():
        source_rows = [row for row in rows if row[3] == source]
        assert {copy_counts[row[0]] for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        n_sampled_words = sum(
            copy_counts[row[0]] * len(words(row[1])) for row in source_rows
        )
        assert n_sampled_words == pytest.approx(target, rel=0.03)
    repartitioned_df = mix_sources(docs_df.repartition(5), rates_df).select("doc_id")
    assert Counter(row.doc_id for row in repartitioned_df.collect()) == copy_counts


def test_edge_case_rows_get_word_counts_and_duplicates_get_equal_copy_counts(spark):
    docs_df = documents(spark, make_edge_case_texts())
    sampled_rows = sample_copy_counts(docs_df, source_rates(docs_df)).collect()
    expected = Counter(
        (doc_id, len(words(text))) for doc_id, text in make_edge_case_texts()
    )
    assert Counter((row.document.doc_id, row.size) for row in sampled_rows) == expected
    assert {row.copies for row in sampled_rows} == {1, 2}
    assert len({row.copies for row in sampled_rows if row.document.doc_id == 906}) == 1

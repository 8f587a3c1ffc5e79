"""Tests for the built-in reports and the corpus pipeline, using sample and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from promolens.llm import queries, spotsigs
from promolens.llm.vocabulary import Vocabulary
from promolens.llm.workspace import Workspace, store
from promolens.sources.files import Folder
from promolens.sources.scratch import get_shared_folder
from tests.comparisons import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    words,
)

REPORTS = [
    queries.url_verdicts,
    queries.token_files,
    queries.bpe_round_trip,
    queries.license_scan,
    queries.warc_revisits,
    queries.substring_dedup,
    queries.quality_rules,
    queries.source_mix,
    queries.jaccard_groups,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_sample_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def empty_folder(sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-documents")
    for name in ("documents", "pages", "labels"):
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_match_documents_handles_empty_input(spark):
    assert spotsigs.match_documents(documents(spark, [])).collect() == []


def test_jaccard_groups_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.JACCARD_GROUPS_SQL).fetchall()
    assert_same_rows(queries.jaccard_groups(spark, sample_folder), expected)


def test_jaccard_groups_count_links_per_document(spark, tmp_path):
    # Synthetic texts form a chain: each matches the next, and the first has an exact duplicate.
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 104))
        for start in (0, 0, 10, 20, 500)
    ]
    docs = documents(spark, enumerate([*texts, None]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.jaccard_groups(spark, str(tmp_path)).select(
        "doc_id", "n_members", "n_links"
    )
    expected = [(0, 4, 2), (1, 4, 2), (2, 4, 3), (3, 4, 1), (4, 1, 0), (5, 1, 0)]
    assert sorted(actual_df.collect()) == expected


def test_substring_dedup_counts_input_bytes_and_removes_repeats_of_400_or_more(
    spark, tmp_path
):
    # Two synthetic passages of over 50 words, each occurring twice: 399 bytes and 400 bytes.
    short, long = (" ".join(f"{prefix}{n}" for n in range(200)) for prefix in "xy")
    texts = [
        f"a{short[:399]}a",
        f"b{short[:399]}b",
        f"c{long[:400]}c",
        f"d{long[:400]}d",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    unchanged = [(n, 401, 0, 0, sha256(texts[n])) for n in (0, 1)]
    deduplicated = [(2, 402, 400, 1, sha256("cc")), (3, 402, 400, 1, sha256("dd"))]
    assert_same_rows(
        queries.substring_dedup(spark, str(tmp_path)), unchanged + deduplicated
    )


def test_token_digests_match_whole_text_encoding(spark, sample_folder):
    tokenizer = Vocabulary.from_json().load()
    start = 0
    token_file_rows = []
    round_trip_rows = []
    for row in sorted(
        read_sample_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        doc_id, text = row["doc_id"], row["text"]
        ids = tokenizer.encode(text).ids
        token_file_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        digests = sha256(" ".join(map(str, ids))), sha256(text)
        round_trip_rows.append((doc_id, len(ids), *digests, len(text)))
        start += len(ids) + 1
    assert_same_rows(queries.token_files(spark, sample_folder), token_file_rows)
    assert_same_rows(queries.bpe_round_trip(spark, sample_folder), round_trip_rows)


def test_each_pipeline_stage_takes_effect(spark, sample_folder):
    rng = random.Random(19)
    original = prose(rng, 300)
    passage = prose(rng, 55)
    clean = [
        (n, prose(rng, 120), None, rng.choice(["a", "b", None]))
        for n in range(1000, 1060)
    ]
    injected = [
        (2000, original),
        (2001, apply_random_edits(rng, original, 2)),
        (2002, "spam " * 200),
    ]
    injected += [(n, f"{prose(rng, 150)}\n{passage}") for n in (2003, 2004)]
    docs = documents(spark, [*clean, *injected, *make_edge_case_texts()])
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, sample_folder))
        assert result.dtypes == docs.dtypes
        docs = result
        outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert filtered.keys().isdisjoint([2002, *range(900, 906)]) and filtered[906] == 2
    assert filtered - deduplicated == Counter([2001, 906, None])
    assert trimmed == deduplicated
    texts = {row.doc_id: row.text for row in outputs[2]}
    assert all(texts[doc_id] == text for doc_id, text, *_ in [*clean, injected[0]])
    assert len(words(texts[2003])) <= 150 and len(words(texts[2004])) <= 150
    assert mixed != trimmed and set(mixed.values()) >= {1, 2}

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sample_folder).collect()
    decoded = Counter((row.doc_id, row.decoded_sha256) for row in tokens)
    assert decoded == Counter((row.doc_id, sha256(row.text)) for row in outputs[3])


def test_workspace_cleans_up_only_its_own_tables(spark):
    result = store(spark.range(3))
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    with pytest.raises(InterruptedError), Workspace(spark, "test") as workspace:
        assert workspace.store(result).count() == 3
        raise InterruptedError
    assert shared_folder.names() == names_before and result.count() == 3

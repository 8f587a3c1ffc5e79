"""Predefined reports, each applying one corpus operator to a full table in a Parquet directory."""

from pyspark.sql import DataFrame, SparkSession

from promolens.llm import (
    bpe,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_store,
    url_filter,
    warc,
)
from promolens.llm.vocabulary import Vocabulary
from promolens.sources.scratch import new_scratch_path

END_OF_DOCUMENT = 2

# Digests of the encoded and decoded output, used to compare runs.
TOKEN_DIGESTS = (
    "bigint(size(ids)) AS n_tokens",
    "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a single file or a directory of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using URL rules or character models trained on the same pages."""
    pages = read_table(spark, folder, "pages")
    return url_filter.classify_urls(
        pages, url_filter.UrlModel.fit(url_filter.seed_examples(pages))
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to random-access token files, then read back and summarize each one."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "token-files")
    token_dataset = token_store.write_tokens(
        docs, output_path, Vocabulary.from_json(), END_OF_DOCUMENT
    )
    return token_dataset.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; return both digests and the count of code points covered."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_documents(docs, Vocabulary.from_ranks(), decode=True).selectExpr(
        "doc_id",
        *TOKEN_DIGESTS,
        "bigint(coalesce(try_element_at(ends, -1), 0)) AS chars_covered",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's highest-coverage license, plus all matches and positions as JSON."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "license",
        "coverage",
        "bigint(size(matches)) AS n_matches",
        "to_json(matches) AS matches",
    )


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back each record's metadata."""
    output_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), output_path)
    return warc.read_archives(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 400+ bytes, and hash the remainder."""
    return repeated_passages.find_repeated_spans(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "document.doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the risk-controlled cutoffs."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.assess_quality(docs, labels)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the weighted mix, with its source's target."""
    docs = read_table(spark, folder, "documents")
    return mixing.sample_copy_counts(docs, mixing.source_rates(docs)).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group and link count at Jaccard >= 80% over five-word shingles."""
    return near_duplicates.group_and_count_links(read_table(spark, folder, "documents"))


# DuckDB equivalent of jaccard_groups, comparing every pair of documents that share a shingle.
JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, unnest(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda place: array_to_string(words[place + 1 : place + 5], ' '))) AS shingle
    FROM texts
),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
links AS MATERIALIZED (
    SELECT pair.node, other
    FROM (
        SELECT a.node, b.node AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) pair
    JOIN sizes a ON a.node = pair.node
    JOIN sizes b ON b.node = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
degrees AS (SELECT node, count(*) AS degree FROM links WHERE node != other GROUP BY node),
reached(node, other) AS (
    SELECT node, node FROM texts
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(member.doc_id) AS component_id,
    count(*) AS n_members, coalesce(degree, 0) AS n_links
FROM texts own
LEFT JOIN sizes USING (node)
LEFT JOIN degrees USING (node)
JOIN reached USING (node)
JOIN texts member ON member.node = reached.other
GROUP BY own.node, own.doc_id, size, degree
"""

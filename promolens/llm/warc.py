"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Headers are grouped by payload digest to find the original of each payload, and the other headers
are joined to it. A payload is shuffled at most once per task, however many pages share it.

The original is the page with the largest ``page_id``; null is smallest, and ``url`` breaks ties.
Among duplicate rows, one is the response and the rest are revisits. Null ``html`` is an empty payload.
A null or empty ``url`` is written as ``about:blank``, and unsafe characters are percent-encoded.
"""

import base64
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import union_all
from promolens.functions.skew import salted_left_join, repartition_by_hash
from promolens.llm.arrays import SLICE_BYTES, slice_batches
from promolens.llm.task_files import (
    MANIFEST,
    create_file,
    resolve_uri,
    open_file,
    require_empty_folder,
)
from promolens.llm.text import content_hash, text_or_empty
from promolens.llm.warc_records import (
    header_block,
    pack_record,
    read_records,
    split_http,
)
from promolens.llm.workspace import Workspace, store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_FILE_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 6,
) -> DataFrame:
    """Write one WARC record per row to a new or empty directory and return the file manifest.

    Payloads under ``min_revisit_bytes`` are not deduplicated. Records are dated ``captured_at``
    (default: now) and get new IDs that are stable across task retries.
    """
    spark = pages.sparkSession
    require_empty_folder(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(resolve_uri(spark, output_dir), warc_date, gzip_level)
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        content_hash(payload).alias("digest"),
        payload.alias("payload"),
    )
    is_dedup_candidate = length("payload") >= min_revisit_bytes
    dedup_candidates = captures.where(is_dedup_candidate)
    with Workspace(spark, "warc") as workspace:
        record_dfs = [
            _build_responses(dedup_candidates),
            _build_revisits(dedup_candidates, workspace),
        ]
        if min_revisit_bytes > 0:
            record_dfs.append(
                workspace.store(_with_row_id(captures.where(~is_dedup_candidate)))
            )
        return store(
            union_all(record_dfs).mapInArrow(writer.write_file, _FILE_SCHEMA),
            f"{output_dir}/{MANIFEST}",
        )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ID to distinguish duplicate rows. IDs are stable only once materialized."""
    return df.withColumn("serial", monotonically_increasing_id())


def _build_responses(captures: DataFrame) -> DataFrame:
    return captures.groupBy("digest").agg(
        *aliased_columns(page="max(page)", payload="first(payload)")
    )


def _build_revisits(captures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the header of each duplicate page, joined to the original page for its payload."""
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
    ]
    headers = workspace.store(
        _with_row_id(captures.selectExpr("page", "digest", *payload_exprs))
    )
    originals = workspace.store(
        headers.groupBy("digest")
        .agg(*aliased_columns(original="max(struct(page, serial))", count="count(*)"))
        .where("count > 1")
    )
    return (
        salted_left_join(
            headers, originals, "digest", salt_by="serial", counts=originals
        )
        .where("serial != original.serial")
        .selectExpr(*headers.columns, "original.page AS original", "X'' AS payload")
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URL_PUNCTUATION)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


class _ArchiveWriter:
    def __init__(self, folder: str, date: str, gzip_level: int):
        self._folder = folder
        self._date = date
        self._gzip_level = gzip_level
        self._run = uuid.uuid4()

    def write_file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with create_file(self._folder, filename) as file:
            warcinfo_fields = {
                "WARC-Filename": filename,
                "Content-Type": "application/warc-fields",
            }
            file.write(
                self._pack(
                    "warcinfo",
                    filename,
                    warcinfo_fields,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for record_count, row in enumerate(itertools.chain([first_row], rows), 1):
                file.write(self._page_record(row))
            manifest_entry = {
                "file": filename,
                "n_records": record_count,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([manifest_entry])

    def _record_id(self, record_key: str) -> str:
        return f"<{uuid.uuid5(self._run, record_key).urn}>"

    def _pack(
        self, record_type: str, record_key: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(record_key),
            "WARC-Date": self._date,
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        }
        return pack_record(common_fields | fields, block, self._gzip_level)

    def _page_record(self, row: dict) -> bytes:
        original = row["original"]
        payload = row["payload"]
        original_key = row["digest"].hex()
        fields = {
            "WARC-Target-URI": _target_uri(row["page"]),
            "WARC-Payload-Digest": _format_digest(
                row["sha1"] or hashlib.sha1(payload).digest()
            ),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": row["page"]["page_id"],
        }
        if original:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original_key),
                "WARC-Refers-To-Target-URI": _target_uri(original),
                "WARC-Refers-To-Date": self._date,
                "WARC-Truncated": "length",
                "Refers-To-Page-ID": original["page_id"],
            }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": row["payload_bytes"] if original else len(payload),
        }
        record_key = (
            original_key if row["serial"] is None else f"{original_key}/{row['serial']}"
        )
        block = header_block("HTTP/1.1 200 OK", http_headers) + payload
        return self._pack(
            "revisit" if original else "response", record_key, fields, block
        )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records in a directory, with one task per file.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, which only responses contain.
    ``refers_to`` is the page ID of a revisit's response. A digest mismatch raises an error.
    """
    archive_uri = resolve_uri(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename in (
            filename for batch in batches for filename in batch["file"].to_pylist()
        ):
            with open_file(archive_uri, filename) as file:
                rows, buffered_bytes = [], 0
                for fields, block in read_records(file):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_parse_page(fields, block))
                        buffered_bytes += len(block)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest = spark.read.schema(_FILE_SCHEMA).parquet(f"{archive_dir}/{MANIFEST}")
    return repartition_by_hash(manifest, "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    http_headers, body = split_http(block)
    is_response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"]
    if is_response and _format_digest(hashlib.sha1(body).digest()) != digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": (
            len(body) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest.partition(":")[2],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": body if is_response else None,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for :func:`read_archives` records, restoring revisit payloads."""
    records = store(records)
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr("record_id AS refers_to_record", "payload")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    resolved_revisits = salted_left_join(
        revisits, payloads, "refers_to_record", salt_by="record_id"
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )

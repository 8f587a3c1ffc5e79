"""Store a corpus as one sequence of token ids, in binary files with random access to any token.

Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by a hash of the text.
Each ends with ``end_id``, which is the only token of a null or empty text. Duplicate rows are kept.

One file is written per range partition. A file is a series of segments of whole documents, each
with a header, a document table, and token ids encoded with :mod:`~promolens.llm.addressable_codes`.
A manifest table records each segment's location and the number of tokens before it.
"""

import itertools
import struct
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from promolens.functions.skew import repartition_by_hash
from promolens.llm.addressable_codes import CodeReader, pack_codes
from promolens.llm.arrays import binary_column, lengths_to_offsets, slice_batches
from promolens.llm.bpe import Encoder
from promolens.llm.joins import adaptive_left_join, with_prefix_sum
from promolens.llm.task_files import (
    MANIFEST,
    create_file,
    resolve_uri,
    open_file,
    require_empty_folder,
)
from promolens.llm.text import doc_id, text_or_empty
from promolens.llm.vocabulary import Vocabulary
from promolens.llm.workers import cache_per_worker
from promolens.llm.workspace import Workspace, store

SEGMENT_TOKENS = 2**20

_MAGIC = b"DAC1"
_HEADER = "<4sI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_SEGMENT_SCHEMA = "part long, file string, offset long, n_tokens long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> "TokenStore":
    """Tokenize all documents into a new or empty folder. Tasks buffer one segment at a time."""
    spark = docs.sparkSession
    require_empty_folder(spark, folder)
    folder_uri = resolve_uri(spark, folder)
    get_encoder = cache_per_worker(spark, lambda: Encoder(vocabulary.load()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text")
        if (first := next(slices, None)) is None:
            return
        encoder = get_encoder()
        encoded = (
            _encode(batch, encoder, end_id)
            for batch in itertools.chain([first], slices)
        )
        part_id = TaskContext.get().partitionId()
        name, entries = f"tokens-{part_id:06d}.dac", []
        with create_file(folder_uri, name) as file:
            for documents, ids in _batch_into_segments(encoded, segment_tokens):
                entries.append(
                    dict(part=part_id, file=name, offset=file.tell(), n_tokens=len(ids))
                )
                file.write(
                    struct.pack(_HEADER, _MAGIC, len(documents)) + documents.tobytes()
                )
                file.write(pack_codes(ids))
        yield pa.RecordBatch.from_pylist(entries)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with Workspace(spark, "tokens") as workspace:
        segments = workspace.store(
            sorted_texts.mapInArrow(write_partition, _SEGMENT_SCHEMA)
        )
        manifest = with_prefix_sum(segments, "start", col("n_tokens"), col("offset"))
        store(manifest, f"{folder}/{MANIFEST}")
    return TokenStore(spark, folder)


def _encode(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = encoder.encode(batch["text"])
    offsets = ids.offsets.to_numpy()
    documents = np.empty(batch.num_rows, _DOCUMENT)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["id_is_null"] = batch["doc_id"].is_null()
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(
        ids.values.to_numpy().view(np.uint32), offsets[1:], end_id
    )


def _batch_into_segments(
    encoded: Iterable[tuple[np.ndarray, np.ndarray]], segment_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch whole documents into segments, ending each once it reaches ``segment_tokens``."""
    documents = np.empty(0, _DOCUMENT)
    ids = np.empty(0, np.uint32)
    for batch_documents, batch_ids in encoded:
        documents = np.append(documents, batch_documents)
        ids = np.append(ids, batch_ids)
        while len(ids) >= segment_tokens:
            offsets = lengths_to_offsets(documents["n_tokens"])
            n_docs = offsets.searchsorted(segment_tokens)
            yield documents[:n_docs], ids[: offsets[n_docs]]
            documents = documents[n_docs:]
            ids = ids[offsets[n_docs] :]
    if len(documents):
        yield documents, ids


def _open_segment(file: pa.NativeFile, offset: int) -> tuple[int, CodeReader]:
    """Return a segment's document count and a reader for its token ids."""
    magic, n_docs = struct.unpack(_HEADER, file.read_at(_HEADER_BYTES, offset))
    if magic != _MAGIC:
        raise ValueError(f"No token segment starts at byte {offset}.")
    codes_offset = offset + _HEADER_BYTES + n_docs * _DOCUMENT.itemsize
    return n_docs, CodeReader(lambda pos, size: file.read_at(size, codes_offset + pos))


def _read_documents(folder: str, segment: dict) -> pa.RecordBatch:
    with open_file(folder, segment["file"]) as file:
        n_docs, reader = _open_segment(file, segment["offset"])
        table_bytes = file.read_at(
            n_docs * _DOCUMENT.itemsize, segment["offset"] + _HEADER_BYTES
        )
        documents = np.frombuffer(table_bytes, _DOCUMENT)
        offsets = lengths_to_offsets(documents["n_tokens"])
        ids = reader.ids(0, int(offsets[-1])).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
            ),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_column(ids.view(np.uint8), offsets * ids.itemsize),
        }
    )


def _read_tokens(folder: str, requests: pa.RecordBatch) -> pa.RecordBatch:
    tokens = []
    segment_key = itemgetter("file", "offset")
    for (name, offset), rows in itertools.groupby(requests.to_pylist(), segment_key):
        with open_file(folder, name) as file:
            _, reader = _open_segment(file, offset)
            tokens += [
                int(reader.ids(row["place"], row["place"] + 1)[0]) for row in rows
            ]
    return pa.record_batch(
        {"position": requests["position"], "id": pa.array(tokens, pa.int64())}
    )


class TokenStore:
    """Reader for a folder written by :func:`write_tokens`."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest_path = f"{folder}/{MANIFEST}"
        self.segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, start long").parquet(
            manifest_path
        )
        self.folder = resolve_uri(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids`` (little-endian uint32) per document."""
        folder = self.folder

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _read_documents(folder, row)
                for batch in batches
                for row in batch.to_pylist()
            )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return repartition_by_hash(self.segments, "file", "offset").mapInArrow(
            read, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each zero-based ``position``, dropping those out of range."""
        folder = self.folder
        last_bucket = f"(start + n_tokens - 1) DIV {SEGMENT_TOKENS}"
        bucketed_segments = self.segments.selectExpr(
            "*",
            f"explode(sequence(start DIV {SEGMENT_TOKENS}, {last_bucket})) AS stretch",
        )
        bucketed_positions = positions.selectExpr(
            "bigint(position) AS position", f"position DIV {SEGMENT_TOKENS} AS stretch"
        )
        return (
            adaptive_left_join(
                bucketed_positions, bucketed_segments, "stretch", salt_by="position"
            )
            .filter("position BETWEEN start AND start + n_tokens - 1")
            .selectExpr("position", "file", "offset", "position - start AS place")
            .sortWithinPartitions("position")
            .mapInArrow(
                lambda batches: (_read_tokens(folder, batch) for batch in batches),
                "position long, id long",
            )
        )

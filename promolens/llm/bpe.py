"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

Rows are processed independently without a shuffle, so duplicate rows produce duplicate results.
Null text is treated as empty and yields no tokens. Texts are never truncated.
"""

import codecs
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from promolens.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    list_column,
    slice_batches,
)
from promolens.llm.text import doc_id, text_or_empty
from promolens.llm.vocabulary import Vocabulary, byte_characters
from promolens.llm.workers import cache_per_worker

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 40
_ROWS_PER_DECODE = 256
_CUT_BETWEEN, _CUT_BEFORE = 1, 2


def _build_safe_split_table() -> np.ndarray:
    """Build a byte-pair lookup table of pre-tokenizer boundaries that hold in any context."""
    multibyte_spaces = [
        chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
    ]
    visible_ascii = range(0x21, 0x7F)
    non_space_ends = [
        *visible_ascii,
        *set(range(0x80, 0xC0)) - {space[-1] for space in multibyte_spaces},
    ]
    non_space_starts = [
        *visible_ascii,
        *set(range(0xC0, 0x100)) - {space[0] for space in multibyte_spaces},
    ]
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    split_table = np.zeros((256, 256), np.uint8)
    split_table[np.ix_(non_space_ends, list(string.whitespace.encode()))] = _CUT_BETWEEN
    split_table[np.ix_(alphanumeric, list(string.punctuation.encode()))] = _CUT_BETWEEN
    split_table[ord(" "), non_space_starts] = _CUT_BEFORE
    return split_table.ravel()


class _TokenIdCache(dict):
    """Maps text pieces to packed token ids, caching a bounded number of short pieces."""

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_table = "".join(byte_characters())

    def __missing__(self, piece: bytes) -> bytes:
        # A run of letters is a single pre-token, so skip the split, which costs more than merging.
        if piece.removeprefix(b" ").decode().isalpha():
            tokens = self._merge(
                codecs.charmap_decode(piece, "strict", self._byte_table)[0]
            )
        else:
            words = self._split(piece.decode())
            tokens = [token for word, _ in words for token in self._merge(word)]
        packed_ids = array("i", [token.id for token in tokens]).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES and len(self) < _MAX_CACHED_PIECES:
            self[piece] = packed_ids
        return packed_ids


class Encoder:
    """Encodes text columns, tokenizing each distinct piece only once.

    Texts are split only at boundaries no token can span, so the ids match those of the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._piece_ids = _TokenIdCache(tokenizer)
        self._cuts = _build_safe_split_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        content, text_offsets = flatten_bytes(texts)
        split_types = self._cuts[content[:-1].astype(np.uint16) << 8 | content[1:]]
        split_mask = np.zeros(len(content) + 1, bool)
        split_mask[1:-1] = split_types == _CUT_BETWEEN
        split_mask[:-2] |= split_types == _CUT_BEFORE
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = binary_column(content, piece_offsets).dictionary_encode()

        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [self._piece_ids[piece] for piece in unique_pieces], pa.large_binary()
        )
        id_bytes, id_offsets = flatten_bytes(packed_ids.take(pieces.indices))
        ids = id_bytes.view(np.int32)
        return list_column(
            ids, id_offsets[piece_offsets.searchsorted(text_offsets)] // ids.itemsize
        )


class Decoder:
    """Decodes token ids to bytes by inverting the byte-to-character mapping of each token."""

    def __init__(self, tokenizer: Tokenizer):
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[token_id] = added_token.content.encode()
        self._unknown = max(id_to_bytes) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [id_to_bytes.get(i, replacement) for i in range(self._unknown + 1)]
        )

    def _spell(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the decoded bytes, the byte offsets of tokens, and the token offsets of rows."""
        token_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        content, token_offsets = flatten_bytes(
            self._bytes.take(np.minimum(token_ids, self._unknown))
        )
        return (
            content,
            token_offsets,
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Return the decoded bytes of each row, reassembling characters split across tokens."""
        content, token_offsets, row_offsets = self._spell(ids)
        return binary_column(content, token_offsets[row_offsets])

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and exclusive end, in code points, for complete texts.

        If a character is split across tokens, each of their spans includes that character.
        """
        content, token_offsets, row_offsets = self._spell(ids)
        cumulative_chars = lengths_to_offsets((content & 0xC0) != 0x80)
        row_base = np.repeat(
            cumulative_chars[token_offsets[row_offsets[:-1]]], np.diff(row_offsets)
        )
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - row_base
        ends = cumulative_chars[token_offsets[1:]] - row_base
        return tuple(
            list_column(values.astype(np.int32), row_offsets)
            for values in (starts, ends)
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True, decode: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` without special tokens.

    ``offsets`` adds ``starts`` and ``ends``, the token offsets in code points. ``decode`` adds
    ``decoded``, the bytes decoded from the ids, so that the round trip can be verified without a
    second pass.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: Encoder(vocabulary.load())
    )
    get_decoder = cache_per_worker(
        docs.sparkSession, lambda: Decoder(vocabulary.load())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = get_encoder(), get_decoder()
        for batch in slice_batches(batches, "text"):
            ids = encoder.encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if offsets:
                columns["starts"], columns["ends"] = decoder.offsets(ids)
            if decode:
                columns["decoded"] = decoder.decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded binary" if decode else ""
    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, the exact ``decoded`` bytes and ``text``.

    Null ``ids`` are treated as empty. A null or unknown id decodes to U+FFFD. Incomplete UTF-8
    sequences are also replaced with U+FFFD, but only in ``text``.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, lambda: Decoder(vocabulary.load())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = get_decoder()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_DECODE):
                chunk = batch.slice(start, _ROWS_PER_DECODE)
                decoded = decoder.decode(chunk["ids"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    return (
        encoded.select(doc_id(), col("ids").cast("array<int>").alias("ids"))
        .mapInArrow(decode_batches, "doc_id long, decoded binary")
        .withColumn("text", make_valid_utf8(col("decoded").cast("string")))
    )

import base64
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm.addressable_codes import CodeReader, pack_codes
from promolens.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from promolens.llm.token_store import write_tokens
from promolens.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents, make_edge_case_texts, prose, table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text(
        " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'stlre1.,!_éà日🙂\u0301\x00", max_size=30
    ),
    max_size=8,
)


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def coders(ranks):
    tokenizer = ranks.load()
    return tokenizer, Encoder(tokenizer), Decoder(tokenizer)


@pytest.fixture(scope="module")
def encode_by_tiktoken():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    mergeable_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = dict(
        pat_str=SPLIT_PATTERN, mergeable_ranks=mergeable_ranks, special_tokens={}
    )
    return tiktoken.Encoding("test", **options).encode_ordinary


@given(texts=TRICKY_TEXTS)
@settings(deadline=None, max_examples=500)
def test_chunked_encoding_matches_whole_text_encoding(
    coders, encode_by_tiktoken, texts
):
    tokenizer, encoder, decoder = coders
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_by_tiktoken(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [text.encode() for text in texts]
    starts, ends = (offsets.to_pylist() for offsets in decoder.offsets(ids))
    assert [list(zip(*row)) for row in zip(starts, ends)] == [
        tokenizer.encode(text).offsets for text in texts
    ]


def test_edge_case_rows_round_trip(spark, ranks, encode_by_tiktoken):
    rows = [*make_edge_case_texts(), (1, "z" * 20_000)]
    encoded = encode_documents(documents(spark, rows), ranks)
    expected = Counter(
        (doc_id, *encode_by_tiktoken(text or "")) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded.collect()) == expected
    decoded = decode_documents(encoded, ranks).select("doc_id", "text").collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_incomplete_utf8_and_unknown_ids_are_replaced(spark, ranks, encode_by_tiktoken):
    partial_char_ids = encode_by_tiktoken("日")[:1]
    rows = [(1, partial_char_ids), (2, None), (3, [None, -5, 10**6])]
    decoded = decode_documents(
        table(spark, rows, "doc_id long, ids array<int>"), ranks
    ).collect()
    assert [row.text for row in decoded] == ["\ufffd", "", "\ufffd" * 3]
    assert "日".encode().startswith(decoded[0].decoded)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.sampled_from([(8,) * 4, (4,) * 8]),
)
@settings(deadline=None)
def test_packed_codes_decode_from_any_start_position(ids, chunk_bits):
    packed = pack_codes(np.array(ids, np.uint32), chunk_bits)
    reader = CodeReader(lambda offset, size: packed[offset : offset + size])
    for start in range(len(ids) + 1):
        assert reader.ids(start, len(ids)).tolist() == ids[start:]


def test_single_id_lookup_reads_few_bytes():
    rng = np.random.default_rng(14)
    ids = rng.integers(0, 2**32, 200_000) >> rng.integers(0, 32, 200_000)
    packed, read_sizes = pack_codes(ids), []

    def read(offset, size):
        read_sizes.append(size)
        return packed[offset : offset + size]

    reader = CodeReader(read)
    for position in [0, 511, 512, 199_999, *rng.integers(0, 200_000, 300).tolist()]:
        read_sizes.clear()
        assert reader.ids(position, position + 1) == ids[position]
        assert sum(read_sizes) < 300


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(15)
    rows = [
        (n, prose(rng, rng.randrange(200))) for n in rng.sample(range(800), 60)
    ] + make_edge_case_texts()
    docs = documents(spark, rows)
    vocabulary = Vocabulary.from_json()
    folder = str(tmp_path / "token ids")
    token_store = write_tokens(docs, folder, vocabulary, end_id=2, segment_tokens=1000)

    actual = token_store.documents().orderBy("start").collect()
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    tokenizer = vocabulary.load()
    assert Counter(
        (row.doc_id, *ids) for row, ids in zip(actual, ids_per_doc)
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 2) for doc_id, text in rows
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == np.cumsum([0, *map(len, ids_per_doc)])[
        :-1
    ].tolist()
    assert len(list(Path(folder).glob("*.dac"))) > 1

    sequence = [token for ids in ids_per_doc for token in ids]
    positions = [0, len(sequence) - 1, *rng.sample(range(len(sequence)), 200)]
    positions_df = table(
        spark, [(n,) for n in [*positions, None, -1, len(sequence)]], "position long"
    )
    assert dict(token_store.tokens_at(positions_df).collect()) == {
        n: sequence[n] for n in positions
    }
    with pytest.raises(FileExistsError):
        write_tokens(docs, folder, vocabulary, end_id=2)

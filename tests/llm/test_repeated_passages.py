import itertools
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm.arrays import lengths_to_offsets
from promolens.llm.bwt import (
    merge_transforms,
    repeated_intervals,
    suffix_array,
    to_symbols,
)
from promolens.llm.repeated_passages import find_repeated_spans, remove_repeats
from promolens.llm.winnowing import Winnower
from tests.llm.corpora import documents, apply_random_edits, make_edge_case_texts, prose

BYTE_STRING_LISTS = st.lists(
    st.text("ab\x00", max_size=30).map(str.encode), min_size=1, max_size=6
)


def removal_masks_by_brute_force(strings: list[bytes], length: int) -> list[np.ndarray]:
    def get_windows(string):
        return [
            string[start : start + length] for start in range(len(string) - length + 1)
        ]

    counts = Counter(window for string in strings for window in get_windows(string))
    masks = [np.zeros(len(string), bool) for string in strings]
    for string, mask in zip(strings, masks):
        for start, window in enumerate(get_windows(string)):
            if counts[window] > 1:
                mask[start : start + length] = True
    return masks


def assert_removal_matches_brute_force(spark, rows, length, **options):
    strings = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, _), string, mask in zip(
        rows, strings, removal_masks_by_brute_force(strings, length)
    ):
        bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        remaining_bytes = bytes(itertools.compress(string, ~mask))
        expected[
            doc_id, len(string), tuple(zip(bounds[::2], bounds[1::2])), remaining_bytes
        ] += 1
    results = find_repeated_spans(documents(spark, rows), length, **options).collect()
    actual = [
        (r.document.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    ]
    assert Counter(actual) == expected


@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=3), st.integers(1, 13))
@settings(deadline=None)
def test_merged_bwt_order_matches_global_sort(shards, depth):
    texts = [to_symbols(strings) for strings in shards]
    suffix_arrays = [suffix_array(text) for text in texts]
    interleave, is_group_start = merge_transforms(
        [t[sa - 1] for t, sa in zip(texts, suffix_arrays)], depth
    )
    prefixes = [
        text.take(range(start, start + depth), mode="wrap").tolist()
        for text, sa in zip(texts, suffix_arrays)
        for start in sa
    ]
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    assert is_group_start.tolist() == [a != b for a, b in zip([None, *merged], merged)]


@given(BYTE_STRING_LISTS, st.integers(1, 9), st.integers(1, 60))
@settings(deadline=None, max_examples=300)
def test_repeated_intervals_match_brute_force(strings, length, shard_bytes):
    masks = [np.zeros(len(string), bool) for string in strings]
    for string_idx, start, end in zip(
        *repeated_intervals(strings, length, shard_bytes)
    ):
        masks[string_idx][start:end] = True
    assert all(
        map(np.array_equal, masks, removal_masks_by_brute_force(strings, length))
    )


def test_winnowing_covers_each_window_once_and_equal_windows_share_an_anchor():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab", k=size)) for size in (12, 13, 40_000, 500)] + [
        b"z" * 5000
    ]
    content = np.frombuffer(b"".join(strings), np.uint8)
    segments = Winnower(12, 5).stretches(
        content, lengths_to_offsets([len(s) for s in strings])
    )
    anchors, windows = {}, []
    for string_idx, anchor, start, end, _ in zip(*segments):
        for offset in range(start, end - 11):
            windows.append((string_idx, offset))
            assert (
                anchors.setdefault(strings[string_idx][offset : offset + 12], anchor)
                == anchor
            )
    assert windows == [
        (n, offset) for n, s in enumerate(strings) for offset in range(len(s) - 11)
    ]


def test_edge_cases_and_injected_repeats_match_brute_force(spark):
    rng = random.Random(3)
    original = prose(rng, 600)
    passage = prose(rng, 100)
    intra_doc_repeat = prose(rng, 90)
    digits = "".join(rng.choices("0123456789", k=1600))
    texts = [
        *[apply_random_edits(rng, original, n_edits) for n_edits in (0, 1, 3, 9)],
        *[f"{prose(rng, 80)} {passage} {prose(rng, 30)}" for _ in range(5)],
        f"{intra_doc_repeat} {prose(rng, 50)} {intra_doc_repeat}",
        "Der " * 120,
        "a" * 401,
        "b" * 400,
        *[f"{delimiter}{digits[:400]}{delimiter}" for delimiter in "xy"],
        *[f"{delimiter}{digits[400:799]}{delimiter}" for delimiter in "xy"],
        digits[800:1200] + "p" * 200,
        "p" * 201 + digits[1200:],
    ]
    assert_removal_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_texts()], 400
    )


def test_oversized_group_is_split_without_missing_repeats(spark, no_broadcasts):
    rng = random.Random(4)
    passage = prose(rng, 9)
    texts = [f"{prose(rng, 8)} {passage} {prose(rng, 8)}" for _ in range(150)]
    texts += ["a" * size for size in range(30, 80)]
    assert_removal_matches_brute_force(
        spark, list(enumerate(texts)), 40, max_group_bytes=600
    )


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = "0123456789" + "abcdefghij"
    rows = [
        (1, f"Aé{shared}éB"),
        (2, f"C©{shared}èD"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs, 20)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = sorted(
        map(tuple, deduplicated_df.select("doc_id", "text", "n_chars", "key").collect())
    )
    expected = [(1, "AB", 2), (2, "CD", 2), (4, None, 0), (5, "", 0)]
    assert actual == [(*row, "key") for row in expected]

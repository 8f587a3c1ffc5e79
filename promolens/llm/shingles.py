"""Compute the word shingles of texts as sets of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from promolens.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text without words yields none.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    combined = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        multiplier = np.uint64(xxh3_64_intdigest(b"", seed=i) | 1)
        combined += padded[i : i - width] * multiplier
    starts = word_offsets[:-1] + width * np.arange(len(counts))
    shingles = combined[concat_ranges(starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)

    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary())
    nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[nonempty]],
        lengths_to_offsets(nonempty)[split.offsets.to_numpy()],
    )

"""Repeated substring detection by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard's suffixes are sorted independently. The merge (Holt and McMillan, 2014) then only has to
find the *interleave*: which shard supplies each row of the merged order. It sorts by first symbol
and refines that order over increasingly long prefixes, using only the BWTs. Rows that remain tied
form a *block* with a common prefix at least as long as the current depth (Egidi and Manzini, 2017).
This implementation also uses prefix doubling, so a depth of 400 symbols takes ten steps.
"""

from collections.abc import Sequence

import numpy as np

from promolens.llm.arrays import lengths_to_offsets, run_start_mask

SHARD_BYTES = 2**16

_SHARD_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_INDEX_BITS = 21


def to_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Encode a shard's strings as separator-delimited symbols ending in a unique sentinel."""
    symbols = (
        np.frombuffer(b" ".join(strings) + b" ", np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        _SEPARATOR
    )
    symbols[-1] = _SHARD_END
    return symbols


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by prefix doubling."""
    if len(symbols) >= 1 << _INDEX_BITS:
        raise ValueError("The shard is too large.")
    positions = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    depth = 2
    rank = rank << 9 | np.roll(rank, -1)
    while True:
        keys = (rank << _INDEX_BITS | np.roll(rank, -depth)) << _INDEX_BITS | positions
        keys.sort()
        starts = keys & (1 << _INDEX_BITS) - 1
        is_new_rank = run_start_mask(keys >> _INDEX_BITS)
        if is_new_rank.all():
            return starts
        rank[starts] = is_new_rank.cumsum()
        depth *= 2


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows, ordering them by their first ``depth`` symbols.

    Returns indices into the concatenated BWTs in merged order, and a mask of block starts. A row
    that does not start a block shares a prefix of at least ``depth`` symbols with the previous row.
    """
    shard_offsets = lengths_to_offsets([len(transform) for transform in transforms])
    # A stable counting sort of a BWT gives the inverse LF mapping, from suffix i to suffix i + 1.
    shard_maps = [
        offset + bwt.argsort(kind="stable")
        for offset, bwt in zip(shard_offsets, transforms)
    ]
    next_row = np.concatenate(shard_maps)
    first_symbol = np.concatenate(transforms)[next_row].astype(np.int64)

    def refine(
        primary: np.ndarray, secondary: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        # Keys are already sorted within a shard, so the stable sort only merges one run per shard.
        keys = primary << 32 | secondary
        interleave = keys.argsort(kind="stable")
        is_block_start = run_start_mask(keys[interleave])
        keys[interleave] = is_block_start.cumsum()
        return interleave, is_block_start, keys

    interleave, is_block_start, block_ids = refine(first_symbol, 0)
    jump_table = next_row
    for bit in f"{depth:b}"[1:]:
        interleave, is_block_start, block_ids = refine(block_ids, block_ids[jump_table])
        jump_table = jump_table[jump_table]
        if bit == "1":
            interleave, is_block_start, block_ids = refine(
                first_symbol, block_ids[next_row]
            )
            jump_table = jump_table[next_row]
    return interleave, is_block_start


def repeated_intervals(
    strings: Sequence[bytes], min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return string index, start and end for each run of repeated ``min_bytes``-long substrings."""
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    shard_starts = np.flatnonzero(run_start_mask(offsets[:-1] // shard_bytes))
    transforms, positions = [], []
    for shard_start, shard_stop in zip(shard_starts, [*shard_starts[1:], len(strings)]):
        symbols = to_symbols(strings[shard_start:shard_stop])
        starts = suffix_array(symbols)
        transforms.append(symbols[starts - 1])
        positions.append(offsets[shard_start] + starts)

    interleave, is_block_start = merge_transforms(transforms, min_bytes)
    is_singleton = is_block_start & np.append(is_block_start[1:], True)
    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[np.concatenate(positions)[interleave[~is_singleton]]] = True
    last_valid_start = np.repeat(offsets[1:] - 1 - min_bytes, np.diff(offsets))
    is_repeated &= np.arange(offsets[-1]) <= last_valid_start

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_idx = offsets.searchsorted(starts, "right") - 1
    return (
        string_idx,
        starts - offsets[string_idx],
        stops - 1 + min_bytes - offsets[string_idx],
    )

"""Split strings into segments so that identical windows fall in segments with the same anchor.

A window's *anchor* is the minimum hash of its k-grams (winnowing; Schleimer, Wilkerson and
Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from promolens.llm.arrays import concat_ranges, run_start_mask

MAX_SEGMENT_WINDOWS = 1024

_PIECE_WINDOWS = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorSegments(NamedTuple):
    """Ordered runs of windows that share an anchor. Every window belongs to exactly one segment.

    ``start`` and ``end`` span all bytes of a segment's windows. ``recurs`` is true if the anchor
    occurs more than once in the segment; otherwise the segment cannot contain duplicate windows.
    """

    string: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    recurs: np.ndarray


class Winnower:
    """Finds anchor segments for a fixed window size and anchor size."""

    def __init__(self, window_bytes: int, anchor_bytes: int):
        self._window = window_bytes
        self._anchor = anchor_bytes
        self._powers, self._inverse_powers = (
            np.full(_PIECE_WINDOWS + window_bytes, base, np.uint64)
            .cumprod()
            .view(np.int64)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def stretches(self, content: np.ndarray, offsets: np.ndarray) -> AnchorSegments:
        """Return the segments of concatenated strings, each of which must span at least one window."""
        chunk_starts = range(0, len(content) - self._window + 1, _PIECE_WINDOWS)
        chunk_results = [
            self._scan(content, chunk_start) for chunk_start in chunk_starts
        ]
        anchor_changes, anchors, recurrences = map(np.concatenate, zip(*chunk_results))

        window_stops = offsets[1:] - self._window + 1
        boundaries = np.sort(
            np.concatenate([anchor_changes, offsets[:-1], window_stops])
        )
        num_segments = -(-np.diff(boundaries) // MAX_SEGMENT_WINDOWS)
        starts = np.repeat(
            boundaries[:-1], num_segments
        ) + MAX_SEGMENT_WINDOWS * concat_ranges(0 * num_segments, num_segments)
        stops = np.append(starts[1:], boundaries[-1])
        string_indices = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < window_stops[string_indices]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        string_indices = string_indices[in_bounds]
        return AnchorSegments(
            string_indices,
            anchors[anchor_changes.searchsorted(starts, "right") - 1],
            starts - offsets[string_indices],
            stops - 1 + self._window - offsets[string_indices],
            recurrences.searchsorted(stops) > recurrences.searchsorted(starts),
        )

    def _scan(
        self, content: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one chunk's anchor change positions, new anchors and anchor recurrence positions."""
        chunk = content[chunk_start : chunk_start + _PIECE_WINDOWS + self._window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.int64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]

        min_hashes = hashes
        span = 1
        hashes_per_window = self._window - self._anchor + 1
        while span < hashes_per_window:
            shift = min(span, hashes_per_window - span)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            span += shift
        anchor_changes = np.flatnonzero(run_start_mask(min_hashes))
        recurrences = np.flatnonzero(hashes[hashes_per_window:] == min_hashes[:-1]) + 1
        return (
            chunk_start + anchor_changes,
            min_hashes[anchor_changes],
            chunk_start + recurrences,
        )

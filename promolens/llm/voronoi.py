"""Recursive similarity join for a region of sets that fits in one task (Jacox and Samet, 2008)."""

import numpy as np

# Prevents rounding errors from excluding a set from a window. Matching uses integer arithmetic.
TOLERANCE = 1e-9

_PIVOTS = 6
_LEAF_SETS = 24


class Region:
    """Sets encoded as bitmaps over their shared items, with connected component labels."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray, percent: int):
        self._sizes = sizes.astype(np.int64)
        self._percent = percent
        self._radius = 1 - percent / 100 + TOLERANCE
        self.labels = np.arange(len(sizes))

        _, item_ids, item_counts = np.unique(
            items, return_inverse=True, return_counts=True
        )
        is_shared = item_counts > 1
        columns = (is_shared.cumsum() - 1)[item_ids[is_shared[item_ids]]]
        rows = np.repeat(self.labels, sizes)[is_shared[item_ids]]
        width = is_shared.sum() // 64 + 1
        bits = np.zeros(len(sizes) * width, np.uint64)
        np.add.at(
            bits, rows * width + columns // 64, 1 << (columns % 64).astype(np.uint64)
        )
        self._bitmaps = bits.reshape(-1, width)

    def connect(self, members: np.ndarray) -> None:
        """Merge the components that contain the given sets."""
        if len(labels := np.unique(self.labels[members])) > 1:
            self.labels[np.isin(self.labels, labels)] = labels[0]

    def join(self) -> None:
        """Assign the same component label to every pair of matching sets.

        A region is split as long as that saves comparisons, and skipped once it is one component.
        """
        pending = [np.arange(len(self.labels))]
        while pending:
            members = pending.pop()
            if np.ptp(self.labels[members]) == 0:
                continue
            partitions = (
                self._split(members) if len(members) > _LEAF_SETS else [members]
            )
            if (
                sum(len(partition) ** 2 for partition in partitions)
                <= 0.9 * len(members) ** 2
            ):
                pending += partitions
            else:
                self._compare_unconnected(members)

    def _measure(self, node: int, others: np.ndarray) -> np.ndarray:
        """Return the Jaccard distances from ``node`` to ``others``, recording any matches."""
        overlap = np.bitwise_count(self._bitmaps[others] & self._bitmaps[node]).sum(
            1, np.int64
        )
        overlap[others == node] = self._sizes[node]
        union = self._sizes[others] + self._sizes[node] - overlap
        self._record(node, others[100 * overlap >= self._percent * union])
        return 1 - overlap / union

    def _record(self, node: int, neighbors: np.ndarray) -> None:
        self.connect(np.append(neighbors, node))

    def _split(self, members: np.ndarray) -> list[np.ndarray]:
        """Partition sets into Voronoi cells around farthest-first pivots.

        Each cell also includes a window of nearby sets from later cells. By the triangle
        inequality, a set can only have a match in a cell if it is within the radius of that cell's
        bounding ball, and at most twice the radius farther from that pivot than from its own.
        """
        distances = [self._measure(members[0], members)]
        while len(distances) < _PIVOTS:
            distances.append(
                self._measure(members[np.min(distances, 0).argmax()], members)
            )
        cells = np.argmin(distances, 0)
        min_dist = np.min(distances, 0)
        partitions = []
        for cell in np.unique(cells):
            cutoff = (
                np.minimum(min_dist[cells == cell].max(), min_dist + self._radius)
                + self._radius
            )
            partitions.append(
                members[(cells == cell) | (cells > cell) & (distances[cell] <= cutoff)]
            )
        return partitions

    def _compare_unconnected(self, members: np.ndarray) -> None:
        labels = self.labels[members]
        in_largest = labels == np.bincount(labels).argmax()
        ordered = np.concatenate([members[~in_largest], members[in_largest]])
        for i, node in enumerate(members[~in_largest], 1):
            remaining = ordered[i:]
            self._measure(node, remaining[self.labels[remaining] != self.labels[node]])


class LinkedRegion(Region):
    """A region that records every match in the adjacency matrix ``links``.

    Its join therefore cannot skip pairs that are already transitively connected.
    """

    def __init__(self, items: np.ndarray, sizes: np.ndarray, percent: int):
        super().__init__(items, sizes, percent)
        self.links = np.zeros((len(sizes), len(sizes)), bool)

    def _record(self, node: int, neighbors: np.ndarray) -> None:
        self.links[node, neighbors] = self.links[neighbors, node] = neighbors != node

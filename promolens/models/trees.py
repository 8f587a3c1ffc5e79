"""Task-level routines for boosted trees: feature binning, histogram aggregation and leaf assignment.

Each row has one value per feature and belongs to one group, such as its offer. Trees split on the
terms of the completion design matrix: features, group indicators and their interactions. An
interaction is 0 outside its group, so one histogram per group and feature covers all terms.

Nodes are numbered from 1, and node ``n`` has children ``2n`` and ``2n + 1``. Histogram cells are
complex numbers, so one addition updates both the row count (real) and residual sum (imaginary).
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoint thresholds for equal-frequency bins, padded with infinity."""
    unique_values, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > bins:
        offsets = np.arange(bins - 1)
        midranks = (np.cumsum(counts) - counts / 2)[1:]
        nearest = np.searchsorted(midranks, (offsets + 1) * len(values) / bins, "right")
        split_indices = np.intersect1d(
            split_indices, np.maximum.accumulate(nearest - offsets) + offsets
        )
    midpoints = (unique_values[split_indices] + unique_values[split_indices + 1]) / 2
    return np.pad(midpoints, (0, bins - 1 - len(split_indices)), constant_values=np.inf)


class Bins:
    """Bin thresholds for each feature (``shared``) and feature-group interaction (``own``)."""

    def __init__(
        self, values: np.ndarray, group: np.ndarray, num_groups: int, bins: int
    ):
        self.shared = np.array(
            [_compute_bin_thresholds(feature, bins) for feature in values]
        )
        interactions = (
            np.where(group == group_id, values, 0.0) for group_id in range(num_groups)
        )
        self.own = np.array(
            [
                [_compute_bin_thresholds(term, bins) for term in terms]
                for terms in interactions
            ]
        )

    def ranks(self, values: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Return bin indices: the number of ``shared`` and of ``own`` thresholds below each value."""
        ranks = np.empty((2, *values.shape), np.uint8)
        ranks[0] = list(map(np.searchsorted, self.shared, values))
        for group_id in np.unique(group):
            row_indices = np.flatnonzero(group == group_id)
            ranks[1][:, row_indices] = list(
                map(np.searchsorted, self.own[group_id], values[:, row_indices])
            )
        return ranks

    def empty_histogram(self, num_nodes: int) -> np.ndarray:
        """Return a zeroed histogram indexed by feature, node, group and sum of both :meth:`ranks`."""
        num_groups, num_features, num_thresholds = self.own.shape
        return np.zeros(
            (num_features, num_nodes, num_groups, 2 * num_thresholds + 1), complex
        )

    def cells(self, thresholds: np.ndarray) -> np.ndarray:
        """Return the last histogram cell index at or below each threshold, by feature and group."""
        by_group = enumerate(np.broadcast_to(thresholds, self.own.shape))
        ranks = [
            self.ranks(edges, np.full(edges.shape[1], group_id))
            for group_id, edges in by_group
        ]
        return np.sum(ranks, axis=1, dtype=int).swapaxes(0, 1)


def predict_leaves(
    tree: dict, columns: Sequence, group: np.ndarray, threshold_key: str
) -> np.ndarray:
    """Return the leaf node ID for each row.

    ``columns`` holds the features twice: for shared terms and for interactions. They are raw values
    if ``threshold_key`` is 'threshold', and :meth:`Bins.ranks` if it is 'rank'.
    """
    node_ids = np.ones(len(group), np.uint8)
    for split in tree["splits"]:
        if split["group"] is None:
            left_mask = columns[0][split["feature"]] <= split[threshold_key]
        elif split["feature"] is None:
            left_mask = group != split["group"]
        elif split["threshold"] >= 0:
            left_mask = (columns[1][split["feature"]] <= split[threshold_key]) | (
                group != split["group"]
            )
        else:
            left_mask = (columns[1][split["feature"]] <= split[threshold_key]) & (
                group == split["group"]
            )
        node_ids += (node_ids == split["node"]).view(np.uint8) * (
            split["node"] + 1 - left_mask.view(np.uint8)
        )
    return node_ids


def predict_margins(
    trees: Sequence[dict], columns: Sequence, group: np.ndarray, threshold_key: str
) -> np.ndarray:
    """Return the weighted sum of tree predictions for each row."""
    margins = np.zeros(len(group))
    for tree in trees:
        weighted_values = np.multiply(tree["values"], tree["weight"])
        margins += weighted_values.take(
            predict_leaves(tree, columns, group, threshold_key)
        )
    return margins


def update_histogram(
    histogram: np.ndarray,
    trees: Sequence[dict],
    loss: str,
    block: dict,
    sample_mask: np.ndarray | int,
) -> None:
    """Add a block's sampled rows to the histogram for the last tree's deepest level, in place."""
    ranks = block["ranks"]
    group = block["group"]
    residual = block["label"]
    if previous_trees := trees[:-1]:
        label = residual
        margin = predict_margins(previous_trees, ranks, group, "rank")
        if loss == "logistic":
            residual = 4 * label / (1 + np.exp(2 * label * margin))
        else:
            residual = 2 * (label - margin)
    _, num_nodes, num_groups, num_cells = histogram.shape
    node_ids = predict_leaves(trees[-1], ranks, group, "rank")
    increments = np.empty(len(group), complex)
    increments.real = (node_ids >= num_nodes) & sample_mask
    increments.imag = increments.real * residual
    offsets = (
        (node_ids & (num_nodes - 1)).astype(int) * num_groups + group
    ) * num_cells
    for feature_histogram, cell_indices in zip(histogram, ranks[0] + ranks[1]):
        np.add.at(feature_histogram.reshape(-1), offsets + cell_indices, increments)


def find_best_splits(
    histogram: np.ndarray, bins: Bins, min_rows: int, min_gain: float
) -> tuple[list[dict], dict[int, float]]:
    """Return each node's best split by variance reduction, and the new nodes' mean residuals."""
    num_features, num_nodes, num_groups, _ = histogram.shape
    num_thresholds = bins.shared.shape[1]
    shared_cells = bins.cells(bins.shared)
    interaction_cells = bins.cells(bins.own)
    splits, node_means = [], {}
    for node_id, cumulative in enumerate(
        histogram.cumsum(axis=-1).swapaxes(0, 1), num_nodes
    ):
        total = cumulative[0, :, -1].sum()
        if not total.real:
            continue
        node_means[node_id] = float(total.imag / total.real)
        other_group_sums = total - cumulative[0, :, -1]
        shared_sums = np.take_along_axis(cumulative, shared_cells, -1).sum(axis=1)
        interaction_sums = np.take_along_axis(
            cumulative, interaction_cells, -1
        ).swapaxes(0, 1)
        interaction_sums = (
            interaction_sums + (bins.own >= 0) * other_group_sums[:, None, None]
        )
        left_sums = np.concatenate(
            [shared_sums.ravel(), other_group_sums, interaction_sums.ravel()]
        )
        candidates = np.flatnonzero(
            np.minimum(left_sums.real, total.real - left_sums.real) >= min_rows
        )
        child_sums = np.array([left_sums[candidates], total - left_sums[candidates]])
        child_means = child_sums.imag / child_sums.real
        gains = (
            child_sums.real.prod(axis=0)
            * ((child_means[0] - child_means[1]) / total.real) ** 2
        )
        if not gains.max(initial=0) > max(min_gain, 1e-20 * node_means[node_id] ** 2):
            continue
        # Break ties within floating-point tolerance by choosing the first term.
        best = np.argmax(gains >= gains.max() * (1 - 1e-10))
        index = int(candidates[best])
        if index < shared_sums.size:
            group, (feature, rank) = None, divmod(index, num_thresholds)
            threshold = bins.shared[feature, rank]
        elif index < shared_sums.size + num_groups:
            group = index - shared_sums.size
            feature = None
            rank = 0
            threshold = 0.5
        else:
            coords = np.unravel_index(
                index - shared_sums.size - num_groups,
                (num_groups, num_features, num_thresholds),
            )
            (group, feature, rank), threshold = map(int, coords), bins.own[coords]
        split = {"node": node_id, "group": group, "feature": feature, "rank": rank}
        splits.append(
            split
            | dict(threshold=float(threshold), gain=float(gains[best] * total.real))
        )
        node_means[2 * node_id], node_means[2 * node_id + 1] = child_means[
            :, best
        ].tolist()
    return splits, node_means

"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest common
    subsequence is kept. The gaps between anchors are then aligned the same way, since more words
    are unique within a smaller range.
    """
    aligned: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_range),
                _index_word_positions(template, template_range),
            )
        )
        if anchors:
            aligned += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def _index_word_positions(
    words: Sequence[str], index_range: range
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos in index_range:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[Pair]:
    """Match words unique in both, in text order; fall back to the template's first shared word."""
    shared_positions = [
        (text_index[word], positions)
        for word, positions in template_index.items()
        if word in text_index
    ]
    unique_pairs = [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in shared_positions
        if len(text_pos) == len(template_pos) == 1
    ]
    return sorted(unique_pairs) or [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in shared_positions[:1]
    ]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]

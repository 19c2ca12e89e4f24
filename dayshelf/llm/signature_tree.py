"""Signature trees for finding similar pairs of token sets while pruning most comparisons.

A set's signature is a bitmap in which each token sets one bit. A node stores the bitwise OR of its descendants'
bitmaps, their minimum and maximum set sizes, and their maximum *excess*: the number of tokens in a set that collide
with an already set bit. Shared tokens map to shared bits, so the intersection size of any sets under two nodes is
bounded by the number of bits the nodes share plus the smaller excess.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

_FANOUT = 8
_BITS_PER_TOKEN = 16


class Nodes(NamedTuple):
    """Contiguous nodes on one tree level. Each leaf node represents a single set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    excess: np.ndarray

    def parents(self) -> Self:
        group_starts = np.arange(0, len(self.bitmaps), _FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Nodes(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            )
        )

    def children_of(self, parent: int) -> Self:
        return Nodes(
            *(field[parent * _FANOUT : (parent + 1) * _FANOUT] for field in self)
        )

    def may_match(self, other: Self, threshold_percent: int) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity meets the threshold."""
        common_bits = np.bitwise_count(self.bitmaps[:, None] & other.bitmaps).sum(
            axis=2, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum.outer(self.excess, other.excess),
            np.minimum.outer(self.largest, other.largest),
        )
        return _is_similar(
            max_overlap, np.add.outer(self.smallest, other.smallest), threshold_percent
        )


class SignatureTree:
    """A signature tree over the sets indexed by ``members``, in that order, with ``height`` levels below the root."""

    def __init__(
        self,
        token_sets: Sequence[np.ndarray],
        members: np.ndarray,
        n_bits: int,
        height: int,
    ) -> None:
        bitmaps = np.stack(
            [_compute_signature(token_sets[member], n_bits) for member in members]
        )
        sizes = np.array([len(token_sets[member]) for member in members])
        self.members = members
        self.levels = [
            Nodes(
                bitmaps,
                sizes,
                sizes,
                sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
            )
        ]
        while len(self.levels) < height:
            self.levels.append(self.levels[-1].parents())

    def members_below(self, level: int, node: int) -> np.ndarray:
        return self.members[node * _FANOUT**level : (node + 1) * _FANOUT**level]


def merge_similar_clusters(
    token_sets: Sequence[np.ndarray],
    labels: np.ndarray,
    join_sides: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    """Merge the clusters of sets whose Jaccard similarity is at least ``threshold_percent``, keeping the smallest label.

    ``token_sets`` are sorted, non-empty arrays of token hashes, and ``labels`` are their current cluster labels. If
    ``join_sides`` contains both boolean values, only pairs from opposite sides are considered. Two trees are traversed
    together, and a node pair is pruned if it cannot meet the threshold or all its sets are already in one cluster.
    A large group of near-duplicates therefore costs about one exact comparison per member.
    """
    labels = labels.copy()
    sizes = np.array(list(map(len, token_sets)))
    n_bits = max(64, 1 << int(_BITS_PER_TOKEN * sizes.mean()).bit_length())
    height = next(
        height for height in range(1, 64) if _FANOUT**height >= len(token_sets)
    )
    # Near-duplicates usually share their minimum hash, so sorting by it keeps the node bitmaps sparse.
    order = np.lexsort((sizes, np.array([tokens[0] for tokens in token_sets])))
    trees = [
        SignatureTree(token_sets, order[join_sides[order] == side], n_bits, height)
        for side in np.unique(join_sides)
    ]
    left, right = trees[0], trees[-1]

    stack = [(height, 0, 0)]
    while stack:
        level, left_node, right_node = stack.pop()
        subtree_labels = labels[
            np.concatenate(
                [
                    left.members_below(level, left_node),
                    right.members_below(level, right_node),
                ]
            )
        ]
        if subtree_labels.min() == subtree_labels.max():
            continue
        is_candidate = (
            left.levels[level - 1]
            .children_of(left_node)
            .may_match(
                right.levels[level - 1].children_of(right_node), threshold_percent
            )
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate)
            if left is right and left_node == right_node
            else is_candidate
        )
        rows, columns = rows + left_node * _FANOUT, columns + right_node * _FANOUT
        if level > 1:
            stack += (
                (level - 1, row, column)
                for row, column in zip(rows.tolist(), columns.tolist())
            )
            continue
        for i, j in zip(left.members[rows].tolist(), right.members[columns].tolist()):
            if labels[i] != labels[j] and _is_similar(
                _overlap(token_sets[i], token_sets[j]),
                sizes[i] + sizes[j],
                threshold_percent,
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return labels


def _compute_signature(tokens: np.ndarray, n_bits: int) -> np.ndarray:
    bitmap = np.zeros(n_bits, bool)
    bitmap[tokens.view(np.int64) & (n_bits - 1)] = True
    return np.packbits(bitmap).view(np.uint64)


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    merged = np.sort(np.concatenate([one, other]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_percent: int
) -> np.ndarray | bool:
    return 100 * overlap >= threshold_percent * (size_sum - overlap)

"""Blocking keys and edit distance checks for finding near-duplicate sequences of 64-bit symbols."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from dayshelf.llm.arrays import GOLDEN_RATIO_64, mix64

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class RollingHash:
    """Computes the polynomial hash of any slice of a symbol array in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers, self._inverse_powers = (
            _powers(base, len(symbols) + 1)
            for base in (GOLDEN_RATIO_64, _HASH_BASE_INVERSE)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[:-1], out=self._sums[1:])

    def of(
        self, starts: np.ndarray, ends: np.ndarray, offset: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the hash contribution of each slice ``starts:ends`` when placed at ``offset`` in a sequence."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._inverse_powers[starts]
            * self._powers[offset]
        )


def deletion_variants(
    symbols: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (variant hashes, deleted-position hashes) for every deletion of up to ``max_edits`` symbols.

    Two sequences within ``max_edits`` of each other share a variant (Bocek, Hunt and Stiller, 2007). The number of
    edits that a match implies depends only on the deleted positions.
    """
    length = len(symbols)
    hasher = RollingHash(symbols)
    yield mix64(hasher.of(np.array([0]), np.array([length]))), np.zeros(1, np.uint64)
    for n_earlier in range(min(max_edits, length)):
        for earlier_positions in combinations(range(length - 1), n_earlier):
            last_positions = np.arange(max(earlier_positions, default=-1) + 1, length)
            keys = np.zeros(len(last_positions), np.uint64)
            position_hashes = np.zeros(len(last_positions), np.uint64)
            start = np.zeros_like(last_positions)
            for n_deleted, end in enumerate(
                np.broadcast_arrays(*earlier_positions, last_positions)
            ):
                keys += hasher.of(start, end, start - n_deleted)
                start = end + 1
                position_hashes = position_hashes * GOLDEN_RATIO_64 + start.view(
                    np.uint64
                )
            yield mix64(
                keys + hasher.of(start, length, start - n_earlier - 1)
            ), position_hashes


def segment_keys(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return blocking keys such that any two sequences within ``max_edits`` share one (Li, Deng, Wang and Feng, 2011).

    When the shorter sequence is split into ``max_edits + 1`` segments, at least one is unedited and its shift is
    bounded. Each sequence emits a key for every possible length of a shorter or equal match, segment and shift.
    """
    hasher = RollingHash(symbols)
    n_segments = max_edits + 1
    keys = []
    for length_diff in range(n_segments):
        shorter_lengths = np.maximum(lengths - length_diff, 0)
        for segment in range(n_segments):
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                segment_starts, segment_ends = (
                    np.clip(
                        shorter_lengths * boundary // n_segments + shift, 0, lengths
                    )
                    for boundary in (segment, segment + 1)
                )
                salt = (shorter_lengths * n_segments + segment).view(
                    np.uint64
                ) * GOLDEN_RATIO_64
                keys.append(
                    mix64(
                        hasher.of(starts + segment_starts, starts + segment_ends) + salt
                    )
                )
    return np.stack(keys, axis=1)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between the two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches) or not max_edits:
        return not len(mismatches)
    position = mismatches[0]
    return any(
        is_within_edit_distance(
            left[position + a :], right[position + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base)
    factors[0] = 1
    return np.cumprod(factors)

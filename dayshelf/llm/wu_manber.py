"""Wu-Manber multi-pattern search (Wu and Manber, 1994), using words as the symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from dayshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
)
from dayshelf.llm.words import Words

_BLOCK_WORDS = 2
_LANE_WORDS = 128
_CHECKS_PER_BATCH = 1 << 17


class PatternSet:
    """A searchable set of ``length``-word patterns, starting at word indices ``starts`` in ``source``.

    The shift table maps the hash of the word block at a cursor to the distance the cursor can advance without
    skipping the end of a pattern. When the shift is 0, the block's bucket holds the candidate patterns, sorted by
    prefix hash. Patterns are deduplicated; :meth:`origins` returns all of their source positions.
    """

    def __init__(
        self, source: Words, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        self.length, self._source = length, source
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._bits = min(24, (32 * len(starts) * length).bit_length())
        word_columns = (
            source.take(starts + offset).cast("binary") for offset in range(length)
        )
        pattern_ids = (
            pc.binary_join_element_wise(*word_columns, b" ")
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._origins = starts[np.argsort(pattern_ids, kind="stable")]
        self._origin_bounds = lengths_to_offsets(np.bincount(pattern_ids))
        self._starts = self._origins[self._origin_bounds[:-1]]

        last_idx = self._starts + length - 1
        max_shift = min(255, length - self._block + 1)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, last_idx - shift)] = shift
        keys = self._bucket_keys(symbols, last_idx)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (first word indices, pattern IDs). Matches never cross text boundaries."""
        last_idx = self._stops(symbols)
        text_starts = words.bounds[np.searchsorted(words.bounds, last_idx, "right") - 1]
        last_idx = last_idx[last_idx - self.length + 1 >= text_starts]
        keys = self._bucket_keys(symbols, last_idx)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slices_by_size(bucket_sizes, _CHECKS_PER_BATCH):
            first_idx = np.repeat(
                last_idx[batch] - self.length + 1, bucket_sizes[batch]
            )
            pattern_ids = self._bucketed[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            offsets = np.arange(self.length)
            actual = words.take((first_idx[:, None] + offsets).ravel())
            expected = self._source.take(
                (self._starts[pattern_ids][:, None] + offsets).ravel()
            )
            is_match = (
                pc.equal(actual, expected)
                .to_numpy(zero_copy_only=False)
                .reshape(-1, self.length)
                .all(axis=1)
            )
            yield first_idx[is_match], pattern_ids[is_match]

    def origins(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return every word index in the source at which one of the given patterns starts."""
        offsets = self._origin_bounds[pattern_ids]
        return self._origins[
            concat_ranges(offsets, self._origin_bounds[pattern_ids + 1] - offsets)
        ]

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions with shift 0. The input is split into lanes whose cursors advance in lockstep."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        return _hash_suffixes(symbols, last_idx, self._block) >> np.uint64(
            64 - self._bits
        )

    def _bucket_keys(self, symbols: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_suffixes(
            symbols, last_idx - self._block, self.length - self._block
        )
        return self._slots(symbols, last_idx) << np.uint64(
            32
        ) | prefix_hashes >> np.uint64(32)


def _hash_suffixes(
    symbols: np.ndarray, last_idx: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(last_idx), np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_RATIO_64 + symbols[last_idx - offset]
    return hashes

"""Vectorised word tokenisation and hashing of a text column, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dayshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(
    separators: bytes = WHITE_SPACE, lower: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return the flattened lines and per-text offsets. A null text yields one empty line."""
    lines = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    return lines.flatten(), lengths_to_offsets(pc.list_value_length(lines).to_numpy())


class Words:
    """A tokenised batch of texts. A word is a maximal run of bytes that ``table`` doesn't map to spaces.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]`` and bytes
    ``byte_bounds[t]:byte_bounds[t + 1]``, the first of which is a prepended space. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, table: bytes = make_translation_table()
    ) -> None:
        padded = pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
        raw_bytes, self.byte_bounds = flatten_bytes(padded)
        self.data = np.frombuffer(
            raw_bytes.tobytes().translate(table) + b" " * 8, np.uint8
        )
        is_word_byte = self.data != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2]
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self._load(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        if len(long_idx):
            chunk_counts = (self.lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, chunk_counts)
            offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            chunks = self._load(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
            hashes[long_idx] += np.add.reduceat(
                mix64(mix64(chunks) + offsets.view(np.uint64)),
                lengths_to_offsets(chunk_counts)[:-1],
            )
        return mix64(hashes)

    def heads(self, indices: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each word at ``indices`` as a little-endian integer."""
        return self._load(self.starts[indices], self.lengths[indices])

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(2 * indices)

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[offsets] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

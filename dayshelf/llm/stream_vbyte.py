"""Stream VByte (Lemire, Kurz and Rupp, 2018): variable-length integer encoding with separate control and data streams.

Each integer takes one to four bytes. A control byte stores the byte lengths of four integers, two bits each, starting
from the least significant bits. The data bytes store the integers in little-endian order. Every sequence is
zero-padded to a multiple of four values, so encoded sequences can be reordered and concatenated without decoding.
"""

import numpy as np
import pyarrow as pa

from dayshelf.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

# Lookup tables indexed by control byte: the byte lengths, data offsets and bit masks of its four integers.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode sequences of unsigned 32-bit integers, returning the control bytes and data bytes of each."""
    non_padding = _non_padding_mask(lengths)
    padded = np.zeros(len(non_padding), "<u4")
    padded[non_padding] = values
    codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = np.compress(_USED_BYTES.take(control, axis=0).ravel(), padded.view(np.uint8))
    offsets = lengths_to_offsets((lengths + 3) // 4)
    return to_binary_array(control, offsets), to_binary_array(
        data, lengths_to_offsets(_GROUP_BYTES.take(control))[offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode concatenated sequences of the given lengths into a flat integer array."""
    group_offsets = lengths_to_offsets(_GROUP_BYTES.take(control))
    non_padding = _non_padding_mask(lengths)
    if group_offsets[-1] != len(data) or 4 * len(control) != len(non_padding):
        raise ValueError("control bytes, data bytes and lengths don't agree")
    data = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    positions = _OFFSETS.take(control, axis=0)
    positions += group_offsets[:-1, None]
    return (uint32_windows.take(positions) & _MASKS.take(control, axis=0)).ravel()[
        non_padding
    ]


def _non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    padding = -lengths % 4
    offsets = lengths_to_offsets(lengths + padding)
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(offsets[1:] - padding, padding)] = False
    return mask

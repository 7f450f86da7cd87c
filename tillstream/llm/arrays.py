"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 values with full avalanche."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    n_lanes = (lengths + 7) >> 3
    span_indices, lane_indices = expand_indices(n_lanes)
    byte_offsets = starts[span_indices] + 8 * lane_indices
    values = (
        uint64_view[byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - byte_offsets, 8)]
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + lane_indices.view(np.uint64) * _GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return mix64(
        np.diff(prefix_sums[lengths_to_offsets(n_lanes)]) + lengths.astype(np.uint64)
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive hashes, indexed by start position."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(length):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

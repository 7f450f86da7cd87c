"""64-bit SimHash fingerprints of sliding windows, and an index for exact Hamming radius search."""

from dataclasses import dataclass

import numpy as np

from tillstream.llm.arrays import expand_indices, lengths_to_offsets

_N_BLOCKS = 4
_BLOCK_VALUES = 2**16
_BLOCK_OFFSETS = np.arange(_N_BLOCKS) * _BLOCK_VALUES


class BitCounts:
    """Per-bit prefix sums over feature hashes. A window's counts are the difference of two sums.

    Several counters are packed into each machine word. Their carries cancel in the difference, as
    long as the window is no longer than ``max_window_size``.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        words = bits.astype(self._counter, copy=False).view(np.uint64)
        self._sums = np.zeros((len(features) + 1, words.shape[1]), np.uint64)
        np.cumsum(words, axis=0, out=self._sums[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority vote) of each window of ``window_size`` features."""
        counts = (self._sums[window_size:] - self._sums[:-window_size]).view(
            self._counter
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


def compute_simhash(features: np.ndarray) -> np.uint64:
    return BitCounts(features, len(features)).fingerprints(len(features))[0]


def _block_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES)
    return values[np.bitwise_count(values) <= radius // _N_BLOCKS]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS) + _BLOCK_OFFSETS
    ).ravel()


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in at
    least one of their four blocks. Each fingerprint is indexed under every value within that
    distance of each of its blocks, so four lookups find all neighbors of a query.
    """

    fingerprints: np.ndarray
    radius: int
    is_used: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        keys = (_block_keys(fingerprints)[:, None] ^ _block_flip_masks(radius)).ravel()
        counts = np.bincount(keys, minlength=_N_BLOCKS * _BLOCK_VALUES)
        entries = np.argsort(keys) // (len(keys) // len(fingerprints))
        offsets = lengths_to_offsets(counts).astype(np.int32)
        return cls(fingerprints, radius, counts > 0, offsets, entries.astype(np.int32))

    @staticmethod
    def bytes_per_fingerprint(radius: int) -> int:
        return 8 + 4 * _N_BLOCKS * len(_block_flip_masks(radius))

    def neighbors(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs may repeat."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self.is_used.take(keys))
        starts = self.offsets[keys[hits]]
        hit_idx, bucket_pos = expand_indices(self.offsets[keys[hits] + 1] - starts)
        query_idx = hits[hit_idx] // _N_BLOCKS
        candidate_idx = self.entries[starts[hit_idx] + bucket_pos]
        is_within_radius = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
            <= self.radius
        )
        return query_idx[is_within_radius], candidate_idx[is_within_radius]

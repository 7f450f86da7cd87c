"""Executor-side helpers for Arrow text columns: byte buffers, word spans and bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillstream.llm.arrays import lengths_to_offsets, hash_spans

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 2**18

# Just under the largest block that malloc will allocate from the heap instead of using mmap.
_MAX_HEAP_BLOCK_BYTES = 31 * 2**20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. A larger element gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` each, whose temporary arrays can reuse the same memory.

    Allocating and freeing one large block first raises malloc's mmap threshold. Otherwise each
    large array is returned to the OS when freed, and the next one incurs page faults.
    """
    np.empty(_MAX_HEAP_BLOCK_BYTES, np.uint8)
    return slice_by_size(byte_lengths(texts), slice_bytes)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any other columns.

    Peak memory therefore depends on the longest text, not on the number of long texts in a batch.
    Spark broadcasts the closure of ``func``, so anything it captures must be of bounded size.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``, with ``offsets`` delimiting the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

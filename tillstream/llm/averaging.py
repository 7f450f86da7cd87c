"""Row-wise averaging of per-task model weight matrices, computed on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTIALS_SCHEMA = "first_row long, cells binary, evidence binary"

_BLOCK_ROWS = 128


def shares(matrix: np.ndarray, row_weights: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's matrix in row blocks, with each row's averaging weight as ``evidence``.

    Values are shuffled as float16, whose rounding error is far smaller than the training noise.
    """
    starts = np.unique(np.flatnonzero(row_weights) // _BLOCK_ROWS) * _BLOCK_ROWS

    def to_blocks(values: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start : start + _BLOCK_ROWS].tobytes() for start in starts],
            pa.binary(),
        )

    cells = to_blocks(matrix.astype(np.float16))
    row_weights = to_blocks(row_weights.astype(np.float32))
    return pa.record_batch(
        {"first_row": starts, "cells": cells, "evidence": row_weights}
    )


def weighted_mean(partials_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Average the matrices, weighted by ``evidence``. Only the mean is collected to the driver."""
    blocks_df = partials_df.repartition("first_row").mapInArrow(
        _average_blocks, "first_row long, cells binary"
    )
    matrix = np.zeros(shape, np.float32)
    for first_row, cells in blocks_df.collect():
        block = np.frombuffer(cells, np.float32).reshape(-1, shape[1])
        matrix[first_row : first_row + len(block)] = block
    return matrix


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, total_weights = {}, {}
    for batch in batches:
        for first_row, cells, row_weights in zip(*batch.columns, strict=True):
            start = first_row.as_py()
            row_weights = np.frombuffer(row_weights.as_buffer(), np.float32).astype(
                np.float64
            )[:, None]
            cells = np.frombuffer(cells.as_buffer(), np.float16).reshape(
                len(row_weights), -1
            )
            sums[start] = sums.get(start, 0) + cells * row_weights
            total_weights[start] = total_weights.get(start, 0) + row_weights
    if sums:
        means = (
            sums[start] / np.where(total_weights[start] > 0, total_weights[start], 1)
            for start in sums
        )
        cells = [mean.astype(np.float32).tobytes() for mean in means]
        yield pa.record_batch({"first_row": list(sums), "cells": cells})

"""Find the 64-bit hashes that documents share, while shuffling only a few compact rows.

A Spark row costs far more than an eight-byte hash, so hashes are shuffled as packed arrays. Each
task pre-aggregates its hashes to one entry per value and sends one packed array to each hash
bucket. This limits skew: even a hash found in a third of all documents yields only one entry per
sender. The number of buckets is derived from the measured data size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.texts import byte_lengths, iter_text_slices, to_utf8_buffers
from tillstream.workspace import compute_aggregates

# Approximate number of hashes sorted at a time.
_HASHES_PER_GROUP = 2**19

_PACKS_SCHEMA = "target long, pack binary"
_OWNERSHIP_DTYPE = np.dtype(
    [("hash", np.int64), ("owner", np.int64), ("is_alone", np.bool_)]
)
_HASH_COUNT_DTYPE = np.dtype(
    [("hash", np.int64), ("first", np.int64), ("count", np.int64)]
)


@dataclass(frozen=True)
class SharedHashOccurrences:
    """Occurrences of shared hashes in a block of rows, as parallel arrays.

    ``row`` is the row index and ``place`` is the position within that row. ``count`` is the number
    of occurrences of the hash in the whole table, and ``first`` is the minimum owner among them.
    """

    row: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    count: np.ndarray
    first: np.ndarray


def pack_arrays(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` with the given lengths into an Arrow binary array."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.int64
) -> np.ndarray:
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return to_utf8_buffers(combined)[0].view(dtype)


def packed_lengths(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.int64
) -> np.ndarray:
    return byte_lengths(packed) // np.dtype(dtype).itemsize


def count_exclusive_hashes(df: DataFrame) -> DataFrame:
    """Count the packed ``hashes`` that are exclusive to each ``owner``, as ``n_private``."""
    n_buckets = _estimate_num_groups(df)

    def emit_ownership(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["hashes"], 8 * _HASHES_PER_GROUP):
                hashes = batch["hashes"][row_slice]
                owners = np.repeat(
                    batch["owner"][row_slice].to_numpy(), packed_lengths(hashes)
                )
                records = _build_ownership_records(
                    unpack_arrays(hashes), owners, np.ones(len(owners), bool)
                )
                yield pa.record_batch(
                    _pack_by_target(
                        records, _assign_buckets(records["hash"], n_buckets)
                    )
                )

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_arrays(bucket["pack"], _OWNERSHIP_DTYPE)
        records = _build_ownership_records(
            records["hash"], records["owner"], records["is_alone"]
        )
        owners, counts = np.unique(
            records["owner"][records["is_alone"]], return_counts=True
        )
        return pa.table(
            _pack_by_target(
                np.rec.fromarrays([owners, counts]), _assign_buckets(owners, n_buckets)
            )
        )

    def sum_by_owner(bucket: pa.Table) -> pa.Table:
        owners, counts = unpack_arrays(bucket["pack"]).reshape(-1, 2).T
        totals, _ = _aggregate_hash_counts(owners, owners, counts)
        return pa.table({"owner": totals["first"], "n_private": totals["count"]})

    return (
        df.select("owner", "hashes")
        .mapInArrow(emit_ownership, _PACKS_SCHEMA)
        .groupBy("target")
        .applyInArrow(count_exclusive_in_bucket, _PACKS_SCHEMA)
        .groupBy("target")
        .applyInArrow(sum_by_owner, "owner long, n_private long")
    )


def map_with_shared_hashes(
    df: DataFrame,
    func: Callable[[pa.Table, SharedHashOccurrences], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of rows and to its hashes that occur more than once in ``df``.

    ``df`` must be materialized and have a unique ``number``, an ``owner`` and packed ``hashes``.
    """
    n_groups = _estimate_num_groups(df)

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        owners = np.repeat(block["owner"].to_numpy(), packed_lengths(block["hashes"]))
        partial_counts, _ = _aggregate_hash_counts(
            unpack_arrays(block["hashes"]), owners, np.ones(len(owners), np.int64)
        )
        packed = _pack_by_target(
            partial_counts, _assign_buckets(partial_counts["hash"], n_groups)
        )
        return pa.table(
            {
                **packed,
                "sender": np.full(len(packed["pack"]), block["block"][0].as_py()),
            }
        )

    def merge_partial_counts(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("sender")
        records = unpack_arrays(bucket["pack"], _HASH_COUNT_DTYPE)
        senders = np.repeat(
            bucket["sender"].to_numpy(),
            packed_lengths(bucket["pack"], _HASH_COUNT_DTYPE),
        )
        totals, inverse = _aggregate_hash_counts(
            records["hash"], records["first"], records["count"]
        )
        is_shared = totals["count"][inverse] > 1
        return pa.table(_pack_by_target(totals[inverse[is_shared]], senders[is_shared]))

    def process_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        hashes, totals = unpack_arrays(block["hashes"]), unpack_arrays(
            shared_counts["pack"], _HASH_COUNT_DTYPE
        )
        totals = totals[np.argsort(totals["hash"])]
        shared_hashes = np.ascontiguousarray(totals["hash"])
        lookup_idx = np.searchsorted(shared_hashes, hashes)
        match_idx = np.flatnonzero(
            (lookup_idx < len(shared_hashes))
            & (np.append(shared_hashes, 0)[lookup_idx] == hashes)
        )
        offsets, totals = (
            lengths_to_offsets(packed_lengths(block["hashes"])),
            totals[lookup_idx[match_idx]],
        )
        row_idx = np.searchsorted(offsets, match_idx, "right") - 1
        hash_stats = (totals[name] for name in ("hash", "count", "first"))
        return func(
            block,
            SharedHashOccurrences(row_idx, match_idx - offsets[row_idx], *hash_stats),
        )

    block_id = pmod(xxhash64("number"), lit(n_groups))
    blocks = df.withColumn("block", block_id).groupBy("block")
    shared_counts_df = (
        blocks.applyInArrow(emit_partial_counts, f"{_PACKS_SCHEMA}, sender long")
        .groupBy("target")
        .applyInArrow(merge_partial_counts, _PACKS_SCHEMA)
    )
    return blocks.cogroup(shared_counts_df.groupBy("target")).applyInArrow(
        process_block, schema
    )


def _estimate_num_groups(df: DataFrame) -> int:
    n_bytes = compute_aggregates(df, n_bytes=F.sum(octet_length("hashes"))).n_bytes or 0
    return n_bytes // (8 * _HASHES_PER_GROUP) + 1


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))


def _pack_by_target(records: np.ndarray, targets: np.ndarray) -> dict:
    unique_targets, lengths = np.unique(targets, return_counts=True)
    sorted_records = records[np.argsort(targets, kind="stable")]
    return {
        "target": unique_targets.astype(np.int64),
        "pack": pack_arrays(sorted_records, lengths),
    }


def _sort_into_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the hashes and a mask marking the start of each run of equal values."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, is_run_start


def _build_ownership_records(
    hashes: np.ndarray, owners: np.ndarray, is_exclusive: np.ndarray
) -> np.ndarray:
    order, is_run_start = _sort_into_runs(hashes)
    starts = np.flatnonzero(is_run_start)
    owners = owners[order]
    records = np.empty(len(starts), _OWNERSHIP_DTYPE)
    records["hash"] = hashes[order[starts]]
    is_same_owner = is_exclusive[order] & (
        is_run_start | (owners == np.roll(owners, 1))
    )
    records["is_alone"] = np.logical_and.reduceat(is_same_owner, starts)
    records["owner"] = owners[starts] * records["is_alone"]
    return records


def _aggregate_hash_counts(
    hashes: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one count record per distinct hash, and the index of each input hash's record."""
    order, is_run_start = _sort_into_runs(hashes)
    starts = np.flatnonzero(is_run_start)
    totals = np.empty(len(starts), _HASH_COUNT_DTYPE)
    inverse = np.empty(len(order), np.int64)
    totals["hash"] = hashes[order[starts]]
    totals["first"] = np.minimum.reduceat(owners[order], starts)
    totals["count"] = np.add.reduceat(counts[order], starts)
    inverse[order] = np.cumsum(is_run_start) - 1
    return totals, inverse

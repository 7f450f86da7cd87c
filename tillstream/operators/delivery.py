"""Delivery auditing and consumer lag, computed from the offset ranges that each job logs.

A sweep line avoids a range join against the records: each range contributes +1 at its start offset
and -1 at its end offset, and a running sum over offsets gives the delivery count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningMax,
    RunningAggregate,
    RunningSum,
    offset_block,
    with_running_aggregates,
    union_by_name,
    time_block,
)
from tillstream.workspace import materialize


def _running_by_offset(
    df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        df, keys, ["record_offset"], offset_block(), **aggregates
    )


def _range_boundaries(batches: DataFrame) -> DataFrame:
    """Return each range's start and end offsets, with the ``change`` in coverage at each."""
    delta = (col("from_offset") < col("until_offset")).cast("int")
    start_offset = least("from_offset", "until_offset")
    boundaries = array(
        struct(start_offset.alias("record_offset"), delta.alias("change")),
        struct(col("until_offset").alias("record_offset"), (-delta).alias("change")),
    )
    return batches.select("job_name", "partition_id", inline(boundaries))


def count_deliveries(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Count records delivered once, redelivered, skipped and pending, per job and partition."""
    group_keys = ("job_name", "partition_id")
    boundaries = (
        _range_boundaries(batches.distinct())
        .groupBy(*group_keys, "record_offset")
        .agg(F.sum("change").alias("change"))
    )
    # The boundaries split a job's offsets into segments. Each boundary ends one segment, whose
    # ``depth`` is the number of ranges that cover it.
    segments = _running_by_offset(
        materialize(_with_preceding_record_count(boundaries, records)),
        group_keys,
        depth=RunningSum(col("change"), before=True),
        n_below_start=RunningMax(col("n_below"), before=True),
    )
    depth = col("depth")
    segment_size = col("n_below") - coalesce("n_below_start", lit(0))
    delivery_counts = segments.groupBy(*group_keys).agg(
        F.sum(when(depth == 1, segment_size)).alias("n_once"),
        F.sum(when(depth > 1, segment_size)).alias("n_repeated"),
        F.sum(when(depth == 0, segment_size)).alias("n_skipped"),
        F.sum(segment_size).alias("n_reached"),
    )
    # There are only a few jobs, and each needs a row for every partition, even one it never read.
    job_names = batches.agg(collect_set("job_name")).scalar()
    n_pending = (col("n_records") - col("n_reached")).alias("n_pending")
    return (
        records.groupBy("partition_id")
        .agg(count("*").alias("n_records"))
        .withColumn("job_names", job_names)
        .withColumn("job_name", explode("job_names"))
        .join(delivery_counts, list(group_keys), "left")
        .fillna(0)
        .select(*group_keys, "n_once", "n_repeated", "n_skipped", n_pending)
    )


def _with_preceding_record_count(
    boundaries: DataFrame, records: DataFrame
) -> DataFrame:
    """Add ``n_below`` to each boundary: the number of records at lower offsets in its partition."""
    is_record = col("job_name").isNull()
    counted = with_running_aggregates(
        union_by_name(boundaries, records.select("partition_id", "record_offset")),
        ["partition_id"],
        ["record_offset", is_record],
        offset_block(),
        n_below=RunningSum(is_record.cast("int")),
    )
    return counted.filter(~is_record)


def find_undelivered_records(
    records: DataFrame, batches: DataFrame, job_name: str
) -> DataFrame:
    """Return the records that a job never read, with a ``cause`` of 'skipped' or 'pending'.

    Gaps between the job's ranges are computed from offsets alone and split at block boundaries,
    so each full record is joined only against the few gaps in its own block.
    """
    job_batches = batches.filter(col("job_name") == job_name)
    block_starts = records.select("partition_id", offset_block().alias("record_offset"))
    boundaries = materialize(
        union_by_name(_range_boundaries(job_batches), block_starts)
        .groupBy("partition_id", "record_offset")
        .agg(F.sum("change").alias("change"))
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy("record_offset")
    max_read_offsets = job_batches.groupBy("partition_id").agg(
        F.max("until_offset").alias("reach")
    )
    cause = when(col("record_offset") < col("reach"), "skipped").otherwise("pending")
    gaps = (
        _running_by_offset(
            boundaries, ["partition_id"], depth=RunningSum(col("change"))
        )
        .withColumn("block", offset_block())
        .withColumn("hole_until", lead("record_offset").over(block_window))
        .filter(col("depth") == 0)
        .join(max_read_offsets, "partition_id", "left")
        .withColumns({"cause": cause, "hole_from": col("record_offset")})
        .select("partition_id", "block", "hole_from", "hole_until", "cause")
    )
    offset = col("record_offset")
    gap_end = col("hole_until")
    is_in_gap = (offset >= col("hole_from")) & (gap_end.isNull() | (offset < gap_end))
    undelivered = LookupTable(gaps, "partition_id", "block").join(
        records.withColumn("block", offset_block()), where=is_in_gap
    )
    return undelivered.select(*records.columns, "cause")


def compute_lag_per_batch(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each job's consumer lag per partition, in offsets, as of each batch completion."""
    completions = batches.groupBy(
        "job_name", "partition_id", col("finished_at").alias("at")
    ).agg(F.max("until_offset").alias("read_until"))
    arrivals = records.select(
        "partition_id", col("arrived_at").alias("at"), "record_offset"
    )
    # Arrivals have a null job name, so they sort before a batch that finished at the same time.
    timeline = with_running_aggregates(
        union_by_name(completions, arrivals),
        ["partition_id"],
        ["at", "job_name"],
        time_block("at"),
        topic_end=RunningMax(col("record_offset") + 1),
    )
    return timeline.filter(col("job_name").isNotNull()).select(
        "job_name",
        "partition_id",
        col("at").alias("finished_at"),
        "read_until",
        "topic_end",
        greatest(col("topic_end") - col("read_until"), lit(0)).alias("lag_offsets"),
    )

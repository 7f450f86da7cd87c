"""Helpers for materializing intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets it survive executor loss, and gives downstream
query plans accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import lit

from tillstream import files
from tillstream.session import settings, get_shuffle_partitions

# Disable compression and dictionary encoding so that file size approximates in-memory size.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillstream/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit.

    Streaming jobs wrap each micro-batch in a scope so that scratch data does not accumulate.
    Outside a scope, intermediate tables are kept until the application exits.
    """
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        files.remove_temp_directory(spark, scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and return a DataFrame over the files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_scratch(rows))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the estimated in-memory size in bytes."""
    spark = rows.sparkSession
    path = _write_scratch(rows, **_UNCOMPRESSED_PARQUET_OPTIONS)
    return spark.read.schema(rows.schema).parquet(path), files.total_bytes(spark, path)


def checkpoint_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``key``, so joins on it do not shuffle them."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # Disable AQE: an adaptive plan does not expose its partitioning and ordering to the checkpoint.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitioned = rows.repartition(get_shuffle_partitions(spark), key)
        return partitioned.sortWithinPartitions(key).checkpoint()


def _write_scratch(rows: DataFrame, **options: str) -> str:
    spark = rows.sparkSession
    scope_dir = _scope_dir.get()
    path = (
        f"{scope_dir}/{uuid4().hex}" if scope_dir else new_temp_path(spark, "scratch")
    )
    rows.write.options(**options).parquet(path)
    if not scope_dir:
        files.remove_temp_directory(spark, path, at_exit=True)
    return path


def has_rows(rows: DataFrame) -> bool:
    """Return whether the DataFrame is non-empty.

    Stops at the first non-empty partition, whereas ``isEmpty`` launches a task for every partition.
    """
    return bool(rows.select(lit(True)).take(1))


def compute_aggregates(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Compute the named aggregates over all rows and return them as a single Row."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


def observe_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Like ``compute_aggregates``, but without an extra pass over the data.

    The observed values become available once the returned DataFrame has been written.
    """
    obs = Observation()
    return (
        rows.observe(obs, *(expr.alias(name) for name, expr in aggregates.items())),
        obs,
    )

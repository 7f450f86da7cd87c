"""Directory-based Parquet tables: plain, append-only, snapshot and upsert."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from tillstream import files
from tillstream.operators.joins import LookupTable


def write_table(
    rows: DataFrame, path: str, by: str | None = None, replace_parts: bool = False
) -> DataFrame:
    """Write a plain Parquet table, optionally partitioned on ``by``, and read it back.

    The path must not exist, unless ``by`` is set and ``replace_parts`` enables dynamic partition
    overwrite.
    """
    writer = rows.write.partitionBy(by) if by else rows.write
    if by and replace_parts:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


class FolderTable:
    """An append-only table, laid out as ``<path>/load=<name>/attempt=<id>/``.

    A load is committed once Spark writes its success marker to an attempt directory. Writing an
    already committed load is a no-op, and output from failed attempts is never read. No atomic
    rename is required, so this is also safe on object stores.
    """

    def __init__(self, spark: SparkSession, path: str, by: str | None = None):
        self.spark = spark
        self.path = path
        self._by = by
        self._written_here: dict[str, str] = {}

    def write(self, rows: DataFrame, load_name: str, **options) -> None:
        if self.folders(load_name):
            return
        folder = f"{self.path}/load={load_name}"
        is_new = not files.exists(self.spark, folder)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).parquet(
            f"{folder}/attempt={uuid4().hex}", partitionBy=self._by
        )
        if is_new:
            self._written_here[load_name] = folder

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        return sorted(self.folders())

    def read(
        self, schema: str | StructType, load_names: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns from the given loads, or from all loads by default."""
        folders = self.folders()
        paths = [
            folders[name] for name in (folders if load_names is None else load_names)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def folders(self, pattern: str = "*") -> dict[str, str]:
        """Map each committed load whose name matches the glob pattern to its directory."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/load={pattern}/attempt=*/_SUCCESS"
        )
        attempts = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {
            folder.split("/")[-2].removeprefix("load="): folder for folder in attempts
        }

    def folder_of(self, load_name: str) -> str:
        """Return the data directory of a committed load."""
        return self.folders(load_name)[load_name]

    def size(self, load_names: Iterable[str]) -> int:
        """Return the total size of the given loads in bytes."""
        folders = self.folders()
        return sum(files.total_bytes(self.spark, folders[name]) for name in load_names)

    def wrote(self, load_name: str) -> bool:
        """Return whether this instance created the load's directory."""
        return load_name in self._written_here

    def discard_before(self, load_name: str) -> None:
        """Delete loads that sort before ``load_name``, but only those written by this instance."""
        for name in [name for name in self._written_here if name < load_name]:
            files.remove_temp_directory(self.spark, self._written_here.pop(name))

    def _empty(self, schema: str | StructType) -> DataFrame:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        )
        return self.spark.range(0).select(*null_cols).filter(lit(False))


class ParquetFolder:
    """A standard Parquet directory, which may already exist and works with any Parquet reader.

    Each load is fully written to a hidden staging directory before its files are moved into place.
    A retry moves only the remaining files, so each row is written exactly once. ``columns`` limits
    the stored columns, and ``by`` names one of them as the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = (),
        by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._columns = columns or ["*"]
        self._by = by

    def write(self, rows: DataFrame, load_name: str) -> None:
        staging_table = FolderTable(self.spark, f"{self.path}/_staging", self._by)
        staging_table.write(rows.select(*self._columns), load_name)
        staging_path = staging_table.folder_of(load_name)
        for part_file in files.glob_paths(
            self.spark, f"{staging_path}/{'*/' if self._by else ''}part-*"
        ):
            target_path = self.path + part_file.removeprefix(staging_path)
            files.make_directory(self.spark, target_path.rpartition("/")[0])
            files.move_own_file(self.spark, part_file, target_path)


def format_load_name(number: int) -> str:
    """Return a zero-padded load name that sorts in numeric order."""
    return f"{number:012d}"


class SnapshotTable:
    """A fully overwritten table. Readers see the previous snapshot until the new one commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = FolderTable(spark, path)

    def replace(self, rows: DataFrame) -> None:
        versions = self._versions.loads()
        self._versions.write(
            rows, format_load_name(int(versions[-1]) + 1 if versions else 0)
        )
        if versions:
            self._versions.discard_before(versions[-1])

    def read(self, schema: str | StructType) -> DataFrame:
        return self._versions.read(schema, self._versions.loads()[-1:])


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    For each key, the table keeps the minimum row by the ``least`` columns, or the maximum by the
    ``greatest`` columns, or by default the most recently upserted row. Retrying an upsert after a
    crash is therefore idempotent. Each upsert writes only a delta, and deltas are merged on read.
    Every ``compact_every`` upserts they are compacted into a full snapshot, unless that would
    rewrite a large table for only a few small deltas.
    """

    _WHOLE = "whole"
    _CHANGES = "changes"

    # Compact once the deltas reach this fraction of the snapshot size, or this many accumulate.
    _WORTHWHILE_SHARE = 0.25
    _MOST_CHANGES = 512

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        least: Sequence[str] = (),
        greatest: Sequence[str] = ("_upsert_no",),
        compact_every: int = 16,
    ):
        self._loads = FolderTable(spark, path)
        self._stored = StructType.fromDDL(f"{schema}, _upsert_no bigint")
        self._columns = self._stored.names[:-1]
        self._keys = list(keys)
        self._pick, self._order = (min_by, least) if least else (max_by, greatest)
        self._compact_every = compact_every

    def exists(self) -> bool:
        return bool(self._loads.loads())

    def upsert(self, rows: DataFrame, expired: Column | None = None) -> None:
        """Upsert ``rows``, which must be unique per key. Missing columns are stored as null.

        If this upsert triggers a compaction, rows matching ``expired`` are dropped.
        """
        active_loads = self._live_loads()
        self._append(rows, self._CHANGES if active_loads else self._WHOLE, active_loads)
        if (
            active_loads
            and len(active_loads) % self._compact_every == 0
            and self._is_worth_compacting()
        ):
            self.compact(expired)

    def compact(self, expired: Column | None = None) -> None:
        """Merge all upserts into a new snapshot. Replaced loads stay readable until the next one."""
        active_loads = self._live_loads()
        if len(active_loads) > 1:
            rows = self.read()
            self._append(
                rows if expired is None else rows.filter(~expired),
                self._WHOLE,
                active_loads,
            )
            self._loads.discard_before(active_loads[0])

    def read(
        self, keys_of: DataFrame | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows, optionally only those whose key appears in ``keys_of``.

        A small key set is broadcast to filter the table without a shuffle. ``by`` joins on other
        columns instead of the key; each row is then returned as of its last matching version.
        """
        active_loads = self._live_loads()
        rows = self._loads.read(self._stored, active_loads)
        if keys_of is not None and active_loads:
            join_keys = by or self._keys
            rows = LookupTable(keys_of.select(*join_keys).distinct(), *join_keys).join(
                rows, "left_semi"
            )
        if len(active_loads) <= 1:
            return rows.select(*self._columns)
        value_cols = (name for name in self._columns if name not in self._keys)
        selected_row = self._pick(struct(*value_cols), struct(*self._order)).alias(
            "_kept"
        )
        merged_df = (
            rows.groupBy(*self._keys).agg(selected_row).select(*self._keys, "_kept.*")
        )
        return merged_df.select(*self._columns)

    def _is_worth_compacting(self) -> bool:
        snapshot, *deltas = self._live_loads()
        if len(deltas) >= self._MOST_CHANGES:
            return True
        return (
            self._loads.size(deltas)
            >= self._loads.size([snapshot]) * self._WORTHWHILE_SHARE
        )

    def _live_loads(self) -> list[str]:
        """Return the latest snapshot and the deltas written after it."""
        load_names = self._loads.loads()
        snapshot_indexes = [
            index for index, name in enumerate(load_names) if name.endswith(self._WHOLE)
        ]
        return load_names[snapshot_indexes[-1] :] if snapshot_indexes else load_names

    def _append(self, rows: DataFrame, kind: str, active_loads: list[str]) -> None:
        version = int(active_loads[-1].partition("-")[0]) + 1 if active_loads else 0
        versioned_df = rows.withColumn("_upsert_no", lit(version)).to(self._stored)
        self._loads.write(versioned_df, f"{format_load_name(version)}-{kind}")

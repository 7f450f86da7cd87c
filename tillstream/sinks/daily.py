"""A date-partitioned events table with small-file compaction."""

from collections import defaultdict
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, xxhash64

from tillstream import files
from tillstream.functions.times import utc_date
from tillstream.sinks.folders import FolderTable

DEFAULT_ROWS_PER_FILE = 500_000

_COMPACTED = "merged"


class DailyTable:
    """An append-only table in which each load is partitioned by the UTC date of ``ts``.

    A compaction is written as another load, with a manifest of the partition directories that it
    replaces. The manifest takes effect only once that load is committed, so an interruption never
    loses or duplicates rows. Replaced loads keep their success markers, so a replayed batch is
    still a no-op. Ingestion may continue during a compaction, but compactions must not overlap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._loads = FolderTable(spark, path, by="event_date")
        self._notes = f"{path}/_replaced"

    def write(self, rows: DataFrame, load_name: str) -> None:
        self._loads.write(rows.withColumn("event_date", utc_date("ts")), load_name)

    def read(self, schema: str) -> DataFrame:
        """Read the ``schema`` columns, which must include ``ts``, plus ``event_date`` and ``file``."""
        folders, _ = self._day_folders()
        rows = self._loads.read(schema, []).withColumn("file", lit(""))
        if folders:
            rows = _with_file_path(self.spark.read.schema(schema).parquet(*folders))
        return rows.withColumn("event_date", utc_date("ts"))

    def compact(self, file_rows: int = DEFAULT_ROWS_PER_FILE) -> list[str]:
        """Rewrite partitions with more than one file per ``file_rows``, or a file over twice that.

        Partitions with no new data since their last compaction are not scanned. Replaced
        directories written by this instance are deleted. The others are never read again, and are
        returned for their owner to delete.
        """
        if file_rows < 1:
            raise ValueError("file_rows must be at least 1")
        folders_by_day = defaultdict(list)
        for folder in self._day_folders()[0]:
            folders_by_day[folder.rpartition("=")[2]].append(folder)
        changed_folders = [
            folder
            for folders in folders_by_day.values()
            if not all(
                _parse_load_name(folder).startswith(_COMPACTED) for folder in folders
            )
            for folder in folders
        ]
        if changed_folders and (
            file_counts := self._files_wanted(changed_folders, file_rows)
        ):
            self._merge(
                [folder for day in file_counts for folder in folders_by_day[day]],
                file_counts,
                file_rows,
            )
        for folder in self._day_folders()[1]:
            if self._loads.wrote(_parse_load_name(folder)):
                files.remove_temp_directory(self.spark, folder)
        return self._day_folders()[1]

    def _files_wanted(self, folders: list[str], file_rows: int) -> dict[str, int]:
        """Return the target file count for each day needing compaction. Collects one row per day."""
        daily_stats = (
            _with_file_path(self.spark.read.schema("ts timestamp").parquet(*folders))
            .groupBy(utc_date("ts").cast("string").alias("day"), "file")
            .count()
            .groupBy("day")
            .agg(count("*"), F.sum("count"), F.max("count"))
        )
        return {
            day: ceil(n_rows / file_rows)
            for day, n_files, n_rows, max_file_rows in daily_stats.collect()
            if n_files > ceil(n_rows / file_rows) or max_file_rows > 2 * file_rows
        }

    def _merge(
        self, folders: list[str], file_counts: dict[str, int], file_rows: int
    ) -> None:
        """Rewrite ``folders`` as one load, hashing each day's rows into one bucket per target file."""
        load_name = f"{_COMPACTED}-{uuid4().hex}"
        files.write_text(
            self.spark,
            f"{self._notes}/{load_name}",
            "\n".join(map(_relative_path, folders)),
        )
        day = utc_date("ts").cast("string")
        n_buckets = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )[day]
        rows = self.spark.read.parquet(*folders, mergeSchema=True)
        bucket = pmod(xxhash64(*rows.columns), n_buckets)
        repartitioned_df = rows.repartition(sum(file_counts.values()), day, bucket)
        output_df = repartitioned_df.withColumn("event_date", utc_date("ts"))
        self._loads.write(output_df, load_name, maxRecordsPerFile=2 * file_rows)

    def _day_folders(self) -> tuple[list[str], list[str]]:
        """Return the active and the replaced partition directories of committed loads."""
        attempts = self._loads.folders()
        manifests = (
            f"{self._notes}/{name}" for name in attempts if name.startswith(_COMPACTED)
        )
        replaced_paths = {
            line
            for manifest in manifests
            for line in files.read_text(self.spark, manifest).splitlines()
        }
        active, replaced = [], []
        for attempt in attempts.values():
            for folder in files.glob_paths(self.spark, f"{attempt}/event_date=*"):
                (
                    replaced if _relative_path(folder) in replaced_paths else active
                ).append(folder)
        return active, replaced


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", col("_metadata.file_path"))


def _relative_path(day_folder: str) -> str:
    return "/".join(day_folder.split("/")[-3:])


def _parse_load_name(day_folder: str) -> str:
    return day_folder.split("/")[-3].removeprefix("load=")

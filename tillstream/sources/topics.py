"""Event topic sources, backed by Kafka or by a directory of Parquet files.

Both return ``schemas.RECORD_SCHEMA``, so jobs are independent of the source type.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from tillstream import files
from tillstream.sources.schemas import KAFKA_SOURCE_SCHEMA, RECORD_SCHEMA

# A Kafka record's ``seq`` packs the offset into the low 47 bits and the partition into the rest.
_OFFSETS_PER_PARTITION = 2**47

# Subdirectory of an application's checkpoint root where jobs read the end-of-input signal.
SIGNALS_SUFFIX = "/signals"


class StartPosition(StrEnum):
    """Starting position for a job's first run. Later runs resume from the checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class ReadPosition:
    """A job's read position: Spark's source progress reports and the checkpoint directory."""

    sources: list[dict]
    progress: str


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, checkpoint: str, with_key: bool = False
    ) -> DataFrame:
        """Read the topic as a stream for the job checkpointed at ``checkpoint``.

        Set ``with_key`` to include the producer's ``record_key``, which only archiving needs.
        """

    def backlog(self, spark: SparkSession, position: ReadPosition) -> int | None:
        """Return the number of unread records after ``position``, or None if unknown."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` (security, rate limits, etc.) pass through to Spark's connector.

    Unless ``options`` sets ``minPartitions``, offsets are split into one range per cluster core, so
    parallelism is not limited by a low partition count or a skewed partition.
    ``time_header`` is the name of the header in which producers send the event time.
    """

    servers: str
    topic: str = "events"
    start: StartPosition = StartPosition.LATEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    time_header: str | None = None

    def connector_options(self, start: StartPosition) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": StartPosition(start).value,
            **({"includeHeaders": "true"} if self.time_header else {}),
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        kafka_df = reader.load(
            format="kafka", **self.connector_options(StartPosition.EARLIEST)
        )
        return records_from_kafka(kafka_df, self.time_header)

    def stream(
        self, spark: SparkSession, checkpoint: str, with_key: bool = False
    ) -> DataFrame:
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        kafka_df = reader.load(format="kafka", **self.connector_options(self.start))
        return records_from_kafka(kafka_df, self.time_header, with_key)

    def backlog(self, spark: SparkSession, position: ReadPosition) -> int | None:
        for source in position.sources:
            latest, consumed = source.get("latestOffset"), source.get("endOffset") or {}
            if isinstance(latest, dict) and self.topic in latest:
                consumed = consumed.get(self.topic, {})
                return sum(
                    end - consumed.get(partition, 0)
                    for partition, end in latest[self.topic].items()
                )
        return None


def records_from_kafka(
    kafka_df: DataFrame, time_header: str | None = None, with_key: bool = False
) -> DataFrame:
    """Convert Kafka connector rows to records. The result does not depend on processing time.

    The broker timestamp is the arrival time. Event time is parsed from the last ``time_header``
    header as decimal epoch microseconds, falling back to the arrival time if missing or malformed.
    ``seq`` is unique within the topic and increases with the offset in each partition.
    """
    ts = col("timestamp")
    if time_header:
        matching_headers = F.filter(
            "headers", lambda header: header["key"] == time_header
        )
        header_value = try_element_at(matching_headers, lit(-1))["value"].cast("string")
        ts = coalesce(timestamp_micros(header_value.try_cast("bigint")), ts)
    return kafka_df.select(
        (col("partition") * _OFFSETS_PER_PARTITION + col("offset")).alias("seq"),
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        ts.alias("ts"),
        col("timestamp").alias("arrived_at"),
        "value",
        *([col("key").cast("string").alias("record_key")] if with_key else []),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, processed oldest file first.

    Set either ``batch_bytes`` or ``batch_files`` to limit the micro-batch size.
    """

    path: str
    start: StartPosition = StartPosition.EARLIEST
    batch_bytes: int | None = None
    batch_files: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._records(spark.read, self.path, with_key=False)

    def stream(
        self, spark: SparkSession, checkpoint: str, with_key: bool = False
    ) -> DataFrame:
        limits = {
            "maxBytesPerTrigger": self.batch_bytes,
            "maxFilesPerTrigger": self.batch_files,
        }
        reader = spark.readStream.options(
            **{name: limit for name, limit in limits.items() if limit}
        )
        records = self._records(reader, self._stream_path(spark), with_key)
        skip_until = self._skip_until(spark, checkpoint)
        return (
            records
            if skip_until is None
            else records.filter(_arrived_after(skip_until))
        )

    def backlog(self, spark: SparkSession, position: ReadPosition) -> int | None:
        """Count the rows in files that no run of the job has processed."""
        topic_sources = (
            source for source in position.sources if _is_topic_source(source)
        )
        end_offsets = [
            source["endOffset"]["logOffset"]
            for source in topic_sources
            if source.get("endOffset")
        ]
        processed = _read_processed_files(
            spark, position.progress, min(end_offsets, default=-1)
        )
        unread = [
            uri
            for uri in self.read(spark).inputFiles()
            if urlsplit(uri).path not in processed
        ]
        return (
            spark.read.schema(RECORD_SCHEMA).parquet(*map(unquote, unread)).count()
            if unread
            else 0
        )

    def _records(
        self, reader: DataFrameReader | DataStreamReader, path: str, with_key: bool
    ) -> DataFrame:
        schema = f"{RECORD_SCHEMA}, record_key string" if with_key else RECORD_SCHEMA
        return reader.schema(schema).parquet(path, recursiveFileLookup=True)

    def publish(self, records: DataFrame) -> None:
        """Append records to the topic."""
        records.write.mode("append").parquet(self.path)

    def _stream_path(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since Spark only streams directories and globs."""
        if not files.is_file(spark, self.path):
            return self.path
        return f"{self.path[:-1]}[{self.path[-1]}]"

    def _skip_until(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Return the latest arrival time to skip, computed and persisted on the job's first run."""
        start_file = f"{checkpoint}/start.json"
        if not files.exists(spark, start_file):
            cutoff_micros = None
            if StartPosition(self.start) is StartPosition.LATEST:
                cutoff_micros = (
                    self.read(spark).agg(unix_micros(F.max("arrived_at"))).first()[0]
                )
            files.write_text(
                spark, start_file, json.dumps({"skip_until_micros": cutoff_micros})
            )
        return json.loads(files.read_text(spark, start_file))["skip_until_micros"]


@dataclass(frozen=True)
class KafkaDumpTopic(FolderTopic):
    """A Parquet dump of Kafka connector rows, parsed the same way as the live topic."""

    time_header: str | None = None

    def _records(
        self, reader: DataFrameReader | DataStreamReader, path: str, with_key: bool
    ) -> DataFrame:
        kafka_df = reader.schema(KAFKA_SOURCE_SCHEMA).parquet(path)
        return records_from_kafka(kafka_df, self.time_header, with_key)


def _is_topic_source(source: dict) -> bool:
    return not source["description"].endswith(f"{SIGNALS_SUFFIX}]")


def _read_processed_files(
    spark: SparkSession, checkpoint: str, last_offset: int
) -> set[str]:
    """Return the paths in a job's file source logs. A compacted log includes all earlier logs."""
    processed = set()
    for source_dir in files.glob_paths(spark, f"{checkpoint}/sources/*"):
        for offset in range(last_offset, -1, -1):
            log_files = files.glob_paths(
                spark, f"{source_dir}/{{{offset},{offset}.compact}}"
            )
            for log_file in log_files:
                _version, *entries = files.read_text(spark, log_file).splitlines()
                processed.update(
                    urlsplit(json.loads(entry)["path"]).path for entry in entries
                )
            if not log_files or log_files[-1].endswith(".compact"):
                break
    return processed


def _arrived_after(micros: int) -> Column:
    return col("arrived_at") > timestamp_micros(lit(micros))

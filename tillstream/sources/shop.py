"""Reader for the shop's Parquet tables, stored under one base directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import schemas
from tillstream.sources.topics import FolderTopic


@dataclass(frozen=True)
class Shop:
    """Reads tables from ``<folder>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def archive(self) -> str:
        """Path to the archive of raw topic records."""
        return self._path("event_records")

    def records(self) -> DataFrame:
        return FolderTopic(self.archive).read(self.spark)

    def raw_history(self) -> DataFrame:
        """Read the event history, including duplicates written by replayed batches.

        This avoids a shuffle when duplicates cannot affect the result (e.g. minimums and distinct
        counts), and for operators that inspect the events before deduplicating them.
        """
        return self._read("event_history", schemas.HISTORY_SCHEMA)

    def history(self, *fields: str) -> DataFrame:
        """Read the deduplicated event history with ``seq``, ``ts`` and the given fields.

        Duplicates are identical in every column, so only the selected columns are read and
        compared, and downstream filters are still pushed down to the scan.
        """
        return self.raw_history().select("seq", "ts", *fields).distinct()

    def users(self) -> DataFrame:
        return self._read("shop_users", schemas.USER_SCHEMA)

    def user_changes(self) -> DataFrame:
        return self._read("user_changes", schemas.USER_CHANGE_SCHEMA)

    def job_batches(self) -> DataFrame:
        return self._read("job_batches", schemas.JOB_BATCH_SCHEMA)

    def fraud_reviews(self) -> DataFrame:
        return self._read("fraud_reviews", schemas.FRAUD_REVIEW_SCHEMA)

    def order_values(self) -> DataFrame:
        """Read the deduplicated order ledger entries."""
        return self._read("order_values", schemas.ORDER_VALUE_SCHEMA).distinct()

    def channel_costs(self) -> DataFrame:
        """Read the deduplicated channel cost line items."""
        return self._read("channel_costs", schemas.CHANNEL_COST_SCHEMA).distinct()

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

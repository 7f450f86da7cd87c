"""A JDBC sink that appends each load exactly once, writing from the executors."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillstream.workspace import has_rows

_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, created with ``column_types`` if it does not exist.

    No primary key or extra column is required; set ``columns`` to write a subset of a job's output.
    Executors write each load to its own staging table. A single transaction then copies the rows
    and records the load name in the small commit log table ``<table>_loads``, so retries are
    idempotent and the target table is never scanned.
    """

    url: str
    table: str
    columns: Sequence[str] = ()
    column_types: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.table)

    def write(self, rows: DataFrame, load_name: str) -> None:
        spark = rows.sparkSession
        log_table = f"{self.table}_loads"
        rows = rows.select(*(self.columns or rows.columns))
        empty_log_df = spark.range(0).select(lit(load_name).alias("load_name"))
        self._create_if_missing(log_table, empty_log_df, {"load_name": "VARCHAR(100)"})
        if has_rows(self._read(spark, log_table).filter(col("load_name") == load_name)):
            return
        self._create_if_missing(self.table, rows, self.column_types)
        db_column_names = {name.lower(): name for name in self.read(spark).columns}

        with self._connect(spark) as conn, self._staged(rows, conn) as staging_table:
            target_cols = conn.quoted(
                *(db_column_names[name.lower()] for name in rows.columns)
            )
            select_sql = f"SELECT {conn.quoted(*rows.columns)} FROM {staging_table}"
            with conn.transaction():
                conn.run(f"INSERT INTO {log_table} VALUES (?)", load_name)
                conn.run(f"INSERT INTO {self.table} ({target_cols}) {select_sql}")

    @contextmanager
    def _staged(self, rows: DataFrame, conn: "_Connection") -> Iterator[str]:
        """Yield a new staging table, using row ids to detect tasks retried after they committed."""
        repartitioned_df = rows.repartition(self.connections)
        staging_df = repartitioned_df.withColumn(
            "staged_as", monotonically_increasing_id()
        )
        duplicate_count_sql = f"count(*) - count(DISTINCT {conn.quoted('staged_as')})"
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"{self.table}_{uuid4().hex[:12]}"
            self._create_if_missing(staging_table, staging_df, {})
            try:
                self._append(staging_table, staging_df)
                if (
                    conn.number(f"SELECT {duplicate_count_sql} FROM {staging_table}")
                    == 0
                ):
                    yield staging_table
                    return
            finally:
                conn.run(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"tasks kept repeating rows while a load for {self.table} was staged"
        )

    def _create_if_missing(
        self, table: str, rows: DataFrame, types: Mapping[str, str]
    ) -> None:
        columns_ddl = ", ".join(
            f"{name} {types[name]}" for name in rows.columns if name in types
        )
        write_options = {"createTableColumnTypes": columns_ddl} if columns_ddl else {}
        self._append(table, rows.filter(lit(False)), **write_options)

    def _append(self, table: str, rows: DataFrame, **write_options: str) -> None:
        rows.write.save(
            format="jdbc", mode="append", **self._access(table), **write_options
        )

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.load(format="jdbc", **self._access(table))

    def _access(self, table: str) -> dict[str, str]:
        default_options = {"batchsize": "10000", "fetchsize": "10000"}
        return {"url": self.url, "dbtable": table, **default_options, **self.options}

    def _connect(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        return closing(_Connection(driver_manager.getConnection(self.url, properties)))


class _Connection:
    """A JDBC connection wrapper for statements that Spark's reader and writer cannot execute."""

    def __init__(self, connection):
        self._connection = connection

    def quoted(self, *identifiers: str) -> str:
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(
            quote + name.replace(quote, 2 * quote) + quote for name in identifiers
        )

    def run(self, sql: str, *params: str) -> None:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, 1):
                statement.setString(index, value)
            statement.execute()

    def number(self, sql: str) -> int:
        with closing(self._connection.prepareStatement(sql)) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def close(self) -> None:
        self._connection.close()

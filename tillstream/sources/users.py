"""JDBC source for the user table in the shop's database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstream.sources.schemas import USER_SCHEMA

# Without a fetch size, the PostgreSQL JDBC driver loads the entire result set into memory.
_JDBC_FETCH_SIZE = 10_000


def read_database_users(
    spark: SparkSession,
    url: str,
    table: str = "users",
    options: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read user ids and profiles over JDBC, in ``connections`` parallel partitions by id range."""
    jdbc_options = {"url": url, "fetchsize": _JDBC_FETCH_SIZE, **(options or {})}
    bounds_query = f"SELECT min(id) AS lowest, max(id) AS highest FROM {table}"
    min_id, max_id = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    if min_id is not None:
        jdbc_options.update(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=connections,
        )
    users = spark.read.load(format="jdbc", dbtable=table, **jdbc_options)
    schema = StructType.fromDDL(USER_SCHEMA)
    return users.select(*(col(c.name).cast(c.dataType).alias(c.name) for c in schema))

"""Skew-resistant joins for data in which a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillstream.operators.skew import heavy_hitters_agg, find_heavy_hitters
from tillstream.session import get_broadcast_threshold, get_shuffle_partitions
from tillstream.workspace import (
    has_rows,
    materialize,
    materialize_with_size,
    observe_aggregates,
)

# Keys with fewer rows are not worth salting, regardless of their share of the data.
_MIN_HOT_KEY_ROWS = 100

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4

# Spark compares its broadcast threshold with compressed file sizes. Sizes here are uncompressed,
# so the threshold is scaled by this ratio, up to a hard cap.
_COMPRESSION_RATIO = 8
_MAX_BROADCAST_BYTES = 256 * 2**20


class LookupTable:
    """A materialized table with one or a few rows per key, for joining to large DataFrames.

    The table is written to shared storage and its size is measured. If it is small relative to
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and the other side is not shuffled.
    Otherwise both sides are shuffled: hot keys are salted across all partitions, and the table's
    rows for those keys are replicated for each salt.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.keys = keys
        self.table, n_bytes = materialize_with_size(table)
        threshold = get_broadcast_threshold(table.sparkSession)
        self.is_small = n_bytes <= min(
            threshold * _COMPRESSION_RATIO, _MAX_BROADCAST_BYTES
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table using null-safe equality on the join keys.

        ``how`` is inner, left, left_semi or left_anti, and ``where`` is an extra join condition.
        Hot key detection scans the keys of ``df``, or those of ``like`` if the caller has a cheaper
        DataFrame to compute. The choice of hot keys never affects the result.
        """
        aliases = {key: f"_table_{key}" for key in self.keys}
        conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
        if where is not None:
            conditions.append(where)
        if self.is_small:
            table = broadcast(self.table)
        else:
            df, table = self._salted(df, df if like is None else like)
            conditions.append(col("_salt") == col("_table_salt"))
        joined = df.join(table.withColumnsRenamed(aliases), conditions, how)
        return joined.drop(*aliases.values(), "_salt", "_table_salt")

    def _salted(self, df: DataFrame, like: DataFrame) -> tuple[DataFrame, DataFrame]:
        key_hash = xxhash64(*self.keys)
        is_hot = key_hash.isin(find_heavy_hitters(like, key_hash, _MIN_HOT_KEY_ROWS))
        n_hot_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        n_salts = when(is_hot, n_hot_salts).otherwise(1)
        # The salt is deterministic per row, so a retried task sends each row to the same partition.
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        salt = pmod(F.hash(*hashable_cols), n_salts)
        all_salts = explode(sequence(lit(0), n_salts - 1))
        return df.withColumn("_salt", salt), self.table.withColumn(
            "_table_salt", all_salts
        )


def materialize_for_join(df: DataFrame, key: str) -> tuple[DataFrame, int, DataFrame]:
    """Materialize ``df`` and collect join statistics in the same pass to avoid a second scan.

    Returns the materialized DataFrame, its row count, and a small DataFrame to pass as ``like`` to
    ``LookupTable.join``, with just enough rows per hot key for it to be detected as hot.
    """
    df, observation = observe_aggregates(
        df, n_rows=F.count("*"), leaders=heavy_hitters_agg(col(key))
    )
    materialized = materialize(df)
    hot_keys = [
        value
        for value, count in observation.get["leaders"]
        if count >= _MIN_HOT_KEY_ROWS
    ]
    hot_key_col = explode(lit(hot_keys).cast(ArrayType(df.schema[key].dataType)))
    hot_key_sample = df.sparkSession.range(_MIN_HOT_KEY_ROWS, numPartitions=1).select(
        hot_key_col.alias(key)
    )
    return materialized, observation.get["n_rows"], hot_key_sample


def find_hot_keys(
    row_threshold: int, df: DataFrame, *keys: str, **aggregates: Column
) -> LookupTable | None:
    """Return keys with over ``row_threshold`` rows, with ``n_rows`` and ``aggregates``, or None."""
    agg_cols = (expr.alias(name) for name, expr in aggregates.items())
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *agg_cols)
    hot_keys = LookupTable(counts.filter(col("n_rows") > row_threshold), *keys)
    return hot_keys if has_rows(hot_keys.table) else None


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column | str = "true",
    tile_rows: int = 1000,
) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's matches across many tasks.

    Spark detects skew from a join's input size, which is a poor signal when the output is much
    larger. Here, a key with more than ``tile_rows`` left rows is split into tiles of about that
    size, and the key's right rows are replicated for each tile.
    """
    hot_keys = find_hot_keys(tile_rows, left, *keys)
    if hot_keys is None:
        return left.join(right, list(keys)).filter(where)
    n_tiles = coalesce(ceil(col("n_rows") / tile_rows), lit(1))
    tile_id = pmod(xxhash64(*left.columns), n_tiles)
    all_tile_ids = explode(sequence(lit(0), n_tiles - 1))
    tiled_left = hot_keys.join(left, "left").withColumn("_tile", tile_id).drop("n_rows")
    replicated_right = (
        hot_keys.join(right, "left").withColumn("_tile", all_tile_ids).drop("n_rows")
    )
    # An explicit partition count stops AQE from coalescing tiles because their input looks small.
    repartitioned = tiled_left.repartition(
        get_shuffle_partitions(left.sparkSession), *keys, "_tile"
    )
    return (
        repartitioned.join(replicated_right, [*keys, "_tile"])
        .filter(where)
        .drop("_tile")
    )

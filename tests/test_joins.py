"""Tests that skew-aware joins match Spark's built-in joins and spread hot keys over partitions."""

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from tests.comparing import max_partition_fraction, to_sorted_rows
from tillstream.operators.joins import LookupTable, tiled_join
from tillstream.session import get_broadcast_threshold, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

SHUFFLE_JOIN_CONF = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame where a third of the keys are 0, a sixth are null and the rest unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(n_rows).select(key.alias("key"), row_id.alias("row_no"))


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, how, threshold):
    skewed_df = make_skewed_df(spark, 600)
    lookup_rows = [
        (0, "hot"),
        (0, "twice"),
        (None, "none"),
        (2, "plain"),
        (-1, "unused"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, name string")
    condition = col("row_no") > 1
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        actual_rows = to_sorted_rows(
            LookupTable(lookup_df, "key").join(skewed_df, how, condition)
        )
    right_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed_df.join(
        right_df, col("key").eqNullSafe(col("other")) & condition, how
    )
    assert actual_rows == to_sorted_rows(expected_df.drop("other"))


def test_large_lookup_join_spreads_hot_keys(spark):
    with settings(spark, SHUFFLE_JOIN_CONF):
        lookup_df = spark.range(12_000).select(
            col("id").alias("key"), lit("x").alias("name")
        )
        assert (
            max_partition_fraction(
                LookupTable(lookup_df, "key").join(
                    make_skewed_df(spark, 12_000), "left"
                )
            )
            < 0.3
        )


def test_highly_compressible_large_table_is_not_broadcast(spark):
    lookup_df = spark.range(2000).select("id", repeat(lit("x"), 1000).alias("agent"))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        assert not LookupTable(lookup_df, "id").is_small
        assert LookupTable(lookup_df.limit(100), "id").is_small


@pytest.mark.parametrize(
    ("text", "n_bytes"), [("-1", -1), ("512b", 512), ("10MB", 10 * 2**20)]
)
def test_broadcast_threshold_parsing_matches_spark(spark, text, n_bytes):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_broadcast_threshold(spark) == n_bytes


def test_tiled_join_matches_builtin_join_and_spreads_hot_key(spark):
    left_df = make_skewed_df(spark, 600).toDF("key", "a")
    right_df = make_skewed_df(spark, 600).toDF("key", "b")
    condition = col("a") <= col("b")
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = tiled_join(left_df, right_df, ["key"], condition, tile_rows=5)
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            left_df.join(right_df, "key").filter(condition)
        )
        assert max_partition_fraction(joined_df) < 0.4

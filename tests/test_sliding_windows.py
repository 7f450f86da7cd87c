"""Tests that sliding window counts are exact and partition size stays bounded as input grows."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from tillstream.functions.times import SECOND
from tillstream.operators.velocity import count_in_sliding_windows, overlapping_slices

WINDOW_LENGTH = 5 * SECOND


def compute_window_counts(adds_df: DataFrame) -> DataFrame:
    sliced_df = adds_df.withColumn("window", overlapping_slices(WINDOW_LENGTH))
    return count_in_sliding_windows(sliced_df, WINDOW_LENGTH, SECOND)


def test_large_input_increases_partition_count_not_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    adds_df = session.range(250_000).select(
        timestamp_seconds("id").alias("ts"),
        col("id").cast("string").alias("user_id"),
        lit("/item").alias("item_url"),
    )
    partition_sizes = [
        n
        for _, n in compute_window_counts(adds_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_250_000 and max(partition_sizes) < 450_000


@pytest.mark.usefixtures("like_a_cluster")
def test_counts_are_exact_for_hot_and_regular_users(spark, monkeypatch):
    monkeypatch.setattr("tillstream.operators.ordered.FLOOD_ROWS", 100)
    rows = [(n // 4, "script", f"/item-{n % 7}") for n in range(300)]
    rows += [(n, f"user-{n % 2}", f"/item-{n % 4}") for n in range(70)]
    items_by_window = defaultdict(list)
    for second, user, item in rows:
        for window_start in range(second - 4, second + 1):
            items_by_window[user, window_start].append(item)

    adds_df = spark.createDataFrame(rows, "ts long, user_id string, item_url string")
    result_df = compute_window_counts(adds_df.withColumn("ts", timestamp_seconds("ts")))
    result_df = result_df.select(
        "user_id", unix_seconds("window_start"), "n_items", "n_adds"
    )
    expected = [
        (*key, len(set(items)), len(items)) for key, items in items_by_window.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)

"""Build a training mix from raw documents: filter, deduplicate twice, decontaminate and mix.

Each stage consumes the previous stage's output. That output is written to Parquet and read back,
so no stage is ever recomputed, even if executors are lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstream.llm.decontamination import decontaminate
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.mixing import assign_round_robin_weights, mix_sources
from tillstream.llm.quality import apply_quality_filter
from tillstream.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, read_table
from tillstream.llm.substring_dedup import remove_duplicate_passages
from tillstream.llm.tables import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers for their source."""
    return apply_quality_filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long duplicate passages and recompute ``n_chars``."""
    return remove_duplicate_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, with one row per document and ``epoch``."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""

    @stored
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs

"""Corpus jobs. Each applies one operator, as used in production, to a directory of tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text) and ``conversations.parquet`` (conv_id, turn, role, text).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_max, coalesce, col, crc32, lit, size

from tillstream.llm.chat_format import format_chats
from tillstream.llm.decontamination import find_leaks
from tillstream.llm.jaccard_join import near_duplicate_groups
from tillstream.llm.language_id import identify_languages, train_language_model
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.lm_scoring import score_texts, train_corpus_model
from tillstream.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from tillstream.llm.quality import evaluate_quality
from tillstream.llm.substring_dedup import find_duplicate_passages
from tillstream.llm.token_counts import count_tokens

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(scale=1.5, max_epochs=2)

NEAR_DUPLICATES_SQL = (resources.files(__package__) / "near_duplicates.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, listing the items and their positions."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), TOKENIZER_FILE)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licenses whose notices it contains."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(0, n_folds=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag outliers within each language and source."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the passages that occur earlier in the corpus."""
    deduped_df = find_duplicate_passages(read_table(spark, sf_dir, "documents"))
    n_removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        n_removed_bytes.alias("n_removed_bytes"),
        *deduped_df.columns[1:],
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a seventh."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(2, n_folds=7)
    model = train_corpus_model(docs, held_out=held_out)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the roles of each conversation and render it in ChatML."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by id alone, so other tools can reproduce it. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

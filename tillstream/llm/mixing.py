"""Source mixing to target weights, with a cap on how often any source is repeated.

Capped water-filling sets each source's target word count. All of its documents are included once
per full epoch, and the remainder is sampled in seeded random order until the target is met to
within half a document. Sampling reduces to one threshold per source, so no text is sorted or
shuffled.

A null source is treated like any other source, and null text has no words. Sources with no weight
or no words contribute nothing. Rows with the same ``doc_id`` and ``text`` are sampled together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.columns import WORD_PATTERN, count_matches, text_or_empty
from tillstream.llm.tables import join_doc_results
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import RunningSum, with_running_aggregates
from tillstream.workspace import materialize, compute_aggregates

_DRAW_BITS = 62

# Each source's draws are bucketed into 2 ** _RANGE_BITS ranges, and only one range needs sorting.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus's words, up to ``max_epochs`` per source."""

    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``size``, ``copies``, words ``taken``, and its source's size and ``target``.

    ``weights`` has the columns ``source`` and ``weight``.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    planned = LookupTable(_plan_sources(doc_sizes, weights, config), "source").join(
        doc_sizes
    )
    copies = _num_copies(col("draw"))
    sampled_words = (copies * col("size")).alias("taken")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with one row per document and 0-based ``epoch`` that includes it.

    All input columns are preserved, except that an existing ``epoch`` column is overwritten.
    """
    source_plans = _plan_sources(_compute_doc_sizes(docs, config), weights, config)
    planned = join_doc_results(docs, source_plans, "inner", source=col("source"))
    copies = _num_copies(_random_draw(col("doc.doc_id"), col("doc.text"), config)).cast(
        "int"
    )
    repeated = planned.select("doc", posexplode(array_repeat(lit(True), copies)))
    with_epoch = col("doc").withField("epoch", col("pos"))
    return repeated.select(with_epoch.alias("doc")).select("doc.*")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""
    sources = docs.select("source").distinct()
    order_by = [col("source").isNull(), "source"]
    indexed = with_running_aggregates(
        sources, [], order_by, None, place=RunningSum(lit(1), before=True)
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        col("place") % len(weight_cycle)
    ]
    return indexed.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count computed from each row's ``weight`` and ``source_size``.

    Every source gets the same level of words per unit of weight, up to its cap. The level is raised
    iteratively to redistribute the excess from capped sources until no further source hits its cap.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        totals = compute_aggregates(
            sources,
            words=F.sum("source_size"),
            capped_words=F.sum(when(is_capped, cap).otherwise(0)),
            open_weight=F.sum(when(~is_capped, weight)),
        )
        if not totals.open_weight:
            break
        next_level = (
            config.scale * totals.words - totals.capped_words
        ) / totals.open_weight
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(cap, weight * level))


def _random_draw(doc_id: Column, text: Column, config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), doc_id, text), 64 - _DRAW_BITS)


def _num_copies(draw: Column) -> Column:
    return col("whole_epochs") + (draw < coalesce("threshold", lit(0))).cast("long")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    draw = _random_draw(col("doc_id"), col("text"), config).alias("draw")
    return materialize(docs.select("doc_id", "source", size, draw))


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``whole_epochs`` and the draw ``threshold`` for one extra copy."""
    combined = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), True
    )
    weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    sources = combined.groupBy("source").agg(F.sum("size").alias("source_size"), weight)
    sources = water_fill(
        materialize(sources.filter(col("source_size").isNotNull())), config
    )

    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumn("whole_epochs", whole_epochs)
    remaining_words = col("target") - col("whole_epochs") * col("source_size")
    thresholds = _compute_sampling_thresholds(
        doc_sizes, sources.select("source", remaining_words.alias("missing"))
    )
    return LookupTable(thresholds, "source").join(sources, "left")


def _compute_sampling_thresholds(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's draw threshold that selects a word count closest to ``missing``."""

    def compute_remaining_words(order_col: str) -> Column:
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return col("missing") - (cumulative_size - col("size"))

    total_size = F.sum("size").alias("size")
    doc_sizes = doc_sizes.withColumn(
        "range", shiftright("draw", _DRAW_BITS - _RANGE_BITS)
    )
    boundary_ranges = (
        LookupTable(sources, "source")
        .join(doc_sizes.groupBy("source", "range").agg(total_size))
        .withColumn("missing", compute_remaining_words("range"))
        .filter((col("missing") > 0) & (col("missing") <= col("size")))
        .drop("size")
    )
    draws = (
        LookupTable(boundary_ranges, "source", "range")
        .join(doc_sizes)
        .groupBy("source", "missing", "draw")
        .agg(total_size)
        .withColumn("missing", compute_remaining_words("draw"))
    )
    first_excluded_draw = F.min(when(col("size") >= 2 * col("missing"), col("draw")))
    threshold = coalesce(first_excluded_draw, F.max("draw") + 1)
    return draws.groupBy("source").agg(threshold.alias("threshold"))

"""Rejecting documents whose statistics are far from those of their language and source.

Two fixed rules reject texts that are too short or repeat themselves. Six statistics of each other
text are transformed to be roughly normal and held against a robust estimate of their group's center
and covariance. Copies of a text count once in that estimate, so a flood of them cannot become the
standard. Only built-in functions run.

A null text has no words, and null is a language or source like any other. Groups that are too small
to tell what is usual are judged by the whole corpus. Ids may be null or repeated, and rows equal in
text, language and source get the same verdict.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.columns import (
    WORD_PATTERN,
    text_digest,
    index_range,
    let,
    extract_matches,
    count_matches,
    text_or_empty,
)
from tillstream.llm.robust_scatter import (
    chi_square_quantile,
    robust_estimates,
    squared_mahalanobis_distance,
)
from tillstream.llm.tables import stored, join_doc_results
from tillstream.operators.joins import LookupTable
from tillstream.workspace import materialize

_WINDOW_WORDS = 5

# Each transformed statistic, and the spread within which no source's habits count against a text.
_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.10,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.13,
    "sqrt(n_repeat_words / n_words)": 0.12,
}

_GLOBAL_GROUP = "*"


@dataclass(frozen=True)
class QualityRules:
    """``confidence`` is the share of normally distributed documents that the cutoff would keep.

    A group has a standard of its own if it has ``min_group_docs`` different texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    confidence: float = 0.9999
    min_group_docs: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each row's ``doc_id``, counts, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    The distance is null where one of the two fixed rules has failed.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = _compute_verdicts(docs, col("doc_id"), rules)
    return verdicts.select(
        col("key").alias("doc_id"), *counts, "base_failed", "kept", "distance"
    )


def apply_quality_filter(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents, with all their columns, that the rules keep."""
    key = text_digest(concat(_group_key(), text_or_empty()))
    return join_doc_results(
        docs, _find_rejected_keys(docs, key, rules), "left_anti", key=key
    ).select("doc.*")


@stored
def _find_rejected_keys(docs: DataFrame, key: Column, rules: QualityRules) -> DataFrame:
    return (
        _compute_verdicts(docs, key, rules)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )


def _group_key() -> Column:
    return to_json(struct("lang", "source"))


def _compute_verdicts(docs: DataFrame, key: Column, rules: QualityRules) -> DataFrame:
    counted = inline(array(_compute_text_stats(text_or_empty())))
    text_hash = xxhash64("text").alias("text_hash")
    counts = materialize(
        docs.select(key.alias("key"), _group_key().alias("group"), text_hash, counted)
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    point = when(~base_failed, array(*map(expr, _MIN_SPREADS)))
    rows = counts.withColumns({"base_failed": base_failed, "point": point})

    both_groups = explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
    texts = (
        rows.filter(~col("base_failed"))
        .select("group", "text_hash", "point")
        .distinct()
    )
    points = materialize(texts.drop("text_hash")).select(both_groups, "point")
    estimates = robust_estimates(points, list(_MIN_SPREADS.values()))
    judged = LookupTable(
        _select_baselines(estimates, rules.min_group_docs), "group"
    ).join(rows, "left")

    cutoff = chi_square_quantile(rules.confidence, len(_MIN_SPREADS)) ** 0.5
    distance = F.round(sqrt(F.abs(squared_mahalanobis_distance(len(_MIN_SPREADS)))), 4)
    kept = coalesce(col("distance") <= cutoff, lit(False))
    return judged.withColumn("distance", distance).withColumn("kept", kept)


def _select_baselines(estimates: DataFrame, min_group_docs: int) -> DataFrame:
    """Each group's own estimate, or the whole corpus's if the group is small."""
    own = struct("center", "precision")
    overall = estimates.filter(col("group") == _GLOBAL_GROUP).select(own).scalar()
    chosen = when(col("n_points") >= min_group_docs, own).otherwise(overall)
    return estimates.select("group", chosen.alias("chosen")).select("group", "chosen.*")


def _compute_text_stats(text: Column) -> Column:
    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_non_letters": count_matches(text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_windows(words), _count_words_in_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(lines_with_words, lambda lines: counts(words, lines)),
    )


def _word_windows(words: Column) -> Column:
    def window(start: Column) -> Column:
        return xxhash64(*(words[start + step] for step in range(_WINDOW_WORDS)))

    return transform(index_range(size(words) - _WINDOW_WORDS + 1), window)


def _count_words_in_repeats(windows: Column) -> Column:
    """How many words the windows cover that occur more than once. Sorting finds them."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ranked, at - 1)["window"]
            after = get(ranked, at + 1)["window"]
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ranked, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda total, n: total + n)

    entries = transform(
        windows, lambda window, at: struct(window.alias("window"), at.alias("start"))
    )
    are_distinct = size(array_distinct(windows)) == size(windows)
    starts = let(sort_array(entries), repeated_starts)
    return when(are_distinct, 0).otherwise(let(starts, n_covered))

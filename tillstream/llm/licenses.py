"""License notice detection using an exact containment join between text blocks and templates.

Each text is split into blocks of twice the longest template's length with 50% overlap, so every
notice is fully contained in some block regardless of line breaks. A block matches a template if it
contains a given fraction of the template's distinct words, so no blocks are generated for a text
that as a whole falls below that threshold for every template. Words are sorted by ascending
frequency across all blocks, and the prefix, length and positional filters of Xiao, Wang, Lin and Yu
(2008) then prune nearly all pairs with no false negatives. Only Spark built-in functions are used.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text is
treated as empty. Rows are evaluated independently, so ids may be null or duplicated.
"""

import json
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillstream.llm.columns import (
    ascii_lower,
    index_range,
    let,
    extract_matches,
    text_or_empty,
)
from tillstream.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tillstream.session import settings
from tillstream.workspace import materialize

# Java regex uses a lookup table for enumerated characters, several times faster than range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Only ASCII is lowercased, so executors can skip the seconds it takes to build ICU's case tables.
_DISABLE_ICU_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}

_PREFIX_ENTRIES_SCHEMA = """array<struct<
    token: string, template_place: int, template: int, label: string,
    template_tokens: array<string>, naming_words: array<string>, needed: int
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row per document with the licenses detected in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the start positions and
    labels of ``phrases`` matches. ``labels`` also includes the labels of matching templates.
    ``score`` is the maximum containment over all matches, with a phrase match counting as 1. If
    nothing matches, the score is 0, the labels are empty and both word positions are null.
    """
    scanned = _scan_documents(docs, templates, phrases, min_containment)
    template_matches = (
        _find_matching_blocks(scanned, templates, min_containment)
        .filter("is_named")
        .groupBy("row")
        .agg(
            collect_set("label").alias("named"),
            F.max("containment").alias("containment"),
        )
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", coalesce("named", array()))).alias(
            "labels"
        ),
        greatest("containment", (size("places") > 0).cast("double")).alias("score"),
    )


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row per match, with the block's ``first_word`` and the ``template`` index."""
    scanned = _scan_documents(docs, templates, {}, min_containment)
    return _find_matching_blocks(scanned, templates, min_containment).drop("row")


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _needed(n_tokens: int, min_containment: float) -> int:
    """Return the minimum number of a template's distinct words required for a match."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    return ceil(Fraction(str(min_containment)) * n_tokens)


def _scan_documents(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
    min_containment: float,
) -> DataFrame:
    """Extract phrase matches and blocks in a single pass. Blocks retain only template words."""
    tokenized_templates = [_tokenize(template.text) for template in templates]
    if not tokenized_templates or not all(tokenized_templates):
        raise ValueError("give at least one template, and words in each")
    vocabulary = sorted(set().union(*tokenized_templates))
    search_terms = sorted(set(vocabulary).union(*map(_tokenize, phrases)))
    stride = max(map(len, tokenized_templates))

    def build_scan_result(words: Column, matched_terms: Column) -> Column:
        def build_block(start: Column) -> Column:
            block_tokens = F.filter(
                F.slice(words, start + 1, 2 * stride), lambda w: w.isin(vocabulary)
            )
            return struct(
                start.alias("first_word"), array_distinct(block_tokens).alias("tokens")
            )

        n_covered = when(
            _may_match(matched_terms, tokenized_templates, min_containment), size(words)
        ).otherwise(0)
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, matched_terms, phrases).alias("places"),
            transform(index_range(n_covered, stride), build_block).alias("blocks"),
        )

    scan_result = let(
        extract_matches(ascii_lower(text_or_empty()), _WORD_PATTERN),
        lambda words: let(
            array_intersect(words, lit(search_terms)), partial(build_scan_result, words)
        ),
    )
    row_id = monotonically_increasing_id().alias("row")
    with settings(docs.sparkSession, _DISABLE_ICU_CONF):
        return materialize(docs.select(row_id, "doc_id", inline(array(scan_result))))


def _may_match(
    matched_terms: Column,
    tokenized_templates: Sequence[list[str]],
    min_containment: float,
) -> Column:
    """Check whether a text's distinct ``matched_terms`` meet the threshold for any template."""

    def meets_threshold(tokens: list[str]) -> Column:
        n_common = size(F.filter(matched_terms, lambda word: word.isin(tokens)))
        return n_common >= _needed(len(tokens), min_containment)

    conditions = (
        meets_threshold(sorted(set(template_tokens)))
        for template_tokens in tokenized_templates
    )
    return array_contains(array(*conditions), True)


def _find_phrase_positions(
    words: Column, matched_terms: Column, phrases: Mapping[str, str]
) -> Column:
    def find_positions(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            index_range(size(words) - len(phrase) + 1),
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == lit(phrase)),
        )
        labeled = transform(starts, lambda pos: struct(pos, lit(label)))
        return when(array_contains(matched_terms, phrase[0]), labeled).cast(result_type)

    result_type = "array<struct<word: int, label: string>>"
    matches = (
        find_positions(_tokenize(phrase), label) for phrase, label in phrases.items()
    )
    return flatten(array_compact(array(array().cast(result_type), *matches)))


def _find_matching_blocks(
    scanned: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    blocks = scanned.select("row", "doc_id", inline("blocks"))
    # Small enough for the driver: at most one count and one prefix entry per template word.
    token_counts = (
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order, entries = _build_prefix_entries(
        templates, dict(token_counts), min_containment
    )
    entries_json = lit(json.dumps(entries))
    prefixes = scanned.sparkSession.range(1).select(
        inline(from_json(entries_json, _PREFIX_ENTRIES_SCHEMA))
    )

    prefix_tokens = sorted({entry["token"] for entry in entries})
    probes = (
        blocks.filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
        .withColumn("tokens", array_intersect(lit(token_order), "tokens"))
        .select("*", posexplode("tokens").alias("place", "token"))
    )
    n_tokens = size("tokens")
    n_template_tokens = size("template_tokens")
    is_long_enough = n_tokens >= col("needed")
    n_remaining = least(
        n_tokens - col("place"), n_template_tokens - col("template_place")
    )
    candidates = probes.join(broadcast(prefixes), "token").filter(
        is_long_enough & (n_remaining >= col("needed"))
    )

    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the rarest.
    common_tokens = array_intersect("template_tokens", "tokens")
    is_match = (size(common_tokens) >= col("needed")) & (
        get(common_tokens, 0) == col("token")
    )
    return candidates.filter(is_match).select(
        "row",
        "doc_id",
        "first_word",
        "template",
        "label",
        (size(common_tokens) / n_template_tokens).alias("containment"),
        (size(array_except("naming_words", "tokens")) == 0).alias("is_named"),
    )


def _build_prefix_entries(
    templates: Sequence[LicenseTemplate],
    token_counts: Mapping[str, int],
    min_containment: float,
) -> tuple[list[str], list[dict]]:
    """Return all template tokens, rarest first, and the prefix index entries.

    Any block that matches a template must contain at least one of its prefix tokens.
    """

    def sort_by_frequency(tokens: set[str]) -> list[str]:
        return sorted(tokens, key=lambda token: (token_counts.get(token, 0), token))

    vocabulary, entries = set(), []
    for template_index, template in enumerate(templates):
        tokens = sort_by_frequency(set(_tokenize(template.text)))
        min_overlap = _needed(len(tokens), min_containment)
        vocabulary.update(tokens)
        entries += [
            {
                "token": token,
                "template_place": position,
                "template": template_index,
                "label": template.label,
                "template_tokens": tokens,
                "naming_words": _tokenize(template.naming_words),
                "needed": min_overlap,
            }
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
        ]
    return sort_by_frequency(vocabulary), entries

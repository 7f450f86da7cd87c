"""Benchmark decontamination: find documents containing exact or near-exact benchmark items.

Every document shingle is looked up in an inverted index of the items' rarest shingles. An item is
pruned only if the document is missing too much of its weight to reach the threshold, so there are
no false negatives. The remaining candidates are verified by computing the exact fraction of the
item's shingle weight in the best-matching window. The documents are never shuffled.

Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
In scripts without spaces each character is a word. An item shorter than the shingle size forms a
single shingle, so it matches any text containing those words consecutively. Null and empty texts
never match, nor do items without words. Rows are processed independently, so ids may be null or
duplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    expand_indices,
    to_list_array,
    hash_ngrams,
    sorted_unique,
    to_struct_array,
)
from tillstream.llm.tables import stored
from tillstream.llm.texts import Words, text_udf
from tillstream.operators.joins import LookupTable
from tillstream.workspace import materialize, compute_aggregates

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\P{P}]|[^\x00-\x7F\P{Z}]"
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Size of the bitmap prefilter that lets most shingles skip the index lookup.
_BITMAP_SIZE = 2**22

# Exceeds the largest amount by which rounding can increase a similarity.
_ROUNDING_TOLERANCE = 1e-8

_INDEX_BYTES_PER_SHINGLE = 48
_BYTES_PER_ITEM = 2**11


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for benchmark leak detection.

    ``min_similarity``: minimum fraction of an item's shingle weight that must occur in a window of
    the item's length. Shingles are weighted by inverse item frequency, which downweights shared
    instructions.
    ``block_bytes``: approximate size of each broadcast index. A larger benchmark is processed in
    multiple passes.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 64 * 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the best window's similarity and start per item."""
    return _with_leaks(docs.select("doc_id", "text"), benchmark, config).select(
        "doc.doc_id", array_sort("leaks").alias("leaks")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("doc.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    items = _build_weighted_items(benchmark, config.shingle_words)
    item_bytes = _INDEX_BYTES_PER_SHINGLE * F.size("shingle") + _BYTES_PER_ITEM
    n_blocks = ceil(
        (compute_aggregates(items, n_bytes=F.sum(item_bytes)).n_bytes or 0)
        / config.block_bytes
    )

    result = docs.select(
        struct("*").alias("doc"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for block in range(n_blocks):
        if block:
            result = materialize(result)
        block_items = items.filter(pmod(xxhash64("number"), lit(n_blocks)) == block)
        leaks_udf = text_udf(
            _ItemIndex(block_items.toArrow(), config).leaks, _LEAKS_SCHEMA
        )
        result = result.withColumn("leaks", concat("leaks", leaks_udf("doc.text")))
    return result


def _split_words(texts: pa.Array) -> Words:
    def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        return is_digit | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    normalized = pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 ")
    return Words.of(normalized, is_letter_or_digit)


@stored
def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's word hashes and its sorted distinct shingles with their weights."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        hashes = words.hashes()
        shingle_sizes = np.clip(np.diff(words.offsets), 1, shingle_words)
        shingles = [
            sorted_unique(hash_ngrams(hashes[start:end], size)).view(np.int64)
            for (start, end), size in zip(
                pairwise(words.offsets), shingle_sizes, strict=True
            )
        ]
        return to_struct_array(
            words=to_list_array(hashes.view(np.int64), np.diff(words.offsets)),
            shingles=pa.array(shingles, pa.list_(pa.int64())),
        )

    hashes = text_udf(hash_texts, "words array<long>, shingles array<long>")("text")
    items = materialize(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            monotonically_increasing_id().alias("number"),
            hashes.alias("hashes"),
        )
    )
    item_shingles = items.select("number", explode("hashes.shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    weighted_shingles = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "weighted"
    )
    return (
        LookupTable(weights, "shingle")
        .join(item_shingles)
        .groupBy("number")
        .agg(weighted_shingles)
        .join(items, "number")
        .select(
            "number", "item_id", "hashes.words", "weighted.shingle", "weighted.weight"
        )
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    n_words: int
    shingles: np.ndarray
    weights: np.ndarray

    def best_window(self, words: np.ndarray, shingle_words: int) -> tuple[float, int]:
        """Return the highest weighted similarity of any item-length window, and its start offset."""
        shingles = hash_ngrams(words, shingle_words).view(np.int64)
        shingle_idx = np.minimum(
            np.searchsorted(self.shingles, shingles), len(self.shingles) - 1
        )
        positions = np.flatnonzero(self.shingles[shingle_idx] == shingles)
        positions = positions[np.argsort(shingle_idx[positions], kind="stable")]
        shingle_idx = shingle_idx[positions]

        # To avoid double counting, an occurrence only counts in windows that exclude the previous one.
        prev_positions = np.where(
            np.diff(shingle_idx, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        first_window = np.maximum(
            prev_positions + 1, positions - (self.n_words - shingle_words)
        )
        weight_added = np.bincount(
            first_window, self.weights[shingle_idx], len(words) + 1
        )
        weight_removed = np.bincount(
            positions + 1, self.weights[shingle_idx], len(words) + 1
        )
        similarities = np.round(
            np.cumsum(weight_added - weight_removed) / self.weights.sum(), 9
        )
        return float(similarities.max()), int(similarities.argmax())


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, the distinct keys, and each key's start offset in sorted order."""
    order = np.argsort(keys, kind="stable")
    return order, *np.unique(keys[order], return_index=True)


class _ItemIndex:
    """Inverted index of a block of benchmark items, keyed by their highest-weight shingles.

    An item's unindexed shingles (``unfiled`` is their weight fraction) total at most half the
    similarity threshold. Every leak therefore contains an indexed shingle, while an instruction
    shared by many items does not make them all candidates.
    """

    def __init__(self, table: pa.Table, config: DecontaminationConfig):
        self.search = config
        self.items: list[_BenchmarkItem] = []
        self.unfiled = np.zeros(len(table))
        keys = [np.zeros(0, np.int64)]
        indexed_weights = [np.zeros(0)]
        columns = (table[name] for name in ("item_id", "words", "shingle", "weight"))
        for item_idx, (item_id, *arrays) in enumerate(zip(*columns, strict=True)):
            words, shingles, weights = (array.values.to_numpy() for array in arrays)
            weight_order = np.argsort(weights, kind="stable")
            normalized_weights = weights[weight_order] / weights.sum()
            is_indexed = np.cumsum(normalized_weights) > config.min_similarity / 2
            keys.append(shingles[weight_order[is_indexed]])
            indexed_weights.append(normalized_weights[is_indexed])
            self.unfiled[item_idx] = normalized_weights[~is_indexed].sum()
            self.items.append(
                _BenchmarkItem(item_id.as_py(), len(words), shingles, weights)
            )

        item_indices, _ = expand_indices(
            np.array([len(item_keys) for item_keys in keys[1:]], np.int64)
        )
        order, self.keys, starts = _group_by_key(np.concatenate(keys))
        self.offsets = np.append(starts, len(order))
        self.owners = item_indices[order]
        self.shares = np.concatenate(indexed_weights)[order]
        self.sizes = {min(item.n_words, config.shingle_words) for item in self.items}
        self.flags = np.zeros(_BITMAP_SIZE, bool)
        self.flags[self.keys & (_BITMAP_SIZE - 1)] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        hashes, offsets = words.hashes(), words.offsets

        matches = [[] for _ in range(len(texts))]
        for size in self.sizes:
            for text_idx, item_idx, first_pos, last_pos in self._candidates(
                hashes, offsets, size
            ):
                item = self.items[item_idx]
                start = max(first_pos - item.n_words, offsets[text_idx])
                end = min(last_pos + item.n_words, offsets[text_idx + 1])
                similarity, position = item.best_window(hashes[start:end], size)
                if similarity >= self.search.min_similarity:
                    matches[text_idx].append(
                        (item.item_id, similarity, start + position - offsets[text_idx])
                    )
        return pa.array(matches, _LEAKS_ARROW_TYPE)

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return (text, key) matches for ``size``-word shingles, with first and last positions."""
        shingles = hash_ngrams(hashes, size).view(np.int64)
        positions = np.flatnonzero(self.flags.take(shingles & (_BITMAP_SIZE - 1)))
        key_idx = np.minimum(
            np.searchsorted(self.keys, shingles[positions]), len(self.keys) - 1
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        is_hit = (self.keys[key_idx] == shingles[positions]) & (
            positions + size <= offsets[text_idx + 1]
        )
        order, pairs, starts = _group_by_key(
            (text_idx * len(self.keys) + key_idx)[is_hit]
        )
        positions = positions[is_hit][order]
        return (
            *divmod(pairs, len(self.keys)),
            positions[starts],
            np.maximum.reduceat(positions, starts),
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, size: int
    ) -> Iterator[tuple]:
        """Return (text, item) pairs that may reach the threshold, with first and last hit positions."""
        text_idx, key_idx, first_pos, last_pos = self._hits(hashes, offsets, size)
        hit_idx, posting_offsets = expand_indices(
            self.offsets[key_idx + 1] - self.offsets[key_idx]
        )
        postings = self.offsets[key_idx[hit_idx]] + posting_offsets
        order, pairs, starts = _group_by_key(
            text_idx[hit_idx] * len(self.items) + self.owners[postings]
        )
        hit_idx = hit_idx[order]
        postings = postings[order]
        text_idx, item_idx = divmod(pairs, len(self.items))
        upper_bound = (
            np.add.reduceat(self.shares[postings], starts) + self.unfiled[item_idx]
        )
        first_pos = np.minimum.reduceat(first_pos[hit_idx], starts)
        last_pos = np.maximum.reduceat(last_pos[hit_idx], starts)
        is_candidate = upper_bound + _ROUNDING_TOLERANCE >= self.search.min_similarity
        return zip(
            *(
                column[is_candidate]
                for column in (text_idx, item_idx, first_pos, last_pos)
            ),
            strict=True,
        )

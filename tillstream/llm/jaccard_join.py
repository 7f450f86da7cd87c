"""Exact Jaccard self-join of documents on word shingles, and near-duplicate grouping.

1. Identical texts are deduplicated, so each is processed once.
2. A screening pass prunes texts that cannot have a link, by requiring an extended prefix in hash
   order to share many shingles. It shuffles about a quarter of the shingles, and usually leaves few
   candidates.
3. Each candidate's shingles are sorted by ascending frequency. A shingle's anchor is the first text
   that contains it. Each text is replicated to the anchors of its prefix, so any two similar texts
   share at least one anchor.
4. Skewed anchors are split into tiles of bounded size, and each tile is joined using adaptive
   multi-match prefix filtering. For grouping, a tile emits counts and a spanning forest instead of
   pairs.
5. When only the groups are needed, tiles whose texts are already connected are skipped, so a large
   cluster of near-duplicates is processed in linear time.

Words are split on whitespace, with ASCII letters lowercased. A text shorter than the shingle size
forms a single shingle; a text that is null or has no words has no shingles and no links. Shingles
are compared by 64-bit hashes. Rows with a null or duplicate ``doc_id`` are treated like any other
document, and null ids sort last.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    expand_indices,
    to_list_array,
    hash_ngrams,
    sorted_unique,
    to_struct_array,
)
from tillstream.llm.columns import text_digest, text_or_empty
from tillstream.llm.prefix_join import Tile
from tillstream.llm.sharing import (
    SharedHashOccurrences,
    count_exclusive_hashes,
    packed_lengths,
    pack_arrays,
    unpack_arrays,
    map_with_shared_hashes,
)
from tillstream.llm.tables import stored, join_doc_results
from tillstream.llm.texts import Words, text_udf
from tillstream.operators.joins import LookupTable
from tillstream.operators.links import connected_components
from tillstream.operators.ordered import union_by_name
from tillstream.session import get_shuffle_partitions
from tillstream.workspace import has_rows, materialize

# Screening requires one extra match per this many shingles, and extends the prefix accordingly.
_SHINGLES_PER_SCREEN_MATCH = 16

_FOREST_SCHEMA = "node long, other long, n_linked long"

_LinkIterator = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts are linked if their Jaccard similarity is at least ``percent``.

    A tile holds at most about twice ``slice_texts`` texts and twice ``slice_shingles`` shingles.
    These two settings bound task runtime and memory, and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    slice_texts: int = 512
    slice_shingles: int = 2**20

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap for a set of this size, which is also a match's minimum size."""
        return ceil(size * self.percent / 100)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component.
    """
    return _assign_duplicate_groups(docs, similarity, _count_links).select(
        "doc_id", "n_shingles", col("keeper.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group, preserving all columns."""
    linked = _assign_duplicate_groups(docs, similarity, _connect).filter(
        col("n_links") > 0
    )
    is_canonical = col("keeper").eqNullSafe(struct("doc_id", "digest")).alias("stays")
    key_counts = linked.groupBy("doc_id", "digest", is_canonical).count()

    join_keys = {"doc_id": col("doc_id"), "digest": text_digest(text_or_empty())}
    is_repeated = col("count") > 1
    excluded_keys = key_counts.filter(~col("stays") | is_repeated).select(*join_keys)
    deduplicated = join_doc_results(docs, excluded_keys, "left_anti", **join_keys)
    repeated_keys = key_counts.filter(col("stays") & is_repeated).select(*join_keys)
    if has_rows(repeated_keys):
        repeated_docs = join_doc_results(docs, repeated_keys, "left_semi", **join_keys)
        deduplicated = deduplicated.union(repeated_docs.dropDuplicates(list(join_keys)))
    return deduplicated.select("doc.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from rows to their texts.

    Each text is represented by its smallest ``doc_id``. The pairs have ``left_id``, ``right_id``
    and ``jaccard``; the mapping has ``doc_id`` and ``representative_id``.
    """
    rows, texts = _materialize_rows_and_texts(docs, similarity)
    schema = "left_id long, right_id long, jaccard double"
    pairs = _join_tiles(
        _visits(docs, texts, similarity), similarity, _links_to_pairs, schema
    )
    representatives = texts.select("digest", col("doc_id").alias("representative_id"))
    members = LookupTable(representatives, "digest").join(rows.drop("n_shingles"))
    return pairs, members.drop("digest")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_words)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            return sorted_unique(shingles[start : end - shingle_words + 1])
        return hash_ngrams(hashes[start:end], max(end - start, 1))

    return [
        get_text_shingles(start, end).view(np.int64)
        for start, end in pairwise(words.offsets)
    ]


def _pack_sets(sets: list[np.ndarray]) -> pa.Array:
    return pack_arrays(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets])
    )


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's text ``digest``, shingle count and extended prefix ``hashes``."""

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        max_unmatched = sizes * (100 - similarity.percent) // 100
        prefix_lengths = np.minimum(
            max_unmatched + 1 + sizes // _SHINGLES_PER_SCREEN_MATCH, sizes
        )
        prefixes = [
            shingles[:n] for shingles, n in zip(sets, prefix_lengths, strict=True)
        ]
        return to_struct_array(
            n_shingles=sizes, n_prefix=prefix_lengths, hashes=_pack_sets(prefixes)
        )

    sketch = text_udf(
        compute_prefixes, "n_shingles long, n_prefix long, hashes binary"
    )("text")
    rows = docs.select(
        "doc_id", text_digest(text_or_empty()).alias("digest"), sketch.alias("sketch")
    )
    return materialize(rows.select("doc_id", "digest", "sketch.*"))


def _materialize_rows_and_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and their screened texts, materialized together so the sketches can be freed."""

    @stored
    def screen(docs: DataFrame) -> DataFrame:
        sketches = _build_sketches(docs, similarity)
        return union_by_name(
            sketches.select(*row_cols), _screen_texts(sketches, similarity)
        )

    row_cols = ("doc_id", "digest", "n_shingles")
    is_text = col("number").isNotNull()
    combined = screen(docs)
    return combined.filter(~is_text).select(*row_cols), combined.filter(is_text)


def _screen_texts(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``number``, row count, shingle count and ``may_link`` flag."""
    sketches = sketches.withColumn("owner", xxhash64("digest"))
    texts = (
        sketches.groupBy("owner", "digest", "n_shingles", "n_prefix")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_docs"))
        .join(count_exclusive_hashes(sketches), "owner", "left")
    )
    min_overlap = similarity.least_overlap(col("n_shingles"))
    min_matches = 1 + floor(min_overlap / _SHINGLES_PER_SCREEN_MATCH)
    has_enough_matches = col("n_prefix") - coalesce("n_private", lit(0)) >= min_matches
    # Texts whose digest hashes collide were counted as one, so neither can be safely pruned.
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    text_id = monotonically_increasing_id().alias("number")
    may_link = (has_enough_matches | has_collision).alias("may_link")
    return texts.select(text_id, "digest", "doc_id", "n_docs", "n_shingles", may_link)


@stored
def _order_shingles_by_frequency(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's shared ``shingles``, rarest first, and the ``anchors`` of its base prefix.

    Shingles unique to a text sort first. If they fill its base prefix, the text is dropped.
    """
    metadata_cols = ("number", "doc_id", "n_docs", "n_shingles")

    def build_packed_sets(text_batch: pa.Array) -> pa.Array:
        return _pack_sets(_build_shingle_sets(text_batch, similarity.shingle_words))

    def sort_shingles(block: pa.Table, shared: SharedHashOccurrences) -> pa.Table:
        n_shared = np.bincount(shared.row, minlength=len(block))
        min_overlap = -(-block["n_shingles"].to_numpy() * similarity.percent // 100)
        prefix_lengths = n_shared - min_overlap + 1
        is_candidate = prefix_lengths > 0
        indices = np.flatnonzero(is_candidate[shared.row])
        indices = indices[
            np.lexsort(
                (shared.hash[indices], shared.count[indices], shared.row[indices])
            )
        ]
        row_idx, positions = expand_indices(n_shared[is_candidate])
        prefix_indices = indices[positions < prefix_lengths[is_candidate][row_idx]]
        return (
            block.select(metadata_cols)
            .filter(is_candidate)
            .append_column(
                "shingles", pack_arrays(shared.hash[indices], n_shared[is_candidate])
            )
            .append_column(
                "anchors",
                to_list_array(
                    shared.first[prefix_indices], prefix_lengths[is_candidate]
                ),
            )
        )

    candidates = texts.filter("may_link").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    rows = docs.select("text", text_digest(text_or_empty()).alias("digest"))
    rows = LookupTable(candidates.select("digest"), "digest").join(rows, "left_semi")
    hashes = text_udf(build_packed_sets, "binary")("text").alias("hashes")
    shingle_sets = materialize(
        rows.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select(*metadata_cols, col("number").alias("owner"), hashes)
    )
    schema = (
        "".join(f"{name} long, " for name in metadata_cols)
        + "shingles binary, anchors array<long>"
    )
    return map_with_shared_hashes(shingle_sets, sort_shingles, schema)


def _visits(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode the sorted shingle sets into one row per text and anchor, with all slices open."""
    sets = _order_shingles_by_frequency(docs, texts, similarity)
    visits = sets.withColumn("anchor", explode(array_distinct("anchors")))
    return _assign_slices(visits, similarity, is_open=lit(True))


def _assign_slices(
    visits: DataFrame, similarity: SimilarityConfig, is_open: Column
) -> DataFrame:
    """Hash-partition each anchor's rows into ``n_slices`` slices, adding a ``slice`` column.

    Rows matching ``is_open`` go to the first ``n_open`` slices. Anchors with a single text or no
    open rows have nothing to join, and are dropped.
    """

    def count_slices(condition: Column) -> Column:
        by_texts = count_if(condition) / similarity.slice_texts
        by_shingles = (
            F.sum(when(condition, col("n_shingles"))) / similarity.slice_shingles
        )
        return ceil(greatest(by_texts, by_shingles)).cast("int")

    anchors = visits.groupBy("anchor").agg(
        count("*").alias("n_texts"),
        count_slices(is_open).alias("n_open"),
        (count_slices(is_open) + count_slices(~is_open)).alias("n_slices"),
    )
    salt, n_open = F.hash("number"), col("n_open")
    anchors = anchors.filter((col("n_texts") > 1) & (n_open > 0)).drop("n_texts")
    closed_slice = n_open + pmod(salt, col("n_slices") - n_open)
    slice_id = when(is_open, pmod(salt, n_open)).otherwise(closed_slice)
    return LookupTable(anchors, "anchor").join(visits).withColumn("slice", slice_id)


def _join_tiles(
    visits: DataFrame,
    similarity: SimilarityConfig,
    build_output: Callable[[pa.Table, _LinkIterator], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each pair of an anchor's slices, passing the resulting links to ``build_output``.

    Pairs in which neither slice is open are skipped.
    """
    is_open = col("slice") < col("n_open")
    n_paired_slices = when(is_open, col("n_slices")).otherwise(col("n_open"))
    tiles = visits.withColumn(
        "other", explode(sequence(lit(0), n_paired_slices - 1))
    ).withColumns({"low": least("slice", "other"), "high": greatest("slice", "other")})

    def join_tile(key: tuple, rows: pa.Table) -> pa.Table:
        anchor, low, high = (part.as_py() for part in key)
        rows = rows.sort_by("slice")
        anchors = rows["anchors"].combine_chunks()
        tile = Tile(
            similarity.percent,
            sizes=rows["n_shingles"].to_numpy(),
            n_shared=packed_lengths(rows["shingles"]),
            tokens=unpack_arrays(rows["shingles"]),
            n_plain=anchors.value_lengths().to_numpy(),
            is_owned=anchors.flatten().to_numpy() == anchor,
        )
        n_left = None if low == high else int(np.sum(rows["slice"].to_numpy() == low))
        return build_output(rows, tile.links(n_left))

    # An explicit partition count stops AQE from coalescing tiles because they look small.
    keys = ("anchor", "low", "high")
    repartitioned = tiles.repartition(
        get_shuffle_partitions(visits.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(join_tile, schema)


def _links_to_pairs(rows: pa.Table, links: _LinkIterator) -> pa.Table:
    matches = [
        np.stack([np.full(len(right), left), right, n]) for left, right, n in links
    ]
    left, right, n_common = np.hstack([np.zeros((3, 0), np.int64), *matches])
    sizes = rows["n_shingles"].to_numpy()
    ids = rows["doc_id"].cast(pa.int64())
    return pa.table(
        {
            "left_id": pc.min_element_wise(ids.take(left), ids.take(right)),
            "right_id": pc.max_element_wise(
                ids.take(left), ids.take(right), skip_nulls=False
            ),
            "jaccard": n_common / (sizes[left] + sizes[right] - n_common),
        }
    )


def _forest(rows: pa.Table, links: _LinkIterator) -> pa.Table:
    """Return a spanning forest: each linked text, its root (``other``) and its linked row count."""
    text_ids = rows["number"].to_numpy()
    n_docs = rows["n_docs"].to_numpy()
    roots = text_ids.copy()
    n_linked = np.zeros(len(text_ids), np.int64)
    for probe, neighbors, _ in links:
        n_linked[probe] += n_docs[neighbors].sum()
        n_linked[neighbors] += n_docs[probe]
        roots_to_merge = np.append(roots[neighbors], roots[probe])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": text_ids, "other": roots, "n_linked": n_linked}).filter(
        n_linked > 0
    )


def _count_links(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked text as a ``node``, with its component ``label`` and ``n_linked`` rows."""
    forest = materialize(_join_tiles(visits, similarity, _forest, _FOREST_SCHEMA))
    counts = forest.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    return counts.join(connected_components(forest.select("node", "other")), "node")


def _connect(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the same components as ``_count_links``, with ``n_linked`` capped at one.

    The first pass joins each slice only to its anchor's first slice, which connects most of a large
    cluster. The second pass joins the remaining pairs, skipping those within the anchor's largest
    component because they are already connected.
    """

    def find_edges(sliced: DataFrame) -> DataFrame:
        return _join_tiles(sliced, similarity, _forest, _FOREST_SCHEMA).select(
            "node", "other"
        )

    labels = LookupTable(
        connected_components(find_edges(visits.withColumn("n_open", lit(1)))), "node"
    )
    components = labels.table
    pending = visits.filter(col("slice") > 0).drop("slice", "n_open", "n_slices")
    if has_rows(pending):
        pending = labels.join(pending.withColumn("node", col("number")), "left")
        pending = materialize(pending.withColumn("label", coalesce("label", "node")))
        largest_label = F.max(struct("count", "label"))["label"].alias("largest")
        largest_by_anchor = (
            pending.groupBy("anchor", "label")
            .count()
            .groupBy("anchor")
            .agg(largest_label)
        )
        is_outside = col("label") != col("largest")
        remaining = _assign_slices(
            LookupTable(largest_by_anchor, "anchor").join(pending),
            similarity,
            is_open=is_outside,
        )
        if has_rows(remaining):
            components = connected_components(
                union_by_name(components.toDF("node", "other"), find_edges(remaining))
            )
    return components.withColumn("n_linked", lit(1))


@stored
def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    link: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Return each row with ``n_links`` and ``keeper``, the id and digest of its canonical row."""
    rows, texts = _materialize_rows_and_texts(docs, similarity)
    linked = materialize(
        link(_visits(docs, texts, similarity), similarity)
        .join(texts.withColumnRenamed("number", "node"), "node", "right")
        .withColumn("n_links", col("n_docs") - 1 + coalesce("n_linked", lit(0)))
        .filter((col("n_links") > 0) & (col("n_shingles") > 0))
        .select("doc_id", "digest", "n_links", coalesce("label", "node").alias("label"))
    )
    row_key = struct("doc_id", "digest")
    canonical_key = min_by(
        row_key, struct(col("doc_id").isNull(), "doc_id", "digest")
    ).alias("keeper")
    groups = LookupTable(linked.groupBy("label").agg(canonical_key), "label").join(
        linked
    )
    return (
        LookupTable(groups.select("digest", "n_links", "keeper"), "digest")
        .join(rows, "left")
        .withColumn("keeper", coalesce("keeper", row_key))
        .fillna({"n_links": 0})
    )

"""Passage-level deduplication using content-defined chunking.

A gear rolling hash (Xia et al., 2016) is computed over the bytes, and a chunk ends at each local
minimum. Cut points therefore depend only on nearby bytes: a passage splits into the same chunks
wherever it appears, and an insertion changes only the surrounding chunks. A chunk is a duplicate if
its digest occurs earlier in the same text or under a smaller ``doc_id``. Long runs of duplicate
chunks are removed without splitting words. The first occurrence is always kept, as are a few words
at each end of later occurrences. A word or short phrase repeated many times is cut at each
repetition, so it is deduplicated like any other passage. A run of a single repeated byte, such as a
horizontal rule or indentation, is not cut.

A passage of short words may not contain a long enough run of chunks. To cover this case, some
36-word n-grams (anchors) are also hashed. They are selected by winnowing (Schleimer et al., 2003),
so any passage of over fifty words contains the same anchor wherever it appears. Every duplicate
anchor is removed.

A null text stays null. A null ``doc_id`` sorts last, and rows with the same ``doc_id`` are not
deduplicated against each other.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillstream.llm.arrays import (
    expand_indices,
    hash_ngrams,
    mix64,
    sorted_unique,
    hash_spans,
    to_struct_array,
)
from tillstream.llm.columns import WORD_PATTERN
from tillstream.llm.sharing import (
    SharedHashOccurrences,
    packed_lengths,
    pack_arrays,
    unpack_arrays,
    map_with_shared_hashes,
)
from tillstream.llm.tables import stored, join_doc_results
from tillstream.llm.texts import Words, text_udf, to_utf8_buffers
from tillstream.workspace import materialize

# With a 16-bit hash, each byte is fully shifted out after 16 more bytes.
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16

# A 51-word window contains 16 n-grams of this length. Those with the minimum digest are anchors.
_ANCHOR_WORDS = 36
_ANCHOR_WINDOW_SIZE = 16

# Maximum distance a cut point moves to reach whitespace, since some scripts do not use spaces.
_MAX_WORD_BYTES = 48
_FIRST_SPACE = re.compile(rb"\s")
_LAST_SPACE = re.compile(rb"\s\S*\Z")

_MAX_DOC_ID = 2**63 - 1

_CLEANED_SCHEMA = """n_chunks long, n_duplicate_chunks long,
    removed array<struct<start: long, end: long>>, new_text string"""
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. For prose, the average chunk size is about ``2 * reach`` bytes.

    Runs of duplicate chunks shorter than ``min_run_bytes`` are kept, which by default preserves a
    single shared sentence. Shared passages of over fifty words are detected with any settings.
    """

    reach: int = 16
    min_run_bytes: int = 120


def find_duplicate_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, chunk counts, ``removed`` byte spans and remaining ``text``."""
    return _deduplicate_docs(docs.select("doc_id", "text"), chunking).select(
        "doc.doc_id",
        "n_chunks",
        "n_duplicate_chunks",
        "removed",
        coalesce("new_text", "doc.text").alias("text"),
    )


def remove_duplicate_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, dropping documents that lose all their words."""
    text = coalesce("new_text", "doc.text")
    return (
        _deduplicate_docs(docs, chunking)
        .filter(col("new_text").isNull() | col("new_text").rlike(WORD_PATTERN))
        .select(col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at each byte, doubling the window on each pass."""
    hashes, n_bytes = _GEAR_TABLE.take(data), 1
    while n_bytes < _GEAR_WINDOW_BYTES:
        hashes[n_bytes:] += hashes[:-n_bytes] << n_bytes
        n_bytes *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Chunked texts. ``cuts`` delimits chunks in ``data``; ``offsets`` delimits each text's chunks."""

    data: np.ndarray
    cuts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, reach: int) -> "Chunks":
        data, bounds = to_utf8_buffers(texts)
        minima = _find_local_minima(compute_gear_hashes(data), reach)
        # Drop minima near text boundaries, since they depend on adjacent texts in the batch.
        text_idx = np.searchsorted(bounds, minima, "right") - 1
        is_past_start = minima - reach - _GEAR_WINDOW_BYTES + 1 >= bounds[text_idx]
        minima = minima[is_past_start & (minima + reach < bounds[text_idx + 1])]
        cuts = sorted_unique(np.concatenate([bounds, minima + 1]))
        return cls(data, cuts, np.searchsorted(cuts, bounds))


@dataclass(frozen=True)
class _Pieces:
    """All chunks followed by all anchors, as byte spans of ``Chunks.data`` with their text indices."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunks: Chunks) -> "_Pieces":
        text_idx, _ = expand_indices(np.diff(chunks.offsets))
        starts, ends = chunks.cuts[:-1], chunks.cuts[1:]
        chunk_fields = text_idx, starts, ends, hash_spans(chunks.data, starts, ends)
        anchor_fields = _find_anchors(texts, chunks.cuts[chunks.offsets])
        return cls(*map(np.concatenate, zip(chunk_fields, anchor_fields, strict=True)))

    def novel(self, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each piece's first occurrence within its text, and per-text offsets."""
        dedup_keys = self.digests + mix64(self.owners.view(np.uint64))
        indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
        indices = indices[np.argsort(self.owners[indices], kind="stable")]
        return indices, np.searchsorted(self.owners[indices], np.arange(n_texts + 1))


def _find_anchors(texts: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each anchor's text index, start, end and digest. Spans include the trailing space."""
    words = Words.of(texts.fill_null(""))
    text_idx, _ = expand_indices(np.diff(words.offsets))
    digests = hash_ngrams(words.hashes(), _ANCHOR_WORDS)
    window_mins = _sliding_extreme(np.minimum, digests, _ANCHOR_WINDOW_SIZE)
    window_mins[
        text_idx[: len(window_mins)] != text_idx[len(text_idx) - len(window_mins) :]
    ] = 0
    selected_digests = _sliding_extreme(
        np.maximum, np.pad(window_mins, _ANCHOR_WINDOW_SIZE - 1), _ANCHOR_WINDOW_SIZE
    )
    first_word_idx = np.flatnonzero(digests == selected_digests[: len(digests)])

    # The word buffer has one extra byte after each text, so subtract the text index from positions.
    text_idx = text_idx[first_word_idx]
    ends = np.minimum(
        words.ends[first_word_idx + _ANCHOR_WORDS - 1] + 1 - text_idx,
        bounds[text_idx + 1],
    )
    return (
        text_idx,
        words.starts[first_word_idx] - text_idx,
        ends,
        digests[first_word_idx],
    )


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum of every sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _find_local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of values that are minimal within ``radius`` and below their predecessor."""
    if len(values) <= 2 * radius:
        return np.zeros(0, np.int64)
    window_mins = _sliding_extreme(np.minimum, values, radius)
    interior = values[radius:-radius]
    is_minimum = (interior <= window_mins[: -radius - 1]) & (
        interior <= window_mins[radius + 1 :]
    )
    return radius + np.flatnonzero(
        is_minimum & (interior < values[radius - 1 : -radius - 1])
    )


def _keys() -> dict[str, Column]:
    return {
        "owner": coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "text_hash": xxhash64("text"),
    }


def _deduplicate_docs(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    joined_df = join_doc_results(
        docs, _find_seen_chunks(docs, chunking), "left", **_keys()
    )
    dedup_udf = text_udf(
        lambda texts, seen: _remove_duplicate_chunks(texts, seen, chunking),
        _CLEANED_SCHEMA,
    )
    return joined_df.select("doc", inline(array(dedup_udf("doc.text", "seen"))))


@stored
def _find_seen_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Find each document's distinct pieces that occur in an earlier one, shuffling only digests."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        pieces = _Pieces.of(texts, Chunks.of(texts, chunking.reach))
        distinct_idx, offsets = pieces.novel(len(texts))
        return pack_arrays(pieces.digests[distinct_idx], np.diff(offsets))

    def find_seen_pieces(
        block: pa.Table, occurrences: SharedHashOccurrences
    ) -> pa.Table:
        is_seen = occurrences.first < block["owner"].to_numpy()[occurrences.row]
        rows, lengths = np.unique(occurrences.row[is_seen], return_counts=True)
        seen = pack_arrays(occurrences.place[is_seen].astype(np.int32), lengths)
        return block.select(list(join_keys)).take(rows).append_column("seen", seen)

    join_keys = tuple(_keys())
    digests_df = docs.select(
        *(key.alias(name) for name, key in _keys().items()),
        monotonically_increasing_id().alias("number"),
        text_udf(compute_digests, "binary")("text").alias("hashes"),
    )
    schema = "owner long, text_hash long, seen binary"
    return map_with_shared_hashes(
        materialize(digests_df), find_seen_pieces, schema
    ).distinct()


def _remove_duplicate_chunks(
    texts: pa.Array, seen: pa.Array, chunking: ChunkingConfig
) -> pa.Array:
    chunks = Chunks.of(texts, chunking.reach)
    n_chunks = np.diff(chunks.offsets)
    text_idx, chunk_pos = expand_indices(n_chunks)

    pieces = _Pieces.of(texts, chunks)
    distinct_idx, distinct_offsets = pieces.novel(len(texts))
    is_duplicate = np.ones(len(pieces.owners), bool)
    is_duplicate[distinct_idx] = False
    seen_text_idx, _ = expand_indices(packed_lengths(seen, np.int32))
    is_duplicate[
        distinct_idx[distinct_offsets[seen_text_idx] + unpack_arrays(seen, np.int32)]
    ] = True
    duplicate_anchors = len(text_idx) + np.flatnonzero(is_duplicate[len(text_idx) :])
    is_duplicate = is_duplicate[: len(text_idx)]

    continues_run = is_duplicate & np.roll(is_duplicate, 1) & (chunk_pos > 0)
    first_idx = np.flatnonzero(is_duplicate & ~continues_run)
    last_idx = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
    is_long_run = (
        chunks.cuts[last_idx + 1] - chunks.cuts[first_idx] >= chunking.min_run_bytes
    )
    first_idx, last_idx = (
        np.concatenate([idx[is_long_run], duplicate_anchors])
        for idx in (first_idx, last_idx)
    )

    removed = [[] for _ in range(len(texts))]
    bounds = chunks.cuts[chunks.offsets]
    rows = pieces.owners[first_idx]
    starts = pieces.starts[first_idx] - bounds[rows]
    ends = pieces.ends[last_idx] - bounds[rows]
    for row, start, end in sorted(
        zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
    ):
        if removed[row] and start <= removed[row][-1][1]:
            removed[row][-1][1] = max(removed[row][-1][1], end)
        else:
            removed[row].append([start, end])

    new_texts = [None] * len(texts)
    for row in np.unique(rows):
        text = chunks.data[bounds[row] : bounds[row + 1]].tobytes()
        spans = (
            _trim_to_word_boundaries(text, start, end) for start, end in removed[row]
        )
        removed[row] = [(start, end) for start, end in spans if start < end]
        edges = [0, *(edge for span in removed[row] for edge in span), len(text)]
        retained_spans = zip(edges[0::2], edges[1::2], strict=True)
        new_texts[row] = b"".join(text[start:end] for start, end in retained_spans)

    return to_struct_array(
        n_chunks=n_chunks,
        n_duplicate_chunks=np.bincount(text_idx[is_duplicate], minlength=len(texts)),
        removed=pa.array(removed, _SPANS_ARROW_TYPE),
        new_text=pa.array(new_texts, pa.string()),
    )


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so both ends follow whitespace, or at least fall on UTF-8 character boundaries."""

    def is_continuation_byte(pos: int) -> bool:
        return pos < len(text) and text[pos] & 0xC0 == 0x80

    if start > 0 and (
        space := _FIRST_SPACE.search(text, start - 1, start + _MAX_WORD_BYTES)
    ):
        start = space.end()
    if end < len(text) and (
        space := _LAST_SPACE.search(text, end - _MAX_WORD_BYTES, end)
    ):
        end = space.start() + 1
    while is_continuation_byte(start):
        start += 1
    while is_continuation_byte(end):
        end -= 1
    return start, end

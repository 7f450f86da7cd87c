"""Distributed word counts and vocabulary lookups that pack many words into each row.

Spark's per-row overhead far exceeds the cost of a word, so words, which contain no whitespace, are
shuffled as space-delimited strings. Each task deduplicates its words locally and emits one packed
row per hash bucket. A frequent word therefore produces only one entry per sender, which limits
skew. The number of buckets is derived from the measured input size.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillstream.llm.arrays import to_list_array, hash_spans
from tillstream.llm.sharing import pack_arrays, unpack_arrays
from tillstream.llm.texts import byte_lengths, iter_text_slices, to_utf8_buffers
from tillstream.workspace import compute_aggregates

# Bytes of text per word count batch.
_COUNTED_BYTES = 2**23

# Approximate bytes of words per lookup batch.
_LOOKED_UP_BYTES = 2**21

# Longer words are looked up by digest, so that their many copies cannot overload a bucket.
_MAX_LOOKUP_WORD_BYTES = 256

_PACK_SCHEMA = "bucket long, words string, values binary"
_ENTRY_DTYPE = np.dtype([("count", np.int64), ("code", np.int64)])


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Join consecutive groups of words, sized by ``lengths``, into space-delimited strings."""
    return pc.binary_join(to_list_array(words.cast(pa.string()), lengths), " ")


def count_words(
    texts_df: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    build_output: Callable[[pa.Array, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count words in ``text`` and call ``build_output`` on each bucket's distinct words and counts."""
    n_buckets = _total_bytes(texts_df, "text") // _COUNTED_BYTES + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _COUNTED_BYTES):
                words, counts = (
                    tokenize(batch["text"][row_slice]).value_counts().flatten()
                )
                yield pa.record_batch(
                    _pack_by_bucket(
                        words, counts.to_numpy().astype(np.int32), n_buckets
                    )
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            encoded = pa.concat_arrays(
                [words, _unpack_words(batch["words"])[0]]
            ).dictionary_encode()
            partial_counts = np.append(counts, unpack_arrays(batch["values"], np.int32))
            words = encoded.dictionary
            counts = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(counts, encoded.indices.to_numpy(), partial_counts)
        yield build_output(words, counts)

    packed_df = texts_df.select("text").mapInArrow(count_partition, _PACK_SCHEMA)
    return packed_df.groupBy("bucket").applyInArrow(merge_counts, schema)


def look_up_words(
    rows: DataFrame,
    vocabulary: DataFrame,
    build_output: Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each row's words in ``vocabulary`` and call ``build_output`` on each block of rows.

    ``build_output`` receives the row IDs, the entries for their words, and the word count per row.
    Both inputs must be materialized. Each row has a unique ``row`` ID and one or more
    space-delimited ``words``. An entry holds the ``count`` and ``code`` of a vocabulary ``word``,
    or zeros for an out-of-vocabulary word.
    """
    n_blocks = _total_bytes(rows, "words") // _LOOKED_UP_BYTES + 1
    n_buckets = n_blocks + _total_bytes(vocabulary, "word") // _LOOKED_UP_BYTES

    def pack_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.rec.fromarrays(
                [batch[name] for name in _ENTRY_DTYPE.names], dtype=_ENTRY_DTYPE
            )
            yield pa.record_batch(
                _pack_by_bucket(_hash_long_words(batch["word"]), entries, n_buckets)
            )

    def build_requests(block: pa.Table) -> pa.Table:
        words = (
            _unpack_words(block.sort_by("row")["words"])[0]
            .dictionary_encode()
            .dictionary
        )
        packed = _pack_by_bucket(
            _hash_long_words(words), np.arange(len(words), dtype=np.int32), n_buckets
        )
        sender = np.full(len(packed["words"]), block["block"][0].as_py())
        return pa.table({**packed, "sender": sender})

    def resolve_requests(requests: pa.Table, bucket_vocab: pa.Table) -> pa.Table:
        words, lengths = _unpack_words(requests["words"])
        indices = (
            pc.index_in(words, _unpack_words(bucket_vocab["words"])[0])
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.append(
            unpack_arrays(bucket_vocab["values"], _ENTRY_DTYPE),
            np.zeros(1, _ENTRY_DTYPE),
        ).take(indices)
        return requests.select(["sender", "values"]).append_column(
            "entries", pack_arrays(entries, lengths)
        )

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        words, lengths = _unpack_words(block["words"])
        words = words.dictionary_encode()
        entries = np.zeros(len(words.dictionary), _ENTRY_DTYPE)
        entries.put(
            unpack_arrays(responses["values"], np.int32),
            unpack_arrays(responses["entries"], _ENTRY_DTYPE),
        )
        return build_output(
            block["row"], entries.take(words.indices.to_numpy()), lengths
        )

    block_id = pmod(xxhash64("row"), lit(n_blocks))
    blocks = rows.select("row", "words", block_id.alias("block")).groupBy("block")
    packed_vocab_df = vocabulary.select("word", *_ENTRY_DTYPE.names).mapInArrow(
        pack_vocabulary, _PACK_SCHEMA
    )
    responses_df = (
        blocks.applyInArrow(build_requests, f"{_PACK_SCHEMA}, sender long")
        .groupBy("bucket")
        .cogroup(packed_vocab_df.groupBy("bucket"))
        .applyInArrow(resolve_requests, "sender long, values binary, entries binary")
    )
    return blocks.cogroup(responses_df.groupBy("sender")).applyInArrow(
        merge_responses, schema
    )


def _total_bytes(rows: DataFrame, column: str) -> int:
    return compute_aggregates(rows, n_bytes=F.sum(octet_length(column))).n_bytes or 0


def _unpack_words(packed: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split packed strings into a flat array of words and the word count of each string."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    words = pc.split_pattern(combined, " ")
    return words.flatten(), pc.list_value_length(words).to_numpy()


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with SHA-256 digests, tab-prefixed to avoid collisions with real words."""
    is_long = pa.array(byte_lengths(words) > _MAX_LOOKUP_WORD_BYTES)
    digests = [
        f"\t{sha256(word.as_buffer()).hexdigest()}" for word in words.filter(is_long)
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _pack_by_bucket(words: pa.Array, values: np.ndarray, n_buckets: int) -> dict:
    data, offsets = to_utf8_buffers(words)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    bucket_ids, lengths = np.unique(buckets.astype(np.int32), return_counts=True)
    order = np.argsort(buckets, kind="stable")
    return {
        "bucket": bucket_ids.astype(np.int64),
        "words": join_words(words.take(order), lengths),
        "values": pack_arrays(values.take(order), lengths),
    }

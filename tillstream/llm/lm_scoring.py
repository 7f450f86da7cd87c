"""Text scoring with a maximum-entropy language model trained on the corpus itself.

Tokens are whitespace-delimited words with A-Z lowercased, plus one end-of-text marker per text.
Every word in the corpus has a unique code, used both as context and as the prediction target. The
most frequent words are predicted in two softmax steps. Rarer words are pooled by first and last
byte, then resolved by frequency band and by index within the band. Each pool has one extra code
shared by all of its out-of-vocabulary words.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task runs gradient
descent on its own partition, the weight deltas are averaged on the executors, and the next shard of
the corpus starts from the result. Only the fixed-size weight table and a bounded number of words
are broadcast. The remaining counts and codes are looked up with a join.

Null text is treated as empty. Every row is counted and scored, so ids may be null or duplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tillstream.llm.arrays import lengths_to_offsets, mix64, to_struct_array
from tillstream.llm.averaging import PARTIALS_SCHEMA, shares, weighted_mean
from tillstream.llm.maxent import MaxEnt
from tillstream.llm.sharing import packed_lengths, pack_arrays, unpack_arrays
from tillstream.llm.tables import stored
from tillstream.llm.texts import (
    SLICE_BYTES,
    Words,
    is_not_space,
    iter_text_slices,
    text_udf,
    to_utf8_buffers,
)
from tillstream.llm.word_packs import count_words, join_words, look_up_words
from tillstream.workspace import materialize

# The hash table of common words is rebuilt for each slice, so large slices amortize the cost.
_SLICE_BYTES = 2**23

# Bytes of encoded tokens passed to the model at a time, at four bytes per token.
_CODED_BYTES = 2**18

_MAX_COMMON_WORD_BYTES = 64

# Words in a band are numbered across this many hash buckets, so no task sorts an entire band.
_NUMBERING_BUCKETS = 64

_LOOKUP_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, places binary, rare_words string"
)
_RARE_STATS_SCHEMA = "row long, n_rare long, log_rare_counts double, rare binary"


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    Each softmax has ``n_classes`` outcomes, which does not limit the vocabulary size. The weight
    table has ``2 ** table_bits`` rows. The default ``features`` are a bigram, a trigram and two
    skip-grams. Each learning rate in ``rates`` applies to an equal shard of the corpus, and each of
    the ``epochs`` is a full pass. ``max_common_words`` limits how many word counts are broadcast
    and does not affect the counts themselves.
    """

    n_classes: int = 24
    table_bits: int = 17
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    rates: tuple[float, ...] = (0.1, 0.04)
    epochs: int = 1
    max_common_words: int = 2**18

    def __post_init__(self):
        if self.n_classes < 2:
            raise ValueError("n_classes must be at least 2")


@dataclass(frozen=True)
class Vocabulary:
    """The common ``words`` and their ``counts``.

    ``codes`` holds the code of each word, followed by each pool's out-of-vocabulary code.
    """

    words: pa.Array
    counts: np.ndarray
    codes: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index into ``codes`` and its count (0 if it is not a common word)."""
        indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy().copy()
        counts = np.append(self.counts, 0)[indices]
        pools = _assign_pools(
            tokens.filter(indices < 0), len(self.codes) - len(self.words)
        )
        indices[indices < 0] = len(self.words) + pools
        return indices, counts


@dataclass(frozen=True)
class CorpusModel:
    """A trained model. ``rare_counts`` has the ``word``, ``count`` and ``code`` of each rare word.

    ``corpus`` is the input DataFrame, ``learned`` holds its encoded training rows, and ``held_out``
    holds the rows excluded from training.
    """

    network: MaxEnt
    vocabulary: Vocabulary
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int
    corpus: DataFrame | None = None
    learned: DataFrame | None = None
    held_out: DataFrame | None = None


def train_corpus_model(
    docs: DataFrame, config: ModelConfig = ModelConfig(), held_out: Column | None = None
) -> CorpusModel:
    """Count and train on every token in ``text``, excluding rows where ``held_out`` is true."""
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    train_docs = docs.filter(~held_out)
    model = _build_unigram_model(train_docs.select("text"), config)
    network = model.network
    codes = model.vocabulary.codes
    id_cols = {"doc_id": col(name) for name in docs.columns if name.lower() == "doc_id"}
    encoded = _encoded(train_docs, model, **id_cols, key=xxhash64("text"))
    for epoch in range(config.epochs):
        shard_id = pmod(xxhash64("key", lit(epoch)), lit(len(config.rates)))
        for shard_index, rate in enumerate(config.rates):
            train_fn = partial(
                _train_partition, network=network, codes=codes, rate=rate
            )
            shard = encoded.filter(shard_id == shard_index).select("places", "rare")
            deltas = shard.mapInArrow(train_fn, PARTIALS_SCHEMA)
            network = network.moved_by(weighted_mean(deltas, network.factors.shape))
    held_out_docs = docs.filter(held_out)
    return replace(
        model, network=network, corpus=docs, learned=encoded, held_out=held_out_docs
    )


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    Both scores are base-10 log probabilities of the text: ``base_score`` under a unigram model with
    add-one smoothing, and ``score`` under the trained model. If ``docs`` is the same DataFrame
    object the model was trained on, only the held-out rows need to be encoded.
    """
    score_udf = _make_scoring_udf(model.network, model.vocabulary.codes)
    log_total = log10(model.n_tokens + model.n_distinct + 1)
    is_training_corpus = docs is model.corpus
    encoded = _encoded(
        model.held_out if is_training_corpus else docs, model, doc_id=col("doc_id")
    )
    if is_training_corpus:
        encoded = model.learned.drop("key").unionByName(encoded)
    scored = encoded.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") / log(10) - col("n_tokens") * log_total).alias("base_score"),
        score_udf("places", "rare").alias("score"),
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


@stored
def _encoded(docs: DataFrame, model: CorpusModel, **keys: Column) -> DataFrame:
    """Encode each row as ``keys``, counts, vocabulary indices (``places``) and ``rare`` codes."""
    lookup_udf = text_udf(
        partial(_lookup_common_words, vocabulary=model.vocabulary),
        _LOOKUP_SCHEMA,
        _SLICE_BYTES,
    )
    row_id = monotonically_increasing_id().alias("row")
    key_cols = (key.alias(name) for name, key in keys.items())
    rows = materialize(
        docs.select(row_id, *key_cols, lookup_udf("text").alias("found"))
    )
    rows = rows.select("row", *keys, "found.*")
    unresolved = rows.filter("n_known < n_tokens").withColumnRenamed(
        "rare_words", "words"
    )
    rare_stats = look_up_words(
        unresolved, model.rare_counts, _compute_rare_word_stats, _RARE_STATS_SCHEMA
    )
    return rows.join(rare_stats, "row", "left").select(
        *keys,
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (col("log_counts") + coalesce("log_rare_counts", lit(0))).alias("log_counts"),
        "places",
        "rare",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text. An empty token ends each text."""
    tokenized_slices = (
        _tokenize_slice(texts[text_slice])
        for text_slice in iter_text_slices(texts, SLICE_BYTES)
    )
    tokens, lengths = zip(*tokenized_slices, strict=True)
    return pa.concat_arrays(tokens), np.concatenate(lengths)


def _tokenize_slice(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    token_bytes = words.data[is_not_space(words.data)]
    tokens = pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(token_bytes)
    )
    return tokens, np.diff(words.offsets) + 1


def _assign_pools(words: pa.Array, n_pools: int) -> np.ndarray:
    """Hash words to pools by first and last byte, a proxy for script, language and punctuation."""
    data, offsets = to_utf8_buffers(words)
    data = np.append(data, np.uint8(0))
    signatures = 256 * data[offsets[:-1]].astype(np.uint64) + data[offsets[1:] - 1]
    return (mix64(signatures * (np.diff(offsets) > 0)) % n_pools).astype(np.int32)


@stored
def _compute_word_counts(texts: DataFrame, n_pools: int) -> DataFrame:
    def to_record_batch(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"word": words, "pool": _assign_pools(words, n_pools), "count": counts}
        )

    schema = "word string, pool int, count long"
    return count_words(
        texts, lambda batch: _tokenize(batch)[0], to_record_batch, schema
    )


def _is_common(counts: DataFrame, max_words: int) -> Column:
    """Build a filter for at most ``max_words`` frequent short words, using a small histogram."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    count_bin = floor(8 * log2("count"))
    n_words = 0
    for bin_value, bin_size in sorted(
        counts.filter(is_short).groupBy(count_bin).count().collect(), reverse=True
    ):
        n_words += bin_size
        if n_words > max_words:
            return is_short & (count_bin > bin_value)
    return is_short


def _assign_frequency_bands(
    counts: DataFrame, n_classes: int, n_pools: int
) -> DataFrame:
    """Assign each top word a dedicated ``pool``, and every word a 1-based frequency ``band``."""
    top_words = (
        counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        .orderBy(desc("count"), "word")
        .limit(n_classes**2 - n_pools)
        .toArrow()
    )
    dedicated_pools = pa.table(
        {"word": top_words["word"], "own": n_pools + np.arange(len(top_words))}
    )
    dedicated_pools = broadcast(counts.sparkSession.createDataFrame(dedicated_pools))
    scaled_log_count = log1p("count") / log(
        1 + min(top_words["count"].to_pylist(), default=1)
    )
    return counts.join(dedicated_pools, "word", "left").select(
        "word",
        "count",
        coalesce("own", "pool").cast("int").alias("pool"),
        least(ceil(scaled_log_count * (n_classes - 1)), lit(n_classes - 1)).alias(
            "band"
        ),
        pmod(xxhash64("word"), lit(_NUMBERING_BUCKETS)).alias("lane"),
    )


def _build_unigram_model(texts: DataFrame, config: ModelConfig) -> CorpusModel:
    """Count the words and assign each a code.

    Symbols are ordered by descending mass. Band 0 is reserved for out-of-vocabulary words.
    """
    n = config.n_classes
    n_pools = config.n_classes**2 // 4
    counts = _compute_word_counts(texts, n_pools)
    words = _assign_frequency_bands(counts, n, n_pools)
    bucket_keys = ["pool", "band", "lane"]
    cumulative_size = F.sum("size").over(
        Window.partitionBy("pool", "band").orderBy("lane")
    )
    buckets = materialize(
        words.groupBy(bucket_keys)
        .agg(count("*").alias("size"), F.sum(col("count") + 1).alias("mass"))
        .withColumn("first", cumulative_size - col("size"))
    )
    totals = (F.sum(name).alias(name) for name in ("size", "mass"))
    bands = buckets.groupBy("pool", "band").agg(*totals).toArrow()
    pool, band, size, mass = (column.to_numpy() for column in bands.columns)
    sizes, masses = np.zeros((2, n * n, n), np.int64)
    sizes[:n_pools, 0] = masses[:n_pools, 0] = 1
    sizes[pool, band], masses[pool, band] = size, mass
    mass_order = np.argsort(-masses.sum(axis=1), kind="stable")
    symbols = np.argsort(mass_order)
    network = MaxEnt.unigram(
        masses[mass_order].reshape(n, n, n),
        config.features,
        config.table_bits,
        sizes[mass_order],
    )

    index_in_band = (
        col("first")
        + row_number().over(Window.partitionBy(bucket_keys).orderBy("word"))
        - 1
    )
    code = lit(symbols)[col("pool")] + n * n * (col("band") + n * index_in_band)
    word_codes = materialize(
        words.join(broadcast(buckets), bucket_keys).select(
            "word", "count", code.alias("code")
        )
    )
    is_common = _is_common(counts, config.max_common_words)
    common_words = word_codes.filter(is_common).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    vocabulary = Vocabulary(
        common_words["word"].combine_chunks().cast(pa.string()),
        common_words["count"].to_numpy(),
        np.concatenate([common_words["code"].to_numpy(), symbols[:n_pools]]),
    )
    n_tokens = int((mass - size).sum())
    n_distinct = int(size.sum())
    return CorpusModel(
        network, vocabulary, word_codes.filter(~is_common), n_tokens, n_distinct
    )


def _lookup_common_words(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return each text's common-word statistics, vocabulary indices and unresolved words."""
    tokens, lengths = _tokenize(texts)
    indices, counts = vocabulary.look_up(tokens)
    n_known = _sum_per_text((counts > 0).astype(np.int64), lengths)
    return to_struct_array(
        n_tokens=lengths,
        n_known=n_known,
        log_counts=_sum_per_text(np.log1p(counts), lengths),
        places=pack_arrays(indices, lengths),
        rare_words=join_words(tokens.filter(counts == 0), lengths - n_known),
    )


def _compute_rare_word_stats(
    rows: pa.ChunkedArray, entries: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Return each text's rare-word statistics and codes. Out-of-vocabulary words have code 0."""
    return pa.table(
        {
            "row": rows,
            "n_rare": _sum_per_text((entries["count"] > 0).astype(np.int64), lengths),
            "log_rare_counts": _sum_per_text(np.log1p(entries["count"]), lengths),
            "rare": pack_arrays(entries["code"].copy(), lengths),
        }
    )


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])


def _token_codes(
    places: pa.Array, rare: pa.Array, codes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token codes and the token count per text."""
    token_codes = codes.take(unpack_arrays(places, np.int32))
    lengths = packed_lengths(places, np.int32)
    # At this point every rare word still has its pool's out-of-vocabulary code (band 0).
    rare_positions = np.flatnonzero(token_codes < n_classes**2)
    rare_codes = unpack_arrays(rare)
    token_codes[rare_positions] = np.where(
        rare_codes > 0, rare_codes, token_codes[rare_positions]
    )
    return token_codes, lengths


def _train_partition(
    batches: Iterator[pa.RecordBatch], network: MaxEnt, codes: np.ndarray, rate: float
) -> Iterator[pa.RecordBatch]:
    local_network = network.moved_by(0.0)
    usage_counts = np.zeros(len(network.factors), np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["places"], _CODED_BYTES):
            tokens, lengths = _token_codes(
                *batch[text_slice].columns, codes, network.factors.shape[1]
            )
            local_network.learn(tokens, lengths, rate, usage_counts)
    yield shares(local_network.change_since(network), usage_counts)


def _make_scoring_udf(network: MaxEnt, codes: np.ndarray) -> Callable[..., Column]:
    """Build a UDF that scores texts from their vocabulary indices and rare-word codes.

    Each task makes its own cache-aligned copy of the weight table once.
    """

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        local_network = network.moved_by(0.0)
        for places, rare in batches:
            slices = iter_text_slices(places, _CODED_BYTES)
            yield pa.concat_arrays(
                [
                    _compute_scores(places[s], rare[s], local_network, codes)
                    for s in slices
                ]
            )

    return arrow_udf(score_batches, "double")


def _compute_scores(
    places: pa.Array, rare: pa.Array, network: MaxEnt, codes: np.ndarray
) -> pa.Array:
    tokens, lengths = _token_codes(places, rare, codes, network.factors.shape[1])
    return pa.array(
        _sum_per_text(network.log_probabilities(tokens, lengths), lengths) / log(10)
    )

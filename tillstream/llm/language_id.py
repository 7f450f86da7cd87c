"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary least-squares classifier over hashed byte
n-grams of the whole text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the
nearest codeword, weighting each bit by its accuracy for that language.

The classifiers are trained on a bounded sample, split into shards stratified by language. Each
shard is solved in closed form in its own task, and the solutions are averaged.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.arrays import to_struct_array
from tillstream.llm.averaging import PARTIALS_SCHEMA, shares, weighted_mean
from tillstream.llm.columns import text_or_empty
from tillstream.llm.texts import text_udf, to_utf8_buffers

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, runner_up string"
_TEXT_BATCH_SIZE = 32
_N_CANDIDATE_CODES = 50

# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifiers.

    The sample has at most ``n_shards * shard_docs`` distinct texts, and there may be at most
    ``shard_docs`` languages. N-grams of up to ``longest_ngram`` bytes are hashed into
    ``2 ** feature_bits`` features.
    """

    n_shards: int = 16
    shard_docs: int = 512
    longest_ngram: int = 4
    feature_bits: int = 15
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` (codewords) and ``trust`` (decoding weights) have one row per language. ``weights`` has
    one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    training: TrainingConfig

    def losses(self, outputs: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each row of outputs against each codeword."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-outputs) @ pos_weights.T + np.exp(outputs) @ neg_weights.T

    def guess(self, texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), _TEXT_BATCH_SIZE)
        batches = (
            _extract_features(texts[start : start + _TEXT_BATCH_SIZE], self.training)
            for start in starts
        )
        losses = self.losses(
            np.concatenate([batch @ self.weights for batch in batches], dtype=float)
        )
        # Pad with a dummy language of infinite loss so that there is always a runner-up.
        losses = np.pad(losses, ((0, 0), (0, 1)), constant_values=np.inf)
        labels = pa.array([*self.languages, None], pa.string())
        best, second = np.argsort(losses, axis=1, kind="stable")[:, :2].T
        row_idx = np.arange(len(texts))
        score = np.round(1 - losses[row_idx, best] / losses[row_idx, second], 4)
        return to_struct_array(
            lang_pred=labels.take(best), score=score, runner_up=labels.take(second)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` flag.

    The score is one minus the ratio of the best loss to the runner-up's, and scores below
    ``min_score`` are flagged as ambiguous. Ties go to the language that sorts first. Texts that are
    null or have no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages.
    """
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if model.languages:
        prediction = when(
            _has_letter(), text_udf(model.guess, _PREDICTION_SCHEMA)("text")
        ).otherwise(prediction)
    predictions = docs.select("doc_id", inline(array(prediction)))
    return predictions.withColumn("ambiguous", col("score") < min_score)


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null label or no letters."""
    labeled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    text_counts = labeled.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts.take(training.shard_docs + 1))
    if len(text_counts) > training.shard_docs:
        raise ValueError(
            f"there are more languages than shard_docs, {training.shard_docs}"
        )

    languages = tuple(sorted(text_counts))
    code = generate_codewords(len(languages), training.seed)
    n_features = 2**training.feature_bits
    params = np.zeros((n_features + len(languages), code.shape[1]), np.float32)
    if languages:
        fit = partial(_fit_shard, languages=languages, code=code, training=training)
        by_shard = _sample_shards(labeled, text_counts, training).groupBy("shard")
        params = weighted_mean(
            by_shard.applyInArrow(lambda t: fit(t), PARTIALS_SCHEMA), params.shape
        )
    weights = params[:n_features]
    accuracy = np.maximum(params[n_features:], 0.01)
    decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages, code, decoding_weights, weights, training)


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return a code matrix of 1 and -1, with one row per language.

    Uses the exhaustive code for a few languages, and otherwise the best of several random codes.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1))
    n_bits = ceil(15 * log2(n_languages))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    codes = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (_N_CANDIDATE_CODES, n_languages, n_bits)
    )
    return min(codes, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_shards(
    labeled: DataFrame, text_counts: dict[str, int], training: TrainingConfig
) -> DataFrame:
    """Sample the lowest-hash texts per language, reusing those of rare languages across shards."""
    per_shard = training.shard_docs // len(text_counts)
    sample_size = per_shard * min(
        training.n_shards, ceil(max(text_counts.values()) / per_shard)
    )
    uniform_hash = pmod(xxhash64("text", lit(training.seed)), lit(2**52)) / 2**52
    fractions = [2 * sample_size / max(n, 1) for n in text_counts.values()]
    fraction = map_from_arrays(lit(list(text_counts)), lit(fractions))[col("lang")]

    lang_window = Window.partitionBy("lang")
    sample = (
        labeled.filter(uniform_hash < fraction)
        .distinct()
        .withColumn(
            "rank", row_number().over(lang_window.orderBy(uniform_hash, "text")) - 1
        )
        .filter(col("rank") < sample_size)
        .withColumn("n_sampled", count("*").over(lang_window).cast("int"))
    )
    slots = sequence("rank", lit(sample_size - 1), "n_sampled")
    shard_ids = array_distinct(transform(slots, lambda slot: floor(slot / per_shard)))
    return sample.select("lang", "text", explode(shard_ids).alias("shard"))


def _extract_features(texts: pa.Array, training: TrainingConfig) -> np.ndarray:
    """Return square roots of relative n-gram frequencies, giving unit-norm rows at any text length."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_utf8_buffers(padded)
    hashes = np.ones(len(data) + 1, np.uint32)
    buckets = []
    for shift in range(training.longest_ngram):
        hashes = (hashes[:-1] + data[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 16
        buckets.append(hashes >> (32 - training.feature_bits))

    features = np.zeros((len(texts), 2**training.feature_bits), np.float32)
    for row, (start, end) in zip(features, pairwise(offsets), strict=True):
        ngrams = np.concatenate(
            [
                bucket_ids[start : max(end - n, start)]
                for n, bucket_ids in enumerate(buckets)
            ]
        )
        row[:] = np.bincount(ngrams, minlength=len(row))
        np.sqrt(row / max(len(ngrams), 1), out=row)
    return features


def _fit_shard(
    shard: pa.Table,
    languages: tuple[str, ...],
    code: np.ndarray,
    training: TrainingConfig,
) -> pa.Table:
    """Fit ridge regression for all bits and compute each bit's leave-one-out accuracy by language."""
    shard = shard.sort_by([("lang", "ascending"), ("text", "ascending")])
    labels = pc.index_in(shard["lang"], pa.array(languages)).to_numpy()
    features = _extract_features(shard["text"].combine_chunks(), training)
    targets = code[labels]

    gram_inverse = np.linalg.inv(
        features @ features.T + training.ridge * np.eye(len(labels))
    )
    dual_coefs = gram_inverse @ targets
    is_correct = (targets - dual_coefs / gram_inverse.diagonal()[:, None]) * targets > 0
    one_hot = np.eye(len(languages))[labels].T
    class_counts = one_hot.sum(axis=1)
    accuracy = one_hot @ is_correct / np.maximum(class_counts, 1)[:, None]

    weights = features.T @ dual_coefs.astype(np.float32)
    sample_counts = np.concatenate([np.full(len(weights), len(labels)), class_counts])
    return pa.Table.from_batches(
        [shares(np.vstack([weights, accuracy]), sample_counts)]
    )

"""Tests for language model scoring: exact counts, normalized probabilities and held-out gains."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm import lm_scoring
from tillstream.llm.lm_scoring import ModelConfig, score_texts, train_corpus_model
from tillstream.llm.maxent import MaxEnt
from tillstream.llm.queries import language_model_scores

SMALL_MODEL_CONFIG = ModelConfig(n_classes=6, table_bits=14, max_common_words=40)


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt.unigram(
        rng.random((4, 4)), SMALL_MODEL_CONFIG.features, table_bits=8
    )
    model.learn(
        rng.integers(0, 16, 5000), np.array([5000]), 0.1, np.zeros(256, np.int64)
    )
    sequences = np.array([[3, 9, 12, next_token] for next_token in range(16)])
    probs = np.exp(model.log_probabilities(sequences.ravel(), np.full(16, 4))[3::4])
    assert model.factors.max() > 1.1 and probs.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.usefixtures("like_a_cluster")
def test_counts_are_exact_for_common_rare_and_unknown_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 80, "abA") for n in range(50)),
        "w" * 999 + " the" * 200_000,
    ]
    eval_texts = [
        *train_texts,
        random_text("new", 80, "abx"),
        "ONE " * 300,
        "ONE " * 300,
    ]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1

    model = train_corpus_model(
        with_conflicting_columns(make_documents_df(spark, train_texts)),
        SMALL_MODEL_CONFIG,
    )
    scores_df = score_texts(
        with_conflicting_columns(make_documents_df(spark, eval_texts)), model
    )
    assert 0 < len(model.vocabulary.words) <= 40 and model.n_tokens == counts.total()
    expected = [
        (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(log10((count + 1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in enumerate(
            [counts[token] for token in reference_tokenize(text)] for text in eval_texts
        )
    ]
    assert_rows_equal(
        to_sorted_rows(scores_df.select("doc_id", "n_tokens", "n_known", "base_score")),
        expected,
    )
    assert scores_df.filter("NOT (score < 0 AND score > -20 * n_tokens)").isEmpty()


def test_skip_gram_feature_learns_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(is_periodic: bool) -> str:
        """Generate a text in which every third word is the same if ``is_periodic`` is true."""
        repeated_word = rng.choice("abcdefgh")
        lead_words = [
            repeated_word if is_periodic else rng.choice("abcdefgh") for _ in range(40)
        ]
        return " ".join(
            word
            for lead_word in lead_words
            for word in (lead_word, *rng.choices("wxyz", k=2))
        )

    model = train_corpus_model(
        make_documents_df(spark, [make_text(True) for _ in range(1500)]),
        SMALL_MODEL_CONFIG,
    )
    scores = rows_by_doc_id(
        score_texts(
            make_documents_df(spark, [make_text(True), make_text(False)]), model
        )
    )
    assert scores[0]["score"] > scores[1]["score"] + 20
    assert scores[0]["score"] > scores[0]["base_score"] + 40


def test_word_probabilities_sum_to_one_across_tree_depths():
    rng = np.random.default_rng(0)
    sizes = rng.choice([1, 2, 5, 70], (16, 4))
    sizes[:3, 1:] = 0
    codes = [
        s + 16 * (b + 4 * n)
        for (s, b), size in np.ndenumerate(sizes)
        for n in range(size)
    ]
    model = MaxEnt.unigram(
        sizes.reshape(4, 4, 4), SMALL_MODEL_CONFIG.features, 8, sizes
    )
    model.learn(rng.choice(codes, 5000), np.array([5000]), 0.1, np.zeros(256, np.int64))
    sequences = np.array([[*codes[-3:], next_token] for next_token in codes])
    probs = np.exp(
        model.log_probabilities(sequences.ravel(), np.full(len(codes), 4))[3::4]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_learns_distinct_contexts_for_rare_words_with_same_prefix_and_suffix(spark):
    rng = random.Random(0)

    def make_pairs_text(pair_ids: list[int], xor_mask: int = 0) -> str:
        return " ".join(f"a{n}z b{n ^ xor_mask}y" for n in pair_ids)

    # Filler words are the most frequent. The first eight pairs are broadcast; the rest are joined.
    train_texts = [" ".join(f"filler{n}" for n in range(30))] * 2000
    train_texts += [
        make_pairs_text(rng.choices(range(16), [2] * 8 + [1] * 8, k=20))
        for _ in range(600)
    ]
    config = ModelConfig(n_classes=6, table_bits=14, max_common_words=47)
    model = train_corpus_model(make_documents_df(spark, train_texts), config)
    assert len(model.vocabulary.words) == 47 and model.rare_counts.count() == 16

    eval_texts = [
        make_pairs_text(list(range(start, start + 8)), xor_mask)
        for start in (0, 8)
        for xor_mask in (0, 1)
    ]
    scores = rows_by_doc_id(score_texts(make_documents_df(spark, eval_texts), model))
    assert scores[0]["score"] > scores[1]["score"] + 5
    assert scores[2]["score"] > scores[3]["score"] + 5


def test_training_and_scoring_encode_each_text_once(spark, monkeypatch):
    original_encode = lm_scoring._encoded
    doc_counts = []

    def encode_spy(docs, *args, **kwargs):
        doc_counts.append(docs.count())
        return original_encode(docs, *args, **kwargs)

    monkeypatch.setattr(lm_scoring, "_encoded", encode_spy)
    texts = [random_text(n, 80, "abA") for n in range(30)]
    docs = make_documents_df(spark, texts)
    model = train_corpus_model(
        docs, SMALL_MODEL_CONFIG, held_out=when(col("doc_id") < 5, True)
    )
    scores = to_sorted_rows(score_texts(docs, model))
    assert doc_counts == [25, 5]
    assert model.n_tokens == sum(len(reference_tokenize(text)) for text in texts[5:])
    assert_rows_equal(
        scores, to_sorted_rows(score_texts(make_documents_df(spark, texts), model))
    )


def test_word_count_and_lookup_avoid_one_row_per_word(spark, monkeypatch):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in (0, 500, 1000)
    ]
    docs = make_documents_df(spark, texts)
    model = train_corpus_model(make_documents_df(spark, texts), SMALL_MODEL_CONFIG)
    original_group_by = type(docs).groupBy
    input_row_counts = []

    def group_by_spy(df, *keys):
        if keys:
            input_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(docs), "groupBy", group_by_spy)
    assert lm_scoring._compute_word_counts(docs, 9).count() == 2001
    assert [row.n_known for row in score_texts(docs, model).collect()] == [1001] * 3
    assert max(input_row_counts) <= 10


def test_model_trained_on_empty_corpus_scores_every_row(spark):
    model = train_corpus_model(make_documents_df(spark, []), SMALL_MODEL_CONFIG)
    scores_df = score_texts(
        make_documents_df(spark, [{"doc_id": None, "text": "a b"}] * 2), model
    )
    assert (
        to_sorted_rows(scores_df.drop("score", "perplexity")) == [(None, 3, 0, 0.0)] * 2
    )
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_shop):
    held_out = language_model_scores(spark, sample_shop).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9

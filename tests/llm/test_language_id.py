"""Tests for language identification, evaluated on held-out texts."""

from itertools import combinations

import numpy as np
import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    rows_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from tillstream.llm.queries import language_predictions

# Synthetic languages; adjacent ones share most of their alphabet.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöü"[2 * n : 2 * n + 10] for n in range(9)
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train on data with one rare language, one heavily duplicated language and unusable rows."""
    rows = [
        {"text": random_text((lang, n), 60, alphabet), "lang": lang}
        for lang, alphabet in ALPHABETS.items()
        for n in range(3 if lang == "l4" else 40)
    ]
    rows += [rows[0]] * 500 + [
        {"text": "abc", "lang": None},
        {"text": None},
        {"text": "1 2"},
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    return train_language_model(docs, TrainingConfig(n_shards=3, shard_docs=72))


@pytest.mark.parametrize("n_languages", [4, 6, 9, 100])
def test_decoding_corrects_single_bit_error(n_languages):
    codewords = generate_codewords(n_languages)
    assert min(np.sum(a != b) for a, b in combinations(codewords, 2)) >= 4
    decoder = LanguageModel(
        (),
        codewords,
        np.full(codewords.shape, 1 / codewords.shape[1]),
        None,
        TrainingConfig(),
    )
    corrupted = codewords * np.where(np.arange(codewords.shape[1]) == 2, -1, 1)
    assert decoder.losses(corrupted).argmin(axis=1).tolist() == list(range(n_languages))


def test_identifies_language_of_unseen_texts(spark, model):
    langs = list(ALPHABETS) * 5
    texts = [
        random_text(("new", n), 40, ALPHABETS[lang]).upper()
        for n, lang in enumerate(langs)
    ]
    predictions_df = identify_languages(make_documents_df(spark, texts), model)
    assert model.languages == tuple(ALPHABETS)
    assert to_sorted_rows(predictions_df.select("doc_id", "lang_pred")) == list(
        enumerate(langs)
    )


def test_uses_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    def make_mixed_text(n_first: int, n_second: int) -> str:
        return f"{random_text(0, n_first, ALPHABETS['l1'])} {random_text(1, n_second, ALPHABETS['l7'])}"

    predictions = rows_by_doc_id(
        identify_languages(
            make_documents_df(
                spark, [make_mixed_text(2000, 90_000), make_mixed_text(99, 99)]
            ),
            model,
        )
    )
    assert (predictions[0]["lang_pred"], predictions[0]["ambiguous"]) == ("l7", False)
    assert {predictions[1]["lang_pred"], predictions[1]["runner_up"]} == {
        "l1",
        "l7",
    } and predictions[1]["ambiguous"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        {"doc_id": None, "text": text} for text in (None, "", "", "12 !\n\U0001f600")
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert to_sorted_rows(predictions_df) == [(None, "und", 0.0, None, True)] * 4
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("learned", "expected"), [([], ("und", 0.0)), (["ab"], ("en", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, learned, expected):
    model = train_language_model(make_documents_df(spark, learned))
    predictions_df = identify_languages(make_documents_df(spark, ["x"]), model)
    assert to_sorted_rows(predictions_df.select("lang_pred", "score")) == [expected]


def test_held_out_accuracy_on_sample_corpus(spark, sample_shop, sample_docs):
    docs = rows_by_doc_id(sample_docs)
    predictions = rows_by_doc_id(language_predictions(spark, sample_shop))
    held_out_ids = [doc_id for doc_id, row in predictions.items() if row["held_out"]]
    assert len(predictions) == len(docs) and len(held_out_ids) > len(docs) / 6
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.99
    )

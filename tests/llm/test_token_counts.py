"""Test that chunked token counts match the counts from tokenizing each text in full."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.queries import TOKENIZER_FILE, token_counts
from tillstream.llm.token_counts import count_tokens

FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "the",
    "a",
    "é",
    "漢",
    "▁",
    "12",
    "'s",
    "<s>",
    "Σ",
    ".",
]
FRAGMENTS += ["<|endoftext|>", "́", "ing", " "]


def make_reference_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_boundary_preserves_counts(spark, name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, random_text("long", 60_000), "x" * 20_000]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    reference_count = make_reference_counter(name)
    expected = [
        (n, len((text or "").encode()), reference_count(text or ""))
        for n, text in enumerate(texts)
    ]
    assert (
        to_sorted_rows(count_tokens(docs_df, name, piece_chars=1, batch_bytes=500))
        == expected
    )


def test_handles_duplicate_null_ids_and_empty_input(spark):
    rows = [{"doc_id": None, "text": "the"}] * 2
    assert (
        to_sorted_rows(count_tokens(make_documents_df(spark, rows), TOKENIZER_FILE))
        == [(None, 3, 1)] * 2
    )
    assert (
        to_sorted_rows(count_tokens(make_documents_df(spark, []), TOKENIZER_FILE)) == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_sample_corpus_counts_match_reference(spark, sample_shop, sample_docs):
    reference_count = make_reference_counter(TOKENIZER_FILE)
    results = rows_by_doc_id(token_counts(spark, sample_shop))
    for doc_id, doc in rows_by_doc_id(sample_docs).items():
        n_tokens = reference_count(doc["text"])
        assert results[doc_id]["n_tokens"] == n_tokens
        assert results[doc_id]["over_limit"] == (n_tokens > 4096)

"""Test that packed word counts and lookups are exact regardless of how words are bucketed."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillstream.llm import word_packs
from tillstream.llm.arrays import to_list_array
from tillstream.llm.word_packs import count_words, look_up_words
from tillstream.session import settings

LONG_WORD = "é" * 500
TEXTS = [
    "",
    f"{LONG_WORD}a {LONG_WORD}b \0 語 {LONG_WORD}a",
    *(" ".join(f"the w{n * step}" for n in range(30)) for step in range(20)),
]


@pytest.fixture
def texts(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(word_packs, "_COUNTED_BYTES", 500)
    monkeypatch.setattr(word_packs, "_LOOKED_UP_BYTES", 50)
    return spark.createDataFrame(list(enumerate(TEXTS)), "row long, text string")


def test_counts_are_summed_across_partitions_buckets_and_batches(spark, texts):
    counts_df = count_words(
        texts,
        lambda text_batch: pc.split_pattern(text_batch, " ").flatten(),
        lambda words, counts: pa.record_batch({"word": words, "count": counts}),
        "word string, count long",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert sorted(counts_df.collect()) == sorted(
            Counter(" ".join(TEXTS).split(" ")).items()
        )


@pytest.mark.parametrize(
    "known", [[], ["", f"{LONG_WORD}b", "語", *(f"w{n}" for n in range(200))]]
)
def test_lookup_returns_vocabulary_entry_or_zero_for_unknown_words(spark, texts, known):
    codes = {word: 2**40 + n for n, word in enumerate(known)}
    entries = [(word, 1, code) for word, code in codes.items()]
    vocabulary_df = spark.createDataFrame(entries, "word string, count long, code long")

    def build_output(row_ids, matches, lengths):
        return pa.table(
            {"row": row_ids, "codes": to_list_array(matches["code"], lengths)}
        )

    words_df = texts.withColumnRenamed("text", "words")
    result_df = look_up_words(
        words_df, vocabulary_df, build_output, "row long, codes array<long>"
    )
    expected = [[codes.get(word, 0) for word in text.split(" ")] for text in TEXTS]
    assert sorted(result_df.collect()) == list(enumerate(expected))

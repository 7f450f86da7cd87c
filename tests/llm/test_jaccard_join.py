"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_doc_ids,
    random_text,
    with_conflicting_columns,
    words,
)
from tillstream.llm import jaccard_join
from tillstream.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tillstream.llm.prefix_join import choose_required_matches
from tillstream.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates


def make_text_variants() -> list[str]:
    """Generate groups of distinct text variants with similarities above and below any threshold."""
    rng, texts = random.Random(0), set()
    for size in (6, 9, 14, 40, 90, 200):
        variants = [words(size, size)]
        for _ in range(45):
            tokens, pos = list(rng.choice(variants)), rng.choice(
                [0, -1, rng.randrange(size)]
            )
            tokens[pos : pos + rng.randrange(3)] = rng.choices(
                "xyz", k=rng.randrange(3)
            )
            variants.append(tokens)
        texts.update(" ".join(tokens) for tokens in variants if tokens)
    return rng.sample(sorted(texts), len(texts))


def reference_duplicate_groups(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return conn.sql(NEAR_DUPLICATES_SQL).to_arrow_table()


def test_extends_prefix_only_while_cost_decreases():
    assert (
        choose_required_matches(
            np.array([5, 5, 1, 1, 900, 900]), 2, n_partners=1000, size=50
        )
        == 3
    )
    assert (
        choose_required_matches(np.array([1, 900, 900]), 1, n_partners=1000, size=50)
        == 1
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(slice_texts=4), SimilarityConfig(50, 2, slice_shingles=900)],
    ids=str,
)
def test_finds_each_similar_pair_exactly_once(spark, similarity):
    def shingles(tokens: list[str]) -> set[tuple]:
        k = similarity.shingle_words
        return {tuple(tokens[i : i + k]) for i in range(max(len(tokens) - k + 1, 1))}

    texts = make_text_variants()
    expected = [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(
            enumerate(shingles(t.split()) for t in texts), 2
        )
        if 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, [*texts, texts[3]]), similarity
    )
    assert_rows_equal(to_sorted_rows(pairs_df), expected)
    assert similarity.percent / 100 in {jaccard for *_, jaccard in expected}
    assert to_sorted_rows(members_df.filter("doc_id != representative_id")) == [
        (len(texts), 3)
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_edge_cases_transitive_matches_and_many_duplicates(spark):
    long_tokens = words("long", 30_000)
    chain_tokens = words("chain", 400)
    rows = [
        *make_text_variants(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "äö İ K x \U0001f600",
    ]
    rows += [" ".join(chain_tokens[i : i + 100]) for i in range(0, 300, 8)]
    rows += [
        " ".join(long_tokens),
        "\n".join(long_tokens[99:]),
        *[random_text("copied", 8)] * 150,
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, 1)
        for text in ("one", "a", "")
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_tables_equal(
        near_duplicate_groups(docs, SimilarityConfig(slice_texts=9)),
        reference_duplicate_groups(docs),
    )


def test_keeps_one_row_per_group(spark):
    text = random_text(0, 100)
    rows = [
        (5, f"{text} end"),
        (5, f"{text} end"),
        (6, text),
        (None, text),
        (6, "other"),
    ]
    rows += [(7, None), (7, None), (8, ""), (None, "unnamed"), (None, "Unnamed")]
    docs = with_conflicting_columns(
        make_documents_df(spark, ({"doc_id": n, "text": t} for n, t in rows))
    )
    deduped_df = drop_near_duplicates(docs)
    assert sorted_doc_ids(deduped_df) == [5, 6, 7, 7, 8, None]
    assert deduped_df.columns == docs.columns


def test_skipping_connected_tiles_preserves_groups(spark):
    docs = make_documents_df(spark, make_text_variants())
    component_ids = sorted(
        set(reference_duplicate_groups(docs)["component_id"].to_pylist())
    )
    assert (
        sorted_doc_ids(drop_near_duplicates(docs, SimilarityConfig(slice_texts=2)))
        == component_ids
    )


def test_tile_count_is_linear_in_near_duplicate_group_size(spark, monkeypatch):
    n_tiles = spark.sparkContext.accumulator(0)
    original_forest = jaccard_join._forest
    monkeypatch.setattr(
        jaccard_join, "_forest", lambda *args: n_tiles.add(1) or original_forest(*args)
    )
    docs = make_documents_df(
        spark, [f"{random_text('form', 60)} {n}" for n in range(2000)]
    )
    assert sorted_doc_ids(
        drop_near_duplicates(docs, SimilarityConfig(slice_texts=20))
    ) == [0]
    assert 100 <= n_tiles.value <= 200


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_shop, sample_docs):
    assert_tables_equal(
        near_duplicates(spark, sample_shop), reference_duplicate_groups(sample_docs)
    )

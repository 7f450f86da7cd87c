"""Tests for source mixing: hand-computed targets and how closely the samples match them."""

from collections import Counter

import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    rows_by_doc_id,
    make_documents_df,
    sorted_doc_ids,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    water_fill,
)

MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def docs(spark):
    doc_counts = {"B": 30, "a": 900, "b": 300, "é": 100, None: 200}
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    rows = [
        {"source": source, "text": random_text(n, n % 19 + 1)}
        for n, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows)


@pytest.fixture(scope="module")
def plan(docs) -> dict[int, dict]:
    return rows_by_doc_id(
        plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)), MIX_CONFIG)
    )


@pytest.mark.parametrize(
    ("scale", "targets"),
    [(0.1, [10, 10, 5, 0, 0]), (1, [20, 100, 130, 0, 0]), (9, [20, 100, 200, 0, 0])],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, scale, targets
):
    rows = [(0, 2.0, 10), (1, 2.0, 50), (2, 1.0, 100), (3, 0.0, 90), (4, 7.0, 0)]
    sources_df = spark.createDataFrame(
        rows, "source int, weight double, source_size long"
    )
    targets_df = water_fill(sources_df, MixConfig(scale, max_epochs=2))
    assert [row[-1] for row in to_sorted_rows(targets_df)] == pytest.approx(targets)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(docs):
    weights = dict(to_sorted_rows(assign_round_robin_weights(docs, (5, 2, 1))))
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_each_source_is_within_half_a_document_of_its_target(plan):
    targets = {row["source"]: row["target"] for row in plan.values()}
    sampled_sizes = Counter()
    for row in plan.values():
        sampled_sizes[row["source"]] += row["taken"]
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            and row["copies"] <= 2
        )
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan.values())
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 19 / 2
        for source, target in targets.items()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    shuffled_df = with_conflicting_columns(docs).repartition(5)
    mixed_df = mix_sources(
        shuffled_df, assign_round_robin_weights(shuffled_df, (5, 2, 1)), MIX_CONFIG
    )
    expected = [(n, epoch) for n in sorted(plan) for epoch in range(plan[n]["copies"])]
    assert to_sorted_rows(mixed_df.select("doc_id", "epoch")) == expected
    assert mixed_df.columns == [*shuffled_df.columns, "epoch"]


def test_different_seed_samples_different_documents(docs, plan):
    reseeded_plan = rows_by_doc_id(
        plan_mix(
            docs, assign_round_robin_weights(docs, (5, 2, 1)), MixConfig(1.5, 2, seed=1)
        )
    )
    assert sum(reseeded_plan[n]["copies"] != plan[n]["copies"] for n in plan) > 50


def test_handles_nulls_missing_weights_and_empty_input(spark):
    rows = [{"text": None, "source": "blank"}, {"text": "a b", "source": "unweighted"}]
    rows += [{"doc_id": None, "text": "x " * 100_000}] * 2
    weights_df = spark.createDataFrame(
        [("blank", 1), ("web", 1), ("absent", 1)], ["source", "weight"]
    )
    plan_df = plan_mix(make_documents_df(spark, rows), weights_df, MixConfig(5, 2))
    assert to_sorted_rows(plan_df.select("doc_id", "size", "taken")) == [
        *[(None, 100_000, 200_000)] * 2,
        (0, 0, 0),
        (1, 2, 0),
    ]
    assert sorted_doc_ids(mix_sources(make_documents_df(spark, []), weights_df)) == []

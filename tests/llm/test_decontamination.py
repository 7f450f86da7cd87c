"""Tests for benchmark leak detection, checked against a brute-force sliding-window search."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    sorted_doc_ids,
    random_text,
    with_conflicting_columns,
    words,
)
from tillstream.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_leaks,
)
from tillstream.llm.queries import benchmark_leaks, read_table
from tillstream.llm.simhash import BitCounts, HammingIndex

INSTRUCTION = random_text("instruction", 40)
BENCHMARK_ITEMS = [random_text(("item", n), n) for n in (5, 9, 14, 33, 60, 61, 300)]
BENCHMARK_ITEMS += [
    f"{INSTRUCTION} {random_text(('question', n), 8)}" for n in range(6)
]


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def shingles(tokens: list[str]) -> set[tuple]:
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def reference_similarities(text: str) -> dict[int, float]:
    item_freq = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in shingles(item.split())
    )
    similarities, text = {}, text.split()
    for item_id, item in enumerate(map(str.split, BENCHMARK_ITEMS)):
        item_shingles = shingles(item)
        overlaps = (
            item_shingles & shingles(text[i : i + len(item)]) for i in range(len(text))
        )
        max_overlap = max(
            sum(1 / item_freq[shingle] for shingle in overlap) for overlap in overlaps
        )
        similarities[item_id] = max_overlap / sum(
            1 / item_freq[shingle] for shingle in item_shingles
        )
    return similarities


@pytest.mark.parametrize("size", [1, 7, 255, 256, 300])
def test_fingerprint_is_bitwise_majority_of_window(size):
    features = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    features[:400] = 2**64 - 1
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert np.array_equal(BitCounts(features, size).fingerprints(size), expected)


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exact_neighbors_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(2 ** int(bit) for bit in rng.permutation(64)[: n % 14]) for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex.of(fingerprints, radius).neighbors(queries)
    assert set(zip(*actual, strict=True)) == set(map(tuple, expected))


@pytest.mark.parametrize(
    "block_bytes", [2**26, 30_000], ids=["one block", "three blocks"]
)
def test_leaks_match_brute_force_search(spark, block_bytes):
    edited_item = BENCHMARK_ITEMS[4].split()
    edited_item[30] = "changed"
    injected_texts = [
        *BENCHMARK_ITEMS,
        " ".join(edited_item),
        INSTRUCTION,
        BENCHMARK_ITEMS[5][:200],
        f"{BENCHMARK_ITEMS[2]} x {BENCHMARK_ITEMS[3]}",
    ]
    texts = [
        f"{random_text(n, n)} {text} {random_text(-n, 9)}"
        for n, text in enumerate(injected_texts)
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS[3].split()[:-1]),
        " ".join([BENCHMARK_ITEMS[1]] * 20),
        random_text("clean", 200),
    ]
    config = DecontaminationConfig(block_bytes=block_bytes)
    results = rows_by_doc_id(
        find_leaks(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
            config,
        )
    )
    for doc_id, text in enumerate(texts):
        expected = {
            item_id: score
            for item_id, score in reference_similarities(text).items()
            if score >= 0.8
        }
        leaks = {
            leak["item_id"]: leak["similarity"] for leak in results[doc_id]["leaks"]
        }
        assert leaks == pytest.approx(expected)
    assert results[4]["leaks"][0]["first_word"] == 4


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_finds_all_truncated_or_edited_items_at_threshold(spark, least):
    items = [words(("edited", n), 15 + n % 45 if n < 270 else 200) for n in range(300)]
    texts, expected = [], {}
    for n, item in enumerate(items):
        n_dropped = round((len(item) - 4) * (1 - least))
        edited_item = [
            *item[:5],
            *words(("new", n), n_dropped - 4),
            *item[max(n_dropped + 1, 5) :],
        ]
        variant = (item[:-n_dropped], item[n_dropped:], edited_item)[n % 7 % 3]
        tokens = [*words(("before", n), n % 20), *variant, *words(("after", n), n % 11)]
        item_shingles, starts = shingles(item), range(len(tokens))
        similarity = max(
            len(item_shingles & shingles(tokens[i : i + len(item)])) for i in starts
        ) / len(item_shingles)
        texts.append(" ".join(tokens))
        if similarity >= least:
            expected[n, n] = similarity

    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    results = rows_by_doc_id(
        find_leaks(
            make_documents_df(spark, texts),
            benchmark_df,
            DecontaminationConfig(min_similarity=least),
        )
    )
    leaks = {
        (doc_id, leak["item_id"]): leak["similarity"]
        for doc_id in results
        for leak in results[doc_id]["leaks"]
    }
    assert 100 < len(expected) < len(items) and len(leaks) == len(expected)
    assert leaks == pytest.approx(expected)


def test_keeps_edge_case_rows_and_drops_obfuscated_leaks(spark):
    obfuscated_item = "!! ".join(BENCHMARK_ITEMS[3].upper().split())
    long_text = " ".join([*words("long", 150_000), BENCHMARK_ITEMS[2], "end"])
    halves = [
        " ".join(half)
        for half in (BENCHMARK_ITEMS[4].split()[:30], BENCHMARK_ITEMS[4].split()[30:])
    ]
    rows = [obfuscated_item, long_text, *halves, *EDGE_CASE_TEXTS]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id in (2, None)
        for text in (BENCHMARK_ITEMS[0], "a")
    ]
    docs = (
        with_conflicting_columns(make_documents_df(spark, rows))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_df = decontaminate(
        docs,
        make_benchmark_df(
            spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], None, "", "one"]
        ),
    )
    edge_case_ids = [
        doc_id for doc_id, text in enumerate(EDGE_CASE_TEXTS, 4) if text != "one"
    ]
    assert sorted_doc_ids(clean_df) == [2, 2, 3, *edge_case_ids, None]
    assert clean_df.columns == docs.columns


def test_finds_short_items_and_items_without_spaces(spark):
    # These questions and documents are synthetic.
    items = [
        "哪一条河流经这座城市？",
        "この町で一番高い山はどれですか",
        "name three rivers",
        "谁",
        BENCHMARK_ITEMS[3],
    ]
    texts = [
        f"请问「{items[0]}」答案如下",
        f"問題{items[1]}答え",
        "Now NAME three rivers.",
        "他是谁呢",
    ]
    texts += [
        f"«{BENCHMARK_ITEMS[3]}»",
        "哪一条路最近",
        "name three",
        "rivers name three lakes",
    ]
    results = rows_by_doc_id(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
    )
    leaks = {
        (doc_id, leak["item_id"]): leak["similarity"]
        for doc_id in results
        for leak in results[doc_id]["leaks"]
    }
    assert leaks == {(n, n): 1.0 for n in range(5)}


def test_handles_empty_inputs(spark):
    assert sorted_doc_ids(
        decontaminate(
            make_documents_df(spark, BENCHMARK_ITEMS[:2]), make_benchmark_df(spark, [])
        )
    ) == [0, 1]
    assert (
        sorted_doc_ids(
            find_leaks(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_shop, sample_docs
):
    items = [
        row.text.lower()
        for row in read_table(spark, sample_shop, "benchmark").collect()
    ]
    texts = {
        doc_id: doc["text"].lower()
        for doc_id, doc in rows_by_doc_id(sample_docs).items()
    }
    expected_ids = sorted(
        doc_id for doc_id in texts if any(item in texts[doc_id] for item in items)
    )
    assert (
        expected_ids
        and sorted_doc_ids(benchmark_leaks(spark, sample_shop).filter("contaminated"))
        == expected_ids
    )

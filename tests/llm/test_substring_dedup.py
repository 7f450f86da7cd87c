"""Test content-defined chunking against a byte-by-byte reference, and duplicate passage removal."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.substring_dedup import (
    Chunks,
    remove_duplicate_passages,
    compute_gear_hashes,
    find_duplicate_passages,
)

GEAR_TABLE = [
    int(compute_gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
]


def chunk_texts(texts: list[str | None], window_radius: int = 16) -> list[list[bytes]]:
    chunks = Chunks.of(pa.array(texts, pa.string()), window_radius)
    chunk_bytes = [
        chunks.data[start:end].tobytes() for start, end in pairwise(chunks.cuts)
    ]
    return [chunk_bytes[start:end] for start, end in pairwise(chunks.offsets)]


def reference_chunks(text: bytes, window_radius: int) -> list[bytes]:
    hashes, rolling_hash = [], 0
    for byte in text:
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        hashes.append(rolling_hash)
    boundaries = [
        i + 1
        for i in range(window_radius + 15, len(text) - window_radius)
        if hashes[i - 1]
        > hashes[i]
        == min(hashes[i - window_radius : i + window_radius + 1])
    ]
    return [
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if start < end
    ]


@pytest.mark.parametrize("reach", [1, 5, 16])
def test_chunks_are_independent_of_other_texts_in_batch(reach):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n) for n in range(60)),
        "a" * 500,
        "ha " * 200,
        None,
    ]
    expected = [reference_chunks((text or "").encode(), reach) for text in texts]
    assert chunk_texts(texts, reach) == expected


def test_insertion_changes_only_nearby_chunks():
    text = random_text(0, 2000)
    before, after = chunk_texts([text, f"{text[:5000]}inserted{text[5000:]}"])
    assert len(before) > 300 and 1 <= len(set(after) - set(before)) <= 3


def test_removes_only_later_occurrences_of_a_passage(spark):
    sentence = random_text("sentence", 14)
    passages = [random_text(("passage", n), 51) for n in range(100)]
    texts = [
        f"{random_text(n, n % 30)} {passages[n % 100]} {random_text(-n - 1, 20)}\n{sentence}"
        for n in range(300)
    ]
    results = rows_by_doc_id(find_duplicate_passages(make_documents_df(spark, texts)))
    seen_chunks = set()
    for n, (text, chunks) in enumerate(zip(texts, chunk_texts(texts), strict=True)):
        assert results[n]["n_duplicate_chunks"] == len(chunks) - len(
            set(chunks) - seen_chunks
        )
        seen_chunks.update(chunks)
        if n < 100:
            assert (results[n]["text"], results[n]["removed"]) == (text, [])
            continue
        [(start, end)] = [span.values() for span in results[n]["removed"]]
        assert results[n]["text"] == text[:start] + text[end:]
        assert f" {text[start:end].strip()} " in f" {passages[n % 100]} "
        assert end - start > len(passages[n % 100]) / 2


@pytest.mark.parametrize("n_letters", [1, 2, 3])
def test_detects_all_duplicate_passages_over_fifty_short_words(spark, n_letters):
    rng = random.Random(n_letters)
    passages = [
        " ".join("".join(rng.choices("qrstuvwxyz", k=n_letters)) for _ in range(51))
        for _ in range(100)
    ]
    texts = [
        f"{random_text(n, n % 9)} {passages[n % 100]} {random_text(-n, n % 7)}"
        for n in range(300)
    ]
    texts = [text.strip() for text in texts]
    results = rows_by_doc_id(
        find_duplicate_passages(make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]))
    )
    assert [results[n]["text"] for n in range(100)] == texts[:100]
    assert sum(bool(results[n]["removed"]) for n in range(100, 300)) == 200
    for n, text in enumerate(texts[100:], 100):
        [(start, end)] = [span.values() for span in results[n]["removed"]]
        assert results[n]["text"] == text[:start] + text[end:]
        assert f" {text[start:end].strip()} " in f" {passages[n % 100]} "
        assert len(text[start:end].split()) >= 36


@pytest.mark.parametrize("refrain", ["in ", "çà et là ", "buy now, pay later! "])
def test_removes_repeated_phrase_regardless_of_length_and_context(spark, refrain):
    passage = random_text("passage", 60)
    separator = "=" * 100
    texts = [
        f"{random_text(n, 30)} {refrain * (90 + n)}{random_text(-n, 30)} {passage}"
        for n in (1, 2, 3)
    ]
    texts += [
        f"{random_text(n, 30)}\n{separator}\n{random_text(-n, 30)}" for n in (4, 5)
    ]
    results = rows_by_doc_id(find_duplicate_passages(make_documents_df(spark, texts)))
    for doc_id, n in enumerate((1, 2, 3)):
        text = results[doc_id]["text"]
        assert text.startswith(random_text(n, 30)) and random_text(-n, 30) in text
        assert refrain * (50 // len(refrain.split())) not in text
        assert (passage[100:-100] in text) == (doc_id == 0)
    assert results[0]["text"].startswith(f"{random_text(1, 30)} {refrain}")
    assert [results[doc_id]["text"] for doc_id in (3, 4)] == texts[3:]


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_rows_and_mass_duplicates(spark):
    duplicate_text = random_text("copied", 80)
    cjk_text = random_text(0, 200, "漢字文化言語学習").replace(" ", "")
    long_text = random_text("long", 100_000)
    rows = [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 400,
        {"doc_id": None, "text": duplicate_text},
    ]
    rows += [{"doc_id": 500, "text": cjk_text}] * 2 + [
        {"doc_id": 501, "text": f"あ{cjk_text}い"}
    ]
    rows += [{"doc_id": 502, "text": f"{long_text} {long_text}"}]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = remove_duplicate_passages(docs_df)
    *unchanged_rows, (_, deduped_cjk), (_, deduped_long) = to_sorted_rows(
        deduped_df.select("doc_id", "text")
    )
    assert unchanged_rows == [
        *enumerate([*EDGE_CASE_TEXTS, duplicate_text]),
        *[(500, cjk_text)] * 2,
    ]
    assert deduped_cjk[0] + deduped_cjk[-1] == "あい" and len(deduped_cjk) < 80
    assert (
        deduped_long.startswith(long_text) and len(deduped_long) < len(long_text) + 200
    )
    assert deduped_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert find_duplicate_passages(make_documents_df(spark, [])).isEmpty()

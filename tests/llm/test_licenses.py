"""Tests for license scanning, using hand-written cases and brute-force template matching."""

import random
import string

import pytest

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    runs_python,
    with_conflicting_columns,
)
from tillstream.llm.license_templates import LicenseTemplate
from tillstream.llm.licenses import scan_licenses, find_template_matches
from tillstream.workspace import materialize


def test_labels_license_phrases_and_notices(spark):
    texts = [
        "CC BY, cc_by\nand ALL rights... reserved",
        f"{random_text(1, 39)}\n# Licensed under the\n# Apache License (Version 2.0)\n{random_text(2, 30_000)}",
        "Published under the MIT license",
        "Released under the same license",
        "accc by general public licenses and all rights reservedé cc",
        "under the GNU General Public License, version 3",
    ]
    assert_rows_equal(
        to_sorted_rows(scan_licenses(make_documents_df(spark, texts))),
        [
            (0, 8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0),
            (1, 30_047, 0, None, None, "", "apache-2.0", 1.0),
            (2, 5, 0, None, None, "", "mit", 0.8),
            (3, 5, 0, None, None, "", "", 0.0),
            (4, 10, 0, None, None, "", "", 0.0),
            (5, 8, 1, 3, 3, "gpl", "gpl,gpl-3.0", 1.0),
        ],
    )


@pytest.mark.parametrize("percent", [40, 70, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = random.Random(percent)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    notices = [rng.sample(alphabet[:20], size) for size in (1, 2, 3, 5, 7, 10, 10)]
    texts = [
        rng.choices(alphabet, range(1, 27), k=rng.randrange(60)) for _ in range(60)
    ]
    expected = [
        (doc_id, start, template_id, n_common / len(notice))
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text), 10)
        for template_id, notice in enumerate(notices)
        if 100 * (n_common := len({*notice} & {*text[start : start + 20]}))
        >= percent * len(notice)
    ]
    templates = [LicenseTemplate("any", "", " ".join(notice)) for notice in notices]
    matches_df = find_template_matches(
        make_documents_df(spark, map(" ".join, texts)), templates, percent / 100
    )
    assert_rows_equal(
        to_sorted_rows(
            matches_df.select("doc_id", "first_word", "template", "containment")
        ),
        expected,
    )
    assert expected


def test_scans_edge_case_rows_independently(spark):
    rows = [
        {"doc_id": None, "text": text} for text in (*EDGE_CASE_TEXTS, "cc by", "cc by")
    ]
    scanned_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    expected = [
        (0, ""),
        (0, ""),
        (0, ""),
        (1, ""),
        (4, ""),
        (1, ""),
        (2, ""),
        *[(2, "cc-by")] * 2,
    ]
    assert to_sorted_rows(scanned_df.select("n_words", "labels")) == sorted(expected)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_splits_into_blocks_only_texts_with_enough_template_overlap(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tillstream.llm.licenses.materialize", materialize_spy)
    texts = [
        "this is the source of a public license " * 50,
        f"released under {'x ' * 50} the MIT license",
        "released under the MIT license",
        "",
        None,
    ]
    labels = to_sorted_rows(
        scan_licenses(make_documents_df(spark, texts)).select("doc_id", "labels")
    )
    assert labels == [(0, ""), (1, ""), (2, "mit"), (3, ""), (4, "")]
    assert to_sorted_rows(
        materialized_dfs[0].filter("size(blocks) > 0").select("doc_id")
    ) == [(1,), (2,)]


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    alphanumerics = string.ascii_letters + string.digits
    code_points = [*range(256), 0x2028, 0x1F6D2]
    rows = [
        {"doc_id": code_point, "text": f"CC{chr(code_point)}BY"}
        for code_point in code_points
    ]
    expected = [
        (c, 1, "") if c > 127 or chr(c) in alphanumerics else (c, 2, "cc-by")
        for c in code_points
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert to_sorted_rows(scanned_df.select("doc_id", "n_words", "labels")) == expected

    texts = ["LIBRE Été", "libre été", "OK", "O\N{KELVIN SIGN}"]
    scanned_df = scan_licenses(
        make_documents_df(spark, texts), phrases={"libre Été": "fr", "ok": "ok"}
    )
    assert to_sorted_rows(scanned_df.select("doc_id", "labels")) == [
        (0, "fr"),
        (1, ""),
        (2, "ok"),
        (3, ""),
    ]


def test_plan_has_no_python_udfs(sample_docs, monkeypatch):
    monkeypatch.setattr("tillstream.llm.licenses.materialize", lambda df: df)
    assert not runs_python(scan_licenses(sample_docs))

"""Test quality statistics against a Python reference and robust estimates on known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    sorted_doc_ids,
    random_text,
    runs_python,
    with_conflicting_columns,
    words,
)
from tillstream import workspace
from tillstream.llm.quality import evaluate_quality, apply_quality_filter
from tillstream.llm.queries import quality_verdicts, read_table
from tillstream.llm.robust_scatter import chi_square_quantile, robust_estimates

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    all_words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(all_words[i : i + 5]) for i in range(len(all_words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(all_words),
        sum(map(len, all_words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(all_words) < 10 or 100 * len(repeated_positions) > 20 * len(all_words),
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "#é\t",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(0, 60_000) + " a b c d e" * 2,
        "a " * 60_000,
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    expected = [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    assert to_sorted_rows(quality_df.drop("kept", "distance")) == expected
    assert quality_df.filter("base_failed AND (kept OR distance IS NOT NULL)").isEmpty()


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.9999, 6) == pytest.approx(27.856, abs=1e-3)


def test_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    outliers = rng.normal([4, -0.5, 3], 0.6, (2000, 3))
    rows = [("mixed", point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("copies", [7.0, 7.0, 7.0])] * 50
    points_df = spark.createDataFrame(rows, "group string, point array<double>")
    estimates = {
        row.group: row for row in robust_estimates(points_df, [0.01] * 3).collect()
    }
    assert estimates["mixed"].center == pytest.approx([1, 2, 3], abs=0.1)
    estimated_covariance = np.linalg.inv(
        np.reshape(estimates["mixed"].precision, (3, 3))
    )
    assert estimated_covariance == pytest.approx(covariance, rel=0.15, abs=0.05)
    assert estimates["copies"].precision == pytest.approx(
        np.eye(3).ravel() * 1e4, abs=0.01
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_documents_are_scored_against_per_source_baseline(spark):
    def make_table_text(seed: int) -> str:
        return " | ".join(words(seed, 50))

    rows = [{"text": random_text(n, 50), "source": None} for n in range(200)]
    rows += [
        {"text": make_table_text(n), "source": "tables", "lang": None}
        for n in range(60)
    ]
    rows += [{"doc_id": None, "text": random_text(0, 50), "source": "small"}] * 2
    rows += [
        {"doc_id": 0, "text": make_table_text(0), "source": None},
        {"text": random_text(0, 50), "source": "tables", "lang": None},
        {"doc_id": None, "text": random_text(0, 50).upper(), "source": "alone"},
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = apply_quality_filter(docs_df)
    assert sorted_doc_ids(filtered_df) == [*range(260), None, None]
    assert filtered_df.columns == docs_df.columns


def test_mass_duplicates_do_not_bias_baseline(spark):
    junk_text = random_text("junk", 50).upper().replace(" ", " $$ ")
    rows = [*(random_text(n, 50) for n in range(100)), *[junk_text] * 300]
    rows += [{"text": junk_text, "source": "mirror"}] * 100
    assert sorted_doc_ids(apply_quality_filter(make_documents_df(spark, rows))) == list(
        range(100)
    )


def test_rejects_page_with_short_repeated_lines(spark):
    def make_page(seed: int, n_repeats: int) -> str:
        lines = (
            random_text((seed, line), 20) + "\nmore" * n_repeats for line in range(10)
        )
        return "\n".join(lines)

    rows = [
        *(make_page(n, 0) for n in range(100)),
        f"more\n{make_page(100, 0)}\nmore",
        make_page(101, 2),
    ]
    verdicts = rows_by_doc_id(evaluate_quality(make_documents_df(spark, rows)))
    assert not verdicts[101]["base_failed"]
    assert [n for n in verdicts if not verdicts[n]["kept"]] == [101]


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_verdicts_match_labels_without_python_udfs(spark, sample_shop, monkeypatch):
    intermediate_dfs = []
    original_write = workspace._write_scratch
    monkeypatch.setattr(
        workspace,
        "_write_scratch",
        lambda df, **kwargs: intermediate_dfs.append(df)
        or original_write(df, **kwargs),
    )
    result_df = quality_verdicts(spark, sample_shop)
    verdicts = rows_by_doc_id(result_df)
    labels = rows_by_doc_id(read_table(spark, sample_shop, "labels"))
    scored_ids = [n for n in labels if not verdicts[n]["base_failed"]]
    assert (
        np.mean([verdicts[n]["kept"] == labels[n]["quality"] for n in scored_ids])
        >= 0.99
    )
    assert not any(map(runs_python, [*intermediate_dfs, result_df]))

"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillstream.workspace import materialize

ITEM = random_text("item", 30)
PASSAGE = random_text("passage", 70)


def write_benchmark(directory) -> str:
    items = pa.table({"item_id": [0, 1], "text": [ITEM, None]})
    pq.write_table(items, directory / "benchmark.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [random_text(n, 120) for n in range(60)] + [
        random_text("very long", 50_000)
    ]
    injected_texts = {
        100: random_text("junk", 120).replace(" ", "### "),
        101: clean_texts[0],
        102: f"{clean_texts[1]} end",
        103: f"{random_text('first', 90)} {PASSAGE}",
        104: f"{PASSAGE} {random_text('second', 90)}",
        105: f"{random_text('leak', 90)} {ITEM}",
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [
        *clean_texts,
        *({"doc_id": n, "text": text} for n, text in injected_texts.items()),
    ]
    rows += [
        {
            "doc_id": None,
            "text": random_text("nameless", 120),
            "lang": None,
            "source": None,
        }
    ] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    stage_outputs = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, write_benchmark(tmp_path)))
        stage_outputs.append(rows_by_doc_id(docs_df))

    valid_ids = {*range(len(clean_texts)), None, 103, 104}
    id_diffs = [set(output) ^ valid_ids for output in stage_outputs]
    assert id_diffs == [{101, 102, 105}, {105}, {105}, set(), set()]
    assert [
        stage_outputs[-1][n]["text"] for n in range(len(clean_texts))
    ] == clean_texts
    assert (
        PASSAGE in stage_outputs[-1][103]["text"]
        and PASSAGE[150:300] not in stage_outputs[-1][104]["text"]
    )
    assert len(valid_ids) < docs_df.count() <= 2 * len(valid_ids)


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    mixed_df = corpus_pipeline.run(spark, write_benchmark(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [*DOCUMENTS_SCHEMA.names, "epoch"]

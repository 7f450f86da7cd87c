"""Tests for small-file compaction of date-partitioned tables under crashes, replays and restarts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import tapes
from tests.comparing import to_sorted_rows
from tillstream.cli import main
from tillstream.config import Deployment
from tillstream.sinks.daily import DailyTable
from tillstream.sinks.folders import FolderTable

SCHEMA = "seq bigint, ts timestamp, user_id string"
SECONDS_PER_DAY = 86_400


def write_events(table: DailyTable, load_id: str, days: list[int]) -> None:
    events = [
        (day * SECONDS_PER_DAY + i, tapes.visit_event(load_id))
        for i, day in enumerate(days)
    ]
    table.write(tapes.events(table.spark, events).coalesce(1), load_id)


def read_events(table: DailyTable) -> list[tuple]:
    return to_sorted_rows(table.read(SCHEMA).drop("file"))


def count_files_by_day(table_dir: Path) -> dict[int, int]:
    return Counter(int(file.parent.name[-2:]) - 1 for file in table_dir.rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path) -> DailyTable:
    table = DailyTable(spark, str(tmp_path))
    write_events(table, "a", [0, 1, 1])
    write_events(table, "b", [1, 2])
    return table


def test_compacts_only_fragmented_partitions_and_ignores_replays(table, tmp_path):
    rows_before = read_events(table)
    untouched_files = set(tmp_path.rglob("*-0[13]/part-*"))
    assert table.compact() == []
    write_events(table, "b", [1, 2])
    assert read_events(table) == rows_before and count_files_by_day(tmp_path) == {
        0: 1,
        1: 1,
        2: 1,
    }
    assert len(untouched_files) == 2 and all(file.exists() for file in untouched_files)

    write_events(table, "c", [1])
    assert table.compact() == []
    assert len(read_events(table)) == 6 and count_files_by_day(tmp_path) == {
        0: 1,
        1: 1,
        2: 1,
    }
    compacted_paths = set(tmp_path.rglob("*"))
    assert table.compact() == [] and set(tmp_path.rglob("*")) == compacted_paths


@pytest.mark.parametrize(
    "is_marked", [False, True], ids=["before its marker", "after its marker"]
)
def test_interrupted_compaction_preserves_rows(table, tmp_path, monkeypatch, is_marked):
    def write_and_crash(folder_table, df, load, **options):
        original_write(folder_table, df, load, **options)
        if not is_marked:
            next(tmp_path.glob(f"load={load}/*/_SUCCESS")).unlink()
        raise InterruptedError

    rows_before = read_events(table)
    original_write = FolderTable.write
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "write", write_and_crash)
        table.compact()
    assert read_events(table) == rows_before
    assert table.compact() == [] and read_events(table) == rows_before
    assert table.read(SCHEMA).select("file").distinct().count() == 3


def test_large_partition_is_split_into_bounded_files(table):
    write_events(table, "c", [5] * 450)
    table.compact(file_rows=100)
    counts_df = table.read(SCHEMA).filter(col("user_id") == "c").groupBy("file").count()
    row_counts = [n_rows for _, n_rows in to_sorted_rows(counts_df)]
    assert sum(row_counts) == 450 and len(row_counts) <= 5 and max(row_counts) <= 200


def test_compact_command_lists_but_keeps_directories_from_other_runs(
    table, tmp_path, capsys
):
    rows_before = read_events(table)
    main(["compact", "--table", str(tmp_path), "--file-rows", "10"])
    listed = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [(path.name, path.exists()) for path in listed] == [
        ("event_date=2024-01-02", True)
    ] * 2
    assert read_events(table) == rows_before


def test_by_day_option_creates_date_partitioned_sink(spark, tmp_path):
    config = tmp_path / "settings.toml"
    config.write_text(
        f'outputs.events = {{ folder = "{tmp_path}/events", by_day = true }}'
    )
    assert isinstance(Deployment(spark, str(config)).sink("events"), DailyTable)

"""Tests that intermediate tables use the shared checkpoint directory and do not accumulate."""

from types import SimpleNamespace

import pytest

from tillstream import files
from tillstream.session import settings
from tillstream.workspace import materialize, scratch_scope, get_checkpoint_dir


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert df.inputFiles() and all(checkpoint_dir in path for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_dir(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "5", "spark.tillstream.unset": "1"}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]

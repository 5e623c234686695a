"""Tests for tables with atomic commits."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farewatch import cli, session
from farewatch.schemas import DATE, INT, struct_of
from farewatch.sources.journal import ConcurrentWriteError, CommitLog
from farewatch.sources.price_table import PriceTable
from farewatch.sources.revised_table import MergeOnReadTable
from tests.builders import day, loaded
from tests.support import frame, to_sorted_tuples, write_tables


@pytest.fixture
def prices(spark):
    """Return a factory for DataFrames with one price row per day offset, also used as its id."""
    return lambda *days: frame(
        spark, "price_history", [loaded(n, fetch_date=day(n)) for n in days]
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_create_is_idempotent(spark, tmp_path, prices):
    table = PriceTable(spark, str(tmp_path))
    table.create()
    assert table.exists and table.read().collect() == []
    table.append(prices(1))
    PriceTable(spark, str(tmp_path)).create()
    assert collect_sorted_ids(PriceTable(spark, str(tmp_path)).read()) == [1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, prices):
    table = PriceTable(spark, str(tmp_path))
    table.append(prices(1))
    failing_df = prices(2, 3).filter(
        F.assert_true(F.col("id") < 3, F.lit("made-up fault")).isNull()
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(failing_df)
    assert collect_sorted_ids(PriceTable(spark, str(tmp_path)).read()) == [1]


def test_reads_are_snapshot_isolated(spark, tmp_path, prices):
    table = PriceTable(spark, str(tmp_path))
    table.append(prices(1))
    snapshot_df = table.read()
    table.replace(prices(2))
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(table.read())) == (
        [1],
        [2],
    )


def test_unused_folders_lists_only_overwritten_partitions(spark, tmp_path, prices):
    table = PriceTable(spark, str(tmp_path))
    table.append(prices(1, 2))
    assert table.unused_folders() == []
    table.replace(prices(2), [str(day(2))])
    [unused_folder] = table.unused_folders()
    assert unused_folder.endswith(str(day(2)))
    assert not any(unused_folder in path for path in table.read().inputFiles())


def test_concurrent_write_fails_without_committing(spark, tmp_path, prices):
    first_writer, second_writer = (PriceTable(spark, str(tmp_path)) for _ in range(2))
    first_writer.append(prices(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(prices(2))
    assert collect_sorted_ids(PriceTable(spark, str(tmp_path)).read()) == [1]


def test_read_by_date_prunes_partitions(spark, tmp_path, prices):
    table = PriceTable(spark, str(tmp_path))
    table.append(prices(1, 2, 3))
    input_files = table.read([str(day(2))]).inputFiles()
    assert {Path(path).parent.name for path in input_files} == {f"period={day(2)}"}


def test_writing_to_copy_does_not_modify_source(spark, tmp_path, prices):
    write_tables(
        tmp_path, price_history=[loaded(10 * n, fetch_date=day(n)) for n in (1, 2)]
    )
    source = tmp_path / "price_history.parquet"
    original_bytes = source.read_bytes()
    copy = PriceTable.copy_of(spark, str(source), str(tmp_path / "copy"))
    assert copy.last_id == 20
    copy.replace(prices(2, 3), [str(day(2))])
    assert collect_sorted_ids(PriceTable(spark, str(tmp_path / "copy")).read()) == [
        2,
        3,
        10,
    ]
    assert source.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        PriceTable.copy_of(spark, str(source), str(tmp_path / "copy"))


def test_compaction_merges_partition_files_and_preserves_rows(spark, tmp_path, prices):
    write_tables(tmp_path, price_history=[loaded(10, fetch_date=day(1))])
    root = str(tmp_path / "copy")
    table = PriceTable.copy_of(spark, str(tmp_path / "price_history.parquet"), root)
    table.append(prices(1, 2))
    table.append(prices(1))
    cli.main(["compact", "--table", root])

    compacted = PriceTable(spark, root)
    assert (collect_sorted_ids(compacted.read()), compacted.last_id) == (
        [1, 1, 2, 10],
        10,
    )
    assert len(compacted.read([str(day(1))]).inputFiles()) == 1
    assert compacted.folders[str(day(2))] == table.folders[str(day(2))]
    assert compacted.compact() == []


def test_commit_log_requires_only_latest_entry(spark, tmp_path):
    for name in (
        "0000000009.json",
        "0000000012.json",
        "0000000010.json",
        "9.json",
        "_draft-1",
    ):
        (tmp_path / name).write_text(f'{{"name": "{name}"}}')
    commit_log = CommitLog(spark, str(tmp_path))
    assert (commit_log.number, commit_log.entry) == (12, {"name": "0000000012.json"})


def test_merge_on_read_table_upserts_by_key_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("farewatch.sources.table.MOST_STREAM_WRITES", 2)
    schema = struct_of(key=INT, day=DATE, value=INT)
    table = MergeOnReadTable(spark, str(tmp_path), schema, ["key"], "day")
    batches = [
        [(1, day(0), 0), (None, day(0), 0), (3, day(40), 0)],
        [(1, day(0), 1)],
        [(None, day(0), 2)],
    ]
    for batch_id, rows in enumerate(batches):
        table.revise(spark.createDataFrame(rows, schema), batch_id)
    table.revise(spark.createDataFrame([(1, day(0), 99)], schema), 1)
    assert to_sorted_tuples(table.current(), "key", "value") == [
        (1, 1),
        (3, 0),
        (None, 2),
    ]
    lookup_df = spark.createDataFrame(
        [(None, day(0), 9), (3, day(40), 9), (4, day(40), 9)], schema
    )
    assert to_sorted_tuples(table.current_of(lookup_df), "key", "value") == [
        (3, 0),
        (None, 2),
    ]
    assert table.read().count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = session.materialize(spark.range(1).coalesce(1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))

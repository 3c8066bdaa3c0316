"""Tests that stored tables expose only committed writes and intermediate files go to the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tests.support.faults import stop_while_writing
from tripstats.operators.merge import insert_new, upsert_latest
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize, shared_folder


def ids(df):
    return sorted(row.id for row in df.collect())


def test_readers_see_a_snapshot_of_committed_writes(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    snapshot_df = table.read()
    with stop_while_writing(table.path):
        table.replace(spark.range(100))
    assert ids(StoredTable(spark, table.path).read()) == [0, 1, 5]
    assert (
        table.superseded(),
        [Path(path).name[:6] for path in table.superseded(idle=True)],
    ) == ([], ["000003"])
    table.replace(spark.range(7, 8))
    assert (ids(table.read()), ids(snapshot_df)) == ([7], [0, 1, 5])
    assert [Path(path).name[:6] for path in table.superseded()] == [
        "000001",
        "000001",
        "000002",
        "000002",
        "000003",
    ]


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), spark.range(0).schema, expr("concat('rest: ', id % 2)")
    )
    assert ids(table.read()) == []
    table.replace(spark.range(4))
    table.append(spark.range(4, 6))
    table.replace_partitions(spark.range(9, 10))
    assert ids(StoredTable(spark, table.path).read()) == [0, 2, 4, 9]
    assert ids(table.read(table.partitions_of(spark.range(1)))) == [0, 2, 4]
    superseded_files = {
        file
        for folder in table.superseded()
        for file in Path(folder).rglob("*.parquet")
    }
    assert len(superseded_files) + len(table.read().inputFiles()) == len(
        list(tmp_path.rglob("*.parquet"))
    )
    assert superseded_files and all(
        file.parent.name.endswith("1") for file in superseded_files
    )


def test_upsert_writes_only_new_or_updated_rows_and_compacts_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripstats.storage.table.WRITES_BEFORE_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path))

    def upsert(start, stop, version):
        upsert_latest(
            table,
            spark.range(start, stop).withColumn("turn", lit(version)),
            ["id"],
            ["turn"],
        )
        return [
            spark.read.parquet(f"{tmp_path}/{write}").count()
            for write in table.live_writes()
        ]

    assert upsert(0, 1000, 5) == [1000]
    assert (
        upsert(998, 1001, 6) == upsert(998, 1001, 6) == upsert(0, 1001, 4) == [1000, 3]
    )
    assert dict(
        StoredTable(spark, table.path).read().groupBy("turn").count().collect()
    ) == {5: 998, 6: 3}
    assert upsert(0, 1, 7) == [1001]


def test_compaction_skips_base_write_until_upserts_exceed_its_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripstats.storage.table.WRITES_BEFORE_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path))

    def upsert(start, stop, version):
        upsert_latest(
            table,
            spark.range(start, stop).withColumn("turn", lit(version)),
            ["id"],
            ["turn"],
        )
        return [
            spark.read.parquet(f"{tmp_path}/{write}").count()
            for write in table.live_writes()
        ]

    assert upsert(0, 50_000, 1) == [50_000]
    assert [upsert(0, 3, 2), upsert(1, 4, 3), upsert(3, 5, 4)] == [
        [50_000, 3],
        [50_000, 4],
        [50_000, 5],
    ]
    version_counts_df = StoredTable(spark, table.path).read().groupBy("turn").count()
    assert dict(version_counts_df.collect()) == {1: 49_995, 2: 1, 3: 2, 4: 2}
    superseded_writes = {
        Path(path).name.partition(".")[0] for path in table.superseded()
    }
    assert superseded_writes == {"000002", "000003", "000002-000004", "000005"}
    assert upsert(40_000, 120_000, 5) == [120_000]


def test_failed_or_successful_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    for batch_df in (spark.range(10, 50_000), spark.range(2), spark.range(1, 3)):
        table.append(batch_df)
    with stop_while_writing(table.path):
        table.merge_latest_writes()
    assert (
        ids(table.appended_since(1))
        == ids(table.read().filter("id < 10"))
        == [0, 1, 1, 2]
    )
    table.merge_latest_writes()
    table.append(spark.range(5, 6))
    assert (len(table.live_writes()), ids(table.read().filter("id < 10"))) == (
        3,
        [0, 1, 1, 2, 5],
    )
    assert (table.appended_since(2), ids(table.appended_since(4))) == (None, [5])


def test_compaction_does_not_restore_replaced_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=expr("string(id % 2)"))
    table.replace(spark.range(50_000))
    table.replace_partitions(spark.range(1, 2))
    table.append(spark.range(3, 4))
    StoredTable(spark, table.path).merge_latest_writes()
    assert ids(table.read().filter("id % 2 = 1")) == [1, 3]


def test_inserts_compact_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tripstats.storage.table.WRITES_BEFORE_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path), partition_by=expr("string(id % 2)"))
    for batch_df in (spark.range(2), spark.range(0, 4, 2), spark.range(0, 6, 2)):
        insert_new(table, batch_df, ["id"])
    assert ids(table.read()) == [0, 1, 2, 4]
    assert all(".patch." in file for file in table.read({"0"}).inputFiles())
    assert all("000001.append" in file for file in table.read({"1"}).inputFiles())


def test_scratch_context_deletes_only_its_own_intermediate_results(spark):
    def get_directory(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = materialize(spark.range(1))
    with Scratch():
        with Scratch() as inner:
            temp_dir = get_directory(materialize(spark.range(2)))
            retained_dir = get_directory(inner.keep(spark.range(3)))
            inner.release(materialize(unscoped_df))
        assert retained_dir.exists() and not temp_dir.exists()
    assert get_directory(unscoped_df).exists() and not retained_dir.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(make_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn"))

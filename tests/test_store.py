"""Tests for versioned table storage and the shared working folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from doseledger.jobs.id_ranges import RangePartitionedTable
from doseledger.settings import MAX_PUSHDOWN_KEYS, RANGE_ROWS
from doseledger.sources import store
from doseledger.sources.keyed_reads import read_rows_by_keys
from doseledger.sources.store import StoredTable
from doseledger.sources.workspace import resolve_output_folder, get_shared_folder
from tests.builders import rows
from tests.sessions import measuring, create_session, stopping_while_writing, unreadable


@pytest.fixture
def frame(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key string, value int"
    ).coalesce(1)


def test_read_fails_without_committed_version(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    with stopping_while_writing("table"):
        table.replace(frame(("a", 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_interrupted_write_is_invisible_and_does_not_block_next_write(
    spark, frame, tmp_path
):
    table = StoredTable(spark, tmp_path / "table")
    table.append(frame(("a", 1)))
    with stopping_while_writing("table"):
        table.append(frame(("lost", 2)))
    table.append(frame(("b", 3)))
    assert rows(table.read()) == [("a", 1), ("b", 3)]


def test_replace_preserves_existing_files_and_reader_snapshots(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, tmp_path)
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.replace(frame(("b", 2)))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("b", 2)])
    assert files_before < set(tmp_path.rglob("*"))


def test_upsert_replaces_all_rows_for_key_and_is_readable_by_path(
    spark, frame, tmp_path
):
    table = StoredTable(spark, tmp_path, key=["key"])
    table.replace(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        frame(("a", 6), ("d", 7), ("d", 7)),
        dropped_keys=frame(("a", 0), ("b", 0), ("c", 0)),
    )
    table.upsert(frame(("c", 8)))
    assert rows(StoredTable(spark, tmp_path).read()) == [
        (None, 5),
        ("a", 6),
        ("c", 8),
        ("d", 7),
        ("d", 7),
    ]


def test_parts_are_compacted_into_full_version(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    table = StoredTable(spark, tmp_path, key=["key"])
    for value, key in enumerate("aba"):
        table.upsert(frame((key, value)))
    assert [rows(spark.read.parquet(folder)) for folder in table.folders()] == [
        [("a", 0), ("b", 1)],
        [("a", 2)],
    ]
    assert rows(table.read()) == [("a", 2), ("b", 1)]


def test_compaction_by_path_preserves_key_format_and_partitioning(
    spark, frame, tmp_path
):
    StoredTable(
        spark, tmp_path, ["key"], file_format="json", partition_by="key"
    ).upsert(frame(("a", 1), ("b", 2)))
    table = StoredTable(spark, tmp_path)
    table.compact()
    assert {
        file.parent.name for file in Path(*table.folders()).glob("*/part-*.json")
    } == {"key=a", "key=b"}
    table.upsert(frame(("a", 3)), dropped_keys=frame(("b", 0)))
    assert rows(table.read()) == [("a", 3)]
    with pytest.raises(ValueError, match="has a key"):
        table.append(frame(("a", 4)))


def test_only_partitions_with_too_many_parts_are_compacted(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    table = StoredTable(spark, tmp_path, partition_by="key")
    table.append(frame(("quiet", 0), ("a/b", 0)))
    for value in range(1, 6):
        table.append(frame(("a/b", value)))
    hot_partition_df = table.read(table.partitions_of(frame(("a/b", 0))))
    assert (
        rows(hot_partition_df) == [("a/b", value) for value in range(6)]
        and len(hot_partition_df.inputFiles()) <= 3
    )
    assert len(list(tmp_path.glob("*/key=quiet"))) == 1 and table.read().count() == 7


def test_append_with_same_label_replaces_previous_part(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    table = StoredTable(spark, tmp_path)
    for value, label in enumerate("aabbbc"):
        table.append(frame((label, value)), label)
    assert rows(table.read()) == [("a", 1), ("b", 4), ("c", 5)]


def test_partitioned_table_preserves_schema_with_or_without_rows(
    spark, frame, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by="key")
    table.append(frame())
    assert table.read().dtypes == frame().dtypes
    table.append(frame(("007", 1), (None, 2)))
    assert rows(table.read()) == [(None, 2), ("007", 1)]


@pytest.mark.parametrize("key", ["id * 7919 % 1000003 - 500", "md5(string(id))"])
def test_sparse_key_lookup_reads_at_most_one_page_per_key(spark, tmp_path, key):
    table = StoredTable(spark, tmp_path, sort_by="key")
    source_df = spark.range(400_000).withColumn("key", expr(key))
    table.replace(source_df)
    keys_df = spark.createDataFrame(source_df.filter("id % 800 = 0").toArrow())
    with measuring(spark) as metrics:
        matched_df = read_rows_by_keys(table, keys_df, "key")
    assert rows(matched_df) == rows(keys_df)
    assert 0 < metrics["read"] <= 500 * store.PAGE_ROWS


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_key_lookup_reflects_upserts_and_handles_special_characters(
    spark, frame, tmp_path, pushed_keys
):
    special_keys = ["it's", "\\", "", "${env:HOME}", "größer 😀"]
    table = StoredTable(
        create_session(spark, {MAX_PUSHDOWN_KEYS.key: pushed_keys}),
        tmp_path,
        key=["key"],
        sort_by="key",
    )
    table.replace(
        frame(
            ("a", 1), ("b", 2), ("c", 3), (None, 4), *((key, 5) for key in special_keys)
        )
    )
    table.upsert(frame(("a", 6)), dropped_keys=frame(("b", 0)))
    keys_df = frame(
        *((key, 0) for key in ["a", "a", "b", "unknown", None, *special_keys])
    )
    assert rows(read_rows_by_keys(table, keys_df, "key")) == sorted(
        [("a", 6), *((key, 5) for key in special_keys)]
    )
    assert rows(read_rows_by_keys(table, frame(), "key")) == []


def test_merge_skips_unaffected_partitions_and_splits_oversized_partition(
    spark, tmp_path
):
    def make_changes(ids, change_id):
        return session.createDataFrame(
            [(row_id, "new", change_id) for row_id in ids],
            "id long, note string, change_id long",
        )

    def list_parquet_files(partitions):
        return {
            file
            for (folder,) in partitions.values()
            for file in Path(folder).glob("*.parquet")
        }

    session = create_session(spark, {RANGE_ROWS.key: 1})
    table = RangePartitionedTable(session, str(tmp_path), "id")
    table.start(
        session.range(-10_000, 10_000).selectExpr("id * id * id AS id", "'old' AS note")
    )
    before = table.partitions()
    lower_bounds = sorted(before, key=int)
    unaffected = {name: before[name] for name in lower_bounds[1:-1]}
    with unreadable(list_parquet_files(unaffected)):
        table.merge(
            make_changes([-(2**63), -(10**12), *range(10**13, 10**13 + 9000)], 2)
        )
    after = table.partitions()
    assert (
        len(unaffected) >= 4
        and unaffected.items() <= after.items()
        and len(after) >= len(before) + 2
    )
    assert rows(table.read().groupBy("note", "last_change_id").count()) == [
        ("new", 2, 9002),
        ("old", None, 19_999),
    ]
    table.merge(make_changes([-(10**12)], 1))
    assert table.partitions() == after


def test_output_folder_defaults_to_unique_path_in_shared_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and Path(first).parent == Path(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"

"""Tests that a range-partitioned table returns the same rows whether changes are pending deltas or compacted."""

import pyarrow as pa
import pytest

from doseledger.jobs.id_ranges import RangePartitionedTable
from doseledger.settings import (
    BROADCAST_ROWS,
    COMPACTION_PERCENT,
    HOT_KEY_ROWS,
    RANGE_ROWS,
)
from tests.builders import rows
from tests.sessions import measuring, create_session, stopping_while_writing


@pytest.fixture
def table(spark, tmp_path):
    session = create_session(
        spark,
        {
            RANGE_ROWS.key: 100,
            COMPACTION_PERCENT.key: 10,
            "spark.sql.shuffle.partitions": 2,
        },
    )
    return RangePartitionedTable(session, str(tmp_path), "id")


def merge(table, ids, change_id):
    """Upsert one row per id, using ``change_id`` as its value."""
    values = [change_id] * len(ids)
    table.merge(
        table.spark.createDataFrame(
            pa.table({"id": ids, "value": values, "change_id": values})
        )
    )


def test_sparse_changes_write_only_deltas_until_compaction_threshold(table):
    table.start(table.spark.range(500).selectExpr("id", "0L AS value"))
    sparse_ids = range(0, 500, 50)
    new_ids = range(500, 900)
    before = table.partitions()
    assert len(before) > 2

    with measuring(table.spark) as metrics:
        merge(table, sparse_ids, 2)
    assert metrics["written"] == len(sparse_ids)
    assert metrics["read"] < 250

    # The older change to id 0 must not override the newer one, which is not yet compacted.
    merge(table, [0, *new_ids], 1)
    after = table.partitions()
    assert [name for name in before if after[name][0] != before[name][0]] == [
        max(before, key=int)
    ]
    assert len(after) > len(before)
    change_ids = dict.fromkeys(sparse_ids, 2) | dict.fromkeys(new_ids, 1)
    assert sorted(rows(table.read())) == [
        (i, change_ids.get(i, 0), change_ids.get(i)) for i in range(900)
    ]


def test_deltas_accumulate_across_merges_and_survive_failed_compaction(table, tmp_path):
    table.start(table.spark.range(0).selectExpr("id", "0L AS value"))
    with stopping_while_writing(tmp_path.name, after_writes=1):
        merge(table, range(20), 1)
    assert sorted(rows(table.read())) == [(i, 1, 1) for i in range(20)]

    for change_id, expected_dir_count in ((2, 2), (3, 1)):
        merge(table, range(6), change_id)
        assert list(map(len, table.partitions().values())) == [expected_dir_count]
    assert sorted(rows(table.read())) == [
        (i, 3, 3) if i < 6 else (i, 1, 1) for i in range(20)
    ]


def test_initial_load_and_merge_each_shuffle_table_once(spark, tmp_path):
    session = create_session(
        spark, {BROADCAST_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    table = RangePartitionedTable(session, str(tmp_path), "id")
    num_rows = 60_000
    sparse_ids = range(0, 60_000, 100)
    with measuring(session) as load_metrics:
        table.start(
            session.range(num_rows)
            .union(session.range(50))
            .selectExpr("id", "0L AS value")
        )
    with measuring(session) as merge_metrics:
        merge(table, sparse_ids, 1)
    assert (
        num_rows <= load_metrics["shuffled"] < 1.1 * num_rows
        and num_rows <= merge_metrics["shuffled"] < 1.1 * num_rows
    )
    assert sorted(rows(table.read())) == [
        (i, 1, 1) if i in sparse_ids else (i, 0, None) for i in range(num_rows)
    ]
    assert (
        len(list(tmp_path.glob("version=2/*/*.parquet"))) == len(table.partitions()) > 2
    )


def test_hot_key_duplicates_are_not_shuffled_to_one_task(spark, tmp_path):
    session = create_session(spark, {HOT_KEY_ROWS.key: 10_000})
    table = RangePartitionedTable(session, str(tmp_path), "id")
    with measuring(session) as metrics:
        table.start(session.range(50_000).selectExpr("least(id, 99) AS id"))
    assert metrics["shuffled"] < 1000
    assert sorted(rows(table.read())) == [(i, None) for i in range(100)]

"""Tests that tables with high row counts are not broadcast, regardless of file size."""

from pyspark.sql.functions import col, lit

from doseledger.operators.changes import get_unapplied_changes
from doseledger.operators.lookups import lookup_join
from doseledger.settings import BROADCAST_ROWS
from doseledger.sources.store import StoredTable
from tests.builders import rows
from tests.sessions import recording_plans, create_session


def collect_and_detect_broadcast(df):
    with recording_plans(df.sparkSession) as plans:
        sorted_rows = sorted(rows(df))
    assert plans
    return sorted_rows, any("BroadcastExchange" in plan for plan in plans)


def test_upserted_keys_are_broadcast_only_within_row_limit(spark, tmp_path):
    session = create_session(spark, {BROADCAST_ROWS.key: 50})
    table = StoredTable(session, tmp_path, key=["id"])
    table.replace(session.range(200).withColumn("value", lit(0)))
    table.upsert(session.range(20).withColumn("value", lit(1)))
    assert collect_and_detect_broadcast(table.read()) == (
        [(i, int(i < 20)) for i in range(200)],
        True,
    )

    table.upsert(
        session.range(10, 100).withColumn("value", lit(2)),
        dropped_keys=session.range(150, 200),
    )
    expected = list(enumerate([1] * 10 + [2] * 90 + [0] * 50))
    assert collect_and_detect_broadcast(table.read()) == (expected, False)
    assert collect_and_detect_broadcast(table.read(where=col("id") >= 5)) == (
        expected[5:],
        False,
    )


def test_lookup_over_row_limit_is_not_broadcast(spark):
    session = create_session(spark, {BROADCAST_ROWS.key: 50})
    assert collect_and_detect_broadcast(
        lookup_join(session.range(101), session.range(100), "id", "anti")
    ) == ([(100,)], False)


def test_applied_changes_are_not_broadcast(spark):
    changes_df = spark.range(3).withColumn("change_id", col("id"))
    stored_df = spark.range(3).withColumn("last_change_id", lit(1))
    assert collect_and_detect_broadcast(
        get_unapplied_changes(changes_df, stored_df, "id")
    ) == ([(2, 2)], False)

"""Derive vaccine events and daily counts from the observation stream.

A record can be resent at any time, so deduplication must track every ID. This uses the stored tables
rather than streaming state: ``dropDuplicates`` shuffles all duplicates of a record to one task, and
would store every ID a second time. Duplicates share a recorded date, so the tables are partitioned by
recorded month, and each batch reads only its own partitions and is compared only against its own dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from doseledger.functions.dates import month_start, utc_date
from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import materialize_lookup
from doseledger.plans.doses.events import classify_records
from doseledger.plans.schedule import build_series_code_index
from doseledger.plans.snapshot import Snapshot, to_live_records
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.schemas import RECORD_COLUMNS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Folders
from doseledger.sources.workspace import resolve_output_folder
from doseledger.streaming.feeds import (
    create_empty_batch,
    pin_as_of_date,
    read_feed,
    run_stream,
)

IDENTITY_COLUMNS = ("observation_id", "recorded_at", "recorded_date", "month")
ACTIVITY_KEY = ["recorded_date", "vaccine_name", "event_type"]


def stream_vaccine_events(
    spark: SparkSession,
    source: Folders,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the ``vaccine_events`` for each incoming observation exactly once, and return all stored events.

    Events are written to the ``streamed_vaccine_events`` table with their ``observation_id`` and
    ``recorded_at``. The patient register, code lookup and schedule are fixed when the job starts.
    ``as_of`` is pinned on the first run; a different date requires a new output folder.
    """
    snapshot = Snapshot(spark, source, as_of)
    code_index = snapshot.schedule.dose_index()
    records = _read_vaccine_feed(spark, source, code_index)
    events = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/streamed_vaccine_events",
        partition_by="month",
    )
    pin_as_of_date(events, as_of)

    def append_events(batch: DataFrame) -> None:
        # Substitute the batch for the observation table so that hot patient keys are detected in the batch only.
        batch_snapshot = snapshot.replacing(observation=batch)
        events.append(
            classify_records(
                batch_snapshot,
                _filter_new_records(batch, events),
                code_index,
                IDENTITY_COLUMNS,
            )
        )

    run_stream(records, append_events, f"{events.path}_checkpoint")
    if not events.exists():
        append_events(create_empty_batch(records))
    return events.read().drop("recorded_date", "month")


def stream_daily_activity(
    spark: SparkSession, source: Folders, output_dir: Folder | None = None
) -> DataFrame:
    """Update the ``daily_activity`` table: record counts per UTC recorded date, vaccine and event type.

    Records for all patients are counted, and wrong-product lists are ignored. ``backdated`` counts records
    whose event date precedes their recorded date. Each batch appends its new records to
    ``daily_activity_records`` and recomputes the counts for the affected dates from that table.
    """
    folder = resolve_output_folder(spark, output_dir)
    schedule = Snapshot(spark, source).schedule
    rules_without_wrong_products = schedule.table.withColumn(
        "incompatible_cluster_ids", lit("")
    )
    code_index = materialize_lookup(
        build_series_code_index(rules_without_wrong_products, schedule.known_codes)
    )
    records = _read_vaccine_feed(spark, source, code_index).drop(
        "patient_id", "recorded_at"
    )

    seen_records = StoredTable(
        spark, f"{folder}/daily_activity_records", partition_by="month"
    )
    activity = StoredTable(spark, f"{folder}/daily_activity", ACTIVITY_KEY)
    activity.create_if_missing(_count_activity(records, code_index).schema)

    def update_counts(batch: DataFrame) -> None:
        seen_records.append(_filter_new_records(batch, seen_records))
        activity.upsert(
            _count_activity(
                _read_stored_rows_for_batch_dates(batch, seen_records), code_index
            )
        )

    run_stream(records, update_counts, f"{activity.path}_checkpoint")
    return activity.read()


def _read_vaccine_feed(
    spark: SparkSession, source: Folders, code_index: DataFrame
) -> DataFrame:
    """Stream the live records whose code is in ``code_index``, adding their UTC recorded date and month."""
    feed = to_live_records(
        read_feed(spark, source, "observation", [*RECORD_COLUMNS, "recorded_at"])
    )
    day = utc_date("recorded_at")
    return hashed_join(feed, code_index, "code", "semi").withColumns(
        {"recorded_date": day, "month": month_start(day)}
    )


def _read_stored_rows_for_batch_dates(
    batch: DataFrame, table: StoredTable
) -> DataFrame:
    """Read the rows of ``table`` whose recorded date appears in ``batch``."""
    batch_dates = materialize_lookup(batch.select("recorded_date", "month").distinct())
    return table.read(table.partitions_of(batch_dates)).join(
        batch_dates, "recorded_date", "semi"
    )


def _filter_new_records(batch: DataFrame, table: StoredTable) -> DataFrame:
    records = batch.distinct()
    return (
        records.join(
            _read_stored_rows_for_batch_dates(batch, table), "observation_id", "anti"
        )
        if table.exists()
        else records
    )


def _count_activity(records: DataFrame, code_index: DataFrame) -> DataFrame:
    return (
        hashed_join(records, code_index, "code")
        .groupBy(ACTIVITY_KEY)
        .agg(
            count("*").alias("records"),
            count_if(col("event_date") < col("recorded_date")).alias("backdated"),
            count_if(isnull("event_date")).alias("undated"),
        )
    )

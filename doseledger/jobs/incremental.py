"""Incrementally update a stored report, recomputing only the patients affected by changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.applied import AppliedChangeLog
from doseledger.jobs.record_book import RecordStore
from doseledger.operators.changes import get_latest_changes, upsert_rows
from doseledger.operators.repeats import repeat_rows
from doseledger.plans.doses.status import (
    REPORT_VIEW,
    counted_report_rows,
    dose_statuses,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.schemas import RECORD_COLUMNS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder


def status_report_incremental(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Bring the stored ``vaccination_status_report`` of one date up to date with both change feeds.

    The first run reads the observations, once, and stores the report of the unchanged inputs. The feeds hold
    all changes since those inputs were taken. Each run replaces, in one step, the rows of the patients whom its
    new changes touch. All other rows are neither computed nor written again, and a run with nothing new reads
    only the feeds. Returns the stored report.

    Repeated rows are stored once, with their number of ``copies``. Otherwise the placeholder patient, whom nearly
    every update touches, would have a large share of the report written again each time.
    """
    snapshot = Snapshot(spark, source, as_of)
    record_changes_df = snapshot.table(
        "observation_changes", "change_id", *RECORD_COLUMNS
    )
    patient_changes_df = snapshot.table("patient_changes")
    folder = (
        f"{resolve_output_folder(spark, output_dir)}/incremental/{as_of.isoformat()}"
    )
    record_store = RecordStore(
        snapshot,
        f"{folder}/record_book",
        snapshot.schedule.dose_index(),
        count_copies=True,
    )
    report_table = StoredTable(spark, f"{folder}/{REPORT_VIEW}", key=["patient_id"])
    if not report_table.exists():
        report_table.replace(
            counted_report_rows(dose_statuses(snapshot, record_store.days_of()))
        )
    change_log = AppliedChangeLog(spark, f"{folder}/applied_changes")
    pending_records_df = change_log.pending(record_changes_df, "observation_changes")
    pending_patients_df = change_log.pending(patient_changes_df, "patient_changes")

    def update_report(record_patient_ids_df: DataFrame) -> None:
        affected_ids_df = checkpoint_rows(
            record_patient_ids_df.union(
                pending_patients_df.select("patient_id").dropna()
            ).distinct()
        )
        patient_updates_df = get_latest_changes(patient_changes_df, "patient_id").join(
            affected_ids_df, "patient_id", "semi"
        )
        register_df = upsert_rows(
            record_store.register_of(affected_ids_df),
            checkpoint_rows(patient_updates_df),
            "patient_id",
        )
        affected_snapshot = snapshot.replacing(patient_identifiable=register_df)
        days_df, affected_snapshot.record_count = record_store.sized_days_of(
            affected_ids_df
        )
        report_table.upsert(
            counted_report_rows(dose_statuses(affected_snapshot, days_df)),
            dropped_keys=affected_ids_df,
        )

    if not (pending_records_df.isEmpty() and pending_patients_df.isEmpty()):
        record_store.apply(pending_records_df, update_report)
        change_log.add(pending_records_df, pending_patients_df)
    return repeat_rows(report_table.read(), "patient_id")

"""Incrementally update series statuses from the observation change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.record_book import RecordStore
from doseledger.plans.series.events import SERIES_KEY
from doseledger.plans.series.status import series_report
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.schemas import RECORD_COLUMNS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Folders
from doseledger.sources.workspace import resolve_output_folder
from doseledger.streaming.feeds import pin_as_of_date, read_feed, run_stream


def stream_series_status(
    spark: SparkSession,
    source: Folders,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update a stored ``series_status_report`` from ``observation_changes`` and return it.

    A correction can downgrade a status, so statuses cannot be updated from the changes alone. The job
    maintains a ``RecordStore`` in ``series_status_records``, and each batch uses it to recompute the
    ``series_status`` rows of patients with added or removed records. The patient register and ``as_of``
    are pinned on the first run; a different date requires a new output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    snapshot = Snapshot(spark, source, as_of)
    changes = read_feed(
        spark, source, "observation_changes", ["change_id", *RECORD_COLUMNS]
    )
    statuses = StoredTable(spark, f"{folder}/series_status", key=SERIES_KEY)
    pin_as_of_date(statuses, as_of)
    record_store = RecordStore(
        snapshot,
        f"{folder}/series_status_records",
        snapshot.schedule.series_index(),
        count_copies=False,
    )
    if not statuses.exists():
        statuses.replace(series_report(snapshot, record_store.days_of()))

    def update_statuses(affected_patients: DataFrame) -> None:
        batch_snapshot = snapshot.replacing(
            patient_identifiable=record_store.register_of(affected_patients)
        )
        daily_records, batch_snapshot.record_count = record_store.sized_days_of(
            affected_patients
        )
        statuses.upsert(series_report(batch_snapshot, daily_records))

    run_stream(
        changes,
        lambda batch: record_store.apply(batch, update_statuses),
        f"{statuses.path}_checkpoint",
    )
    return statuses.read()

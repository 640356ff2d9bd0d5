"""Export patient immunisation records as JSON for care portals and transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
    when,
)

from doseledger.functions.status import vaccination_status
from doseledger.plans.series.ledger import series_facts, build_series_grid
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder


def patient_record_export(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one JSON line per cohort patient to ``patient_records``, and return the exported documents.

    ``vaccines`` lists each series whose minimum age the patient has reached, with its status and all dose dates.
    Document size is bounded by one date per series per day since birth. A rerun overwrites the export.
    """
    snapshot = Snapshot(spark, source, as_of)
    statuses_df = build_series_grid(snapshot, series_facts(snapshot), how="left")
    status = vaccination_status(col("required_doses")).alias("vaccination_status")
    dose_dates = coalesce("dose_dates", array()).alias("dose_dates")
    vaccine = when(
        isnotnull("series_id"), struct("series_id", "vaccine_name", status, dose_dates)
    )
    documents_df = statuses_df.groupBy(
        "patient_id", "date_of_birth", "practice_id"
    ).agg(sort_array(collect_list(vaccine)).alias("vaccines"))

    export_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/patient_records",
        file_format="json",
    )
    export_table.replace(documents_df)
    return export_table.read()

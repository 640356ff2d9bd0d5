"""Scheduled job that writes the three dose-level result tables for one as-of date."""

from datetime import date
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from doseledger.functions.events import YES
from doseledger.operators.joins import union_all
from doseledger.plans.doses.eligibility import ELIGIBILITY_VIEW
from doseledger.plans.doses.events import EVENTS_VIEW
from doseledger.plans.doses.status import REPORT_VIEW
from doseledger.plans.doses.views import dose_results
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder

RESULT_TABLES = (EVENTS_VIEW, ELIGIBILITY_VIEW, REPORT_VIEW)
SUMMARY_TABLE = "refresh_summary"


def full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the events, eligibility and status report tables for ``as_of`` and return a summary row for each.

    Input schemas are validated before anything is written. The results include an ``as_of_date``
    column and can be read with ``get_refreshed_tables``.

    The summary is written last, labelled with the versions of the three results, and that commit publishes them
    atomically. Until then readers see the previous complete run. A restart after a failure rebuilds all three
    tables, since the inputs may have changed. Results for other dates are never modified.
    """
    results = dose_results(Snapshot(spark, source, as_of))
    folder = resolve_output_folder(spark, output_dir)
    totals, versions = [], []
    for name in RESULT_TABLES:
        table = StoredTable(spark, _table_path(folder, name, as_of))
        table.replace(results[name].withColumn("as_of_date", lit(as_of)))
        totals.append(_summarize_result(name, as_of, table.read()))
        versions.append(str(table.last_version().number))
    summary = get_refreshed_table(spark, folder, SUMMARY_TABLE, as_of)
    summary.replace(union_all(totals), label="-".join(versions))
    return summary.read()


def get_refreshed_table(
    spark: SparkSession, output_dir: Folder, name: str, as_of: date
) -> StoredTable:
    """Return the summary table, or one result table from the last completed ``full_refresh`` for ``as_of``."""
    if name == SUMMARY_TABLE:
        return StoredTable(spark, _table_path(output_dir, name, as_of))
    return get_refreshed_tables(spark, output_dir, as_of)[name]


def get_refreshed_tables(
    spark: SparkSession, output_dir: Folder, as_of: date
) -> dict[str, StoredTable]:
    """Return all three result tables pinned to one completed run, even if another run commits during the read."""
    label = (
        get_refreshed_table(spark, output_dir, SUMMARY_TABLE, as_of)
        .last_version()
        .label
    )
    versions = map(int, label.split("-")) if label else repeat(0)
    paths = {name: _table_path(output_dir, name, as_of) for name in RESULT_TABLES}
    return {
        name: StoredTable(spark, paths[name], up_to=version)
        for name, version in zip(RESULT_TABLES, versions)
    }


def _table_path(output_dir: Folder, name: str, as_of: date) -> str:
    return f"{output_dir}/{name}/{as_of.isoformat()}"


def _summarize_result(name: str, as_of: date, result: DataFrame) -> DataFrame:
    flag_column = (
        "currently_eligible"
        if "currently_eligible" in result.columns
        else "out_of_schedule"
    )
    patient_counts = result.groupBy("patient_id").agg(
        count("*").alias("row_count"),
        count_if(col(flag_column) == YES).alias("flagged_rows"),
    )
    vaccines = result.select("vaccine_name").distinct()
    return patient_counts.unionByName(vaccines, allowMissingColumns=True).select(
        lit(name).alias("result_name"),
        lit(as_of).alias("as_of_date"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        count("patient_id").alias("patients"),
        count("vaccine_name").alias("vaccines"),
        zeroifnull(F.sum("flagged_rows")).alias("flagged_rows"),
    )

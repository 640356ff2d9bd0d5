"""Expose the dose-level results as temporary views for SQL analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseledger.functions.events import YES
from doseledger.plans.doses.eligibility import ELIGIBILITY_VIEW, dose_eligibility
from doseledger.plans.doses.events import EVENTS_VIEW, dose_events
from doseledger.plans.doses.status import REPORT_VIEW, report_rows
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

STATUS_SUMMARY_SQL = f"""
    SELECT vaccine_name,
           vaccination_status,
           count(*) AS report_rows,
           count(DISTINCT patient_id) AS patients,
           count_if(out_of_schedule = '{YES}') AS out_of_schedule_rows,
           max(date_vaccinated) AS last_vaccinated
    FROM {REPORT_VIEW}
    GROUP BY vaccine_name, vaccination_status
"""


def publish_views(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Register events, eligibility and status as temporary views, and return a status summary per vaccine.

    Each view is named after the job that returns the same rows. The views are not materialised or
    sorted, and are replaced on each call.
    """
    for view_name, df in dose_results(Snapshot(spark, source, as_of)).items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(STATUS_SUMMARY_SQL)


def dose_results(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the three dose-level DataFrames keyed by view name, in dependency order."""
    return {
        EVENTS_VIEW: dose_events(snapshot),
        ELIGIBILITY_VIEW: dose_eligibility(snapshot),
        REPORT_VIEW: report_rows(snapshot),
    }

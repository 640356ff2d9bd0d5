"""The patient cohort and vaccine series that the series-level jobs report on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans.schedule import with_series_metadata
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def cohort_patients(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per non-deleted, identified patient under the age limit, including future birth dates.

    Qualifying register rows are deduplicated by keeping the most recently written, with ties broken by
    earliest birth date, then smallest practice ID. ``source_rows`` is the count before deduplication.
    """
    return Snapshot(spark, source, as_of).cohort


def vaccine_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rule's series and position, with the series' required doses and age range.

    A series is identified by its smallest ``vaccine_id``. It opens at the earliest starting age of its
    rules and closes at the maximum age of its last rule.
    """
    return with_series_metadata(Snapshot(spark, source).schedule.table).select(
        "vaccine_id",
        "series_id",
        "vaccine_name",
        "dose_number",
        "dose_position",
        "required_doses",
        "opens_days",
        "closes_days",
    )

"""Series-level events, per record and aggregated by day.

Most jobs need a patient's history in one partition, but the data is skewed: a placeholder ID can account
for a third of all records. ``aggregate_event_days`` handles this by pre-aggregating per patient, series and
date, which distributes even that hot key across the cluster, before repartitioning by patient. The rows a
task receives for a patient are then bounded by the number of dates, regardless of the record count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from doseledger.functions.events import is_valid_administration, lockout_end_date
from doseledger.operators.joins import hashed_join
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

SERIES_KEY = ["patient_id", "series_id"]


def series_events(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one event per cohort patient observation and series that references its code.

    A code on a series' list of wrong products is an incorrect administration of that series, with a
    lockout and an explanation. It can also be a valid dose of another series.
    """
    snapshot = Snapshot(spark, source, as_of)
    index = snapshot.schedule.series_index()
    records = snapshot.coded_records(index, ["observation_id"]).distinct()
    return hashed_join(
        snapshot.join_patients(records, snapshot.cohort, "semi"), index, "code"
    ).select(
        "observation_id",
        "series_id",
        "patient_id",
        "vaccine_name",
        "event_type",
        "event_date",
        "incorrect_vaccine",
        lockout_end_date().alias("eligible_again_date"),
        "incomplete_reason",
        "code_used",
    )


def series_records(
    snapshot: Snapshot, *extra_columns: str, only: Column | None = None
) -> DataFrame:
    """Return each non-deleted observation, including duplicates, once per series that references its code.

    ``extra_columns`` lists additional observation columns to select, and ``only`` filters event kinds.
    """
    return hashed_join(
        snapshot.live_records(*extra_columns),
        snapshot.schedule.series_index(only),
        "code",
    )


def aggregate_event_days(
    snapshot: Snapshot, only: Column | None = None, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per patient, series, ``kind`` and ``event_date``, joined to the cohort.

    ``records`` counts the day's distinct observations. The distinct count needs an extra shuffle, which
    Spark prunes if the column is unused. The result is partitioned by patient, so downstream per-patient
    operations need no further shuffles.
    """
    return (
        series_records(snapshot, "observation_id", only=only)
        .groupBy(*SERIES_KEY, "kind", "event_date", *also_by)
        .agg(
            count_distinct("observation_id").alias("records"),
            F.min("observation_id").alias("first_observation_id"),
            F.max("observation_id").alias("last_observation_id"),
            F.max("lockout_months").alias("lockout_months"),
            F.max("reason_no").alias("reason_no"),
        )
        .repartition("patient_id")
        .join(snapshot.cohort, "patient_id")
    )


def is_dose(as_of: date) -> Column:
    """Return whether the event is a valid administration dated between birth and ``as_of``, inclusive."""
    return is_valid_administration() & col("event_date").between(
        col("date_of_birth"), lit(as_of)
    )

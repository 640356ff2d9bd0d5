"""Assign each record to a scheduled dose and check that it was given within the rule's age range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, lit, when

from doseledger.functions.dates import age_in_days
from doseledger.functions.events import (
    is_administration,
    is_valid_administration,
    kind_label_columns,
)
from doseledger.functions.status import lookup_code
from doseledger.operators.ordering import number_rows
from doseledger.plans.schedule import dose_position_for_rank
from doseledger.plans.series.events import SERIES_KEY, series_records
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def dose_sequence(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ``series_events`` with each event assigned to exactly one rule.

    A patient's valid administrations of a series are ranked by date (nulls last), code and ID. The nth
    is assigned to the series' nth rule, or to the last rule if there are fewer. Other events have a
    null rank and are assigned to the first rule.
    """
    return _sequenced_records(Snapshot(spark, source, as_of)).select(
        "observation_id",
        "series_id",
        "patient_id",
        "event_type",
        "event_date",
        col("dose_rank").cast("int"),
        "vaccine_id",
        "dose_number",
    )


def early_or_late_doses(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return administrations outside the age range of their ``dose_sequence`` rule, and by how many days."""
    records = _sequenced_records(
        Snapshot(spark, source, as_of), only=is_administration()
    )
    age = age_in_days("event_date")
    days_outside = when(is_early(), col("minimum_age_days") - age).otherwise(
        age - col("maximum_age_days")
    )
    return records.filter(is_early() | is_late()).select(
        "observation_id",
        "series_id",
        "patient_id",
        "vaccine_id",
        "event_date",
        age.alias("age_days"),
        when(is_early(), "early").otherwise("late").alias("timing"),
        days_outside.alias("days_outside"),
    )


def is_early() -> Column:
    return age_in_days("event_date") < col("minimum_age_days")


def is_late() -> Column:
    """Return whether the event is past the rule's maximum age.

    Only the administered code can be late, as at dose level.
    """
    is_over_max_age = age_in_days("event_date") > col("maximum_age_days")
    return is_over_max_age & (lookup_code("code_no") == col("administered_cluster_id"))


def record_order() -> list[Column]:
    """Return the sort order for assigning a series' records to rules. Tied records are interchangeable."""
    return [asc_nulls_last("event_date"), asc("code_no")]


def _sequenced_records(snapshot: Snapshot, only: Column | None = None) -> DataFrame:
    """Rank a narrow projection of the records, then join the patient and rule columns."""
    records = series_records(snapshot, "observation_id", only=only)
    deduplicated = records.select(
        "observation_id", *SERIES_KEY, "kind", "code_no", "event_date"
    ).distinct()
    sort_columns = [*record_order(), "observation_id"]
    ranked = number_rows(
        deduplicated,
        [*SERIES_KEY, "kind"],
        sort_columns,
        "number",
        snapshot.is_busy_patient,
    )
    return (
        snapshot.join_patients(ranked, snapshot.cohort)
        .withColumns(
            {
                "dose_rank": when(is_valid_administration(), col("number")),
                **kind_label_columns(),
            }
        )
        .join(snapshot.schedule.rules, "series_id")
        .filter(
            col("dose_position")
            == dose_position_for_rank(coalesce("dose_rank", lit(1)))
        )
    )

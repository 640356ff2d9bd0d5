"""Administered doses, deduplicated from the observation records that report them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    row_number,
    when,
)

from doseledger.functions.dates import age_in_days, date_at_age, date_literal
from doseledger.functions.events import is_valid_administration
from doseledger.plans.schedule import dose_position_for_rank
from doseledger.plans.series.events import SERIES_KEY, series_records
from doseledger.plans.series.ledger import had_dose, build_rule_grid, series_facts
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def dose_history(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per dose with its date, rank, assigned rule and days since the previous dose.

    A dose is a date, from birth through ``as_of``, with a valid administration of a series. Same-day
    records, such as an administered code and a drug code, form one dose; ``records`` counts them.
    """
    return ranked_doses(Snapshot(spark, source, as_of)).select(
        *SERIES_KEY,
        "dose_date",
        "dose_rank",
        "vaccine_id",
        col("dose_age_days").alias("age_days"),
        "gap_days",
        "records",
    )


def up_to_date_for_age(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the doses expected at each patient's age, split into received, still open and lapsed.

    Doses are expected regardless of refusals, contraindications and lockouts. ``behind_since`` is the
    date on which the earliest missing dose became available.
    """
    snapshot = Snapshot(spark, source, as_of)
    grid = build_rule_grid(snapshot, series_facts(snapshot), how="left")
    is_missing = ~had_dose()
    is_over_max_age = col("age_days") > col("maximum_age_days")
    return grid.groupBy("patient_id").agg(
        count("vaccine_id").cast("int").alias("doses_expected"),
        count_if(~is_missing).cast("int").alias("doses_had"),
        count_if(is_missing & ~is_over_max_age).cast("int").alias("doses_open"),
        count_if(is_missing & is_over_max_age).cast("int").alias("doses_lapsed"),
        (count_if(is_missing) == 0).alias("up_to_date"),
        F.min(when(is_missing, date_at_age("eligible_age_from_days"))).alias(
            "behind_since"
        ),
    )


def get_administered_doses(
    snapshot: Snapshot, earliest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per dose, joined to the cohort and partitioned by patient.

    ``earliest`` lists observation columns to keep, each as its minimum over the dose's records.
    Records are aggregated to doses before repartitioning by patient, as in ``aggregate_event_days``.
    """
    event_date = col("event_date")
    return (
        series_records(
            snapshot, "observation_id", *earliest, only=is_valid_administration()
        )
        .filter(
            event_date.between(date_literal(snapshot.earliest_birth), snapshot.as_of)
        )
        .groupBy(*SERIES_KEY, event_date.alias("dose_date"))
        .agg(
            count_distinct("observation_id").alias("records"),
            *(F.min(name).alias(name) for name in earliest),
        )
        .repartition("patient_id")
        .join(snapshot.cohort, "patient_id")
        .withColumn("dose_age_days", age_in_days("dose_date"))
        .filter(col("dose_age_days") >= 0)
    )


def ranked_doses(snapshot: Snapshot) -> DataFrame:
    """Return ``get_administered_doses`` with ``dose_rank``, ``gap_days`` and the assigned rule's columns."""
    dose_window = Window.partitionBy(SERIES_KEY).orderBy("dose_date")
    gap_days = datediff("dose_date", lag("dose_date").over(dose_window))
    return (
        get_administered_doses(snapshot)
        .withColumns(
            {"dose_rank": row_number().over(dose_window), "gap_days": gap_days}
        )
        .join(snapshot.schedule.rules, "series_id")
        .filter(col("dose_position") == dose_position_for_rank("dose_rank"))
    )


def scheduled_doses(snapshot: Snapshot) -> DataFrame:
    """Return ``ranked_doses`` excluding doses beyond the end of the series: at most one per patient and rule."""
    return ranked_doses(snapshot).filter(col("dose_rank") == col("dose_position"))

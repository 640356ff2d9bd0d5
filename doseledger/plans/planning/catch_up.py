"""Catch-up dates for patients' missing doses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, date_add, date_sub, greatest, lit, when

from doseledger.functions.dates import date_at_age
from doseledger.plans.series.events import SERIES_KEY
from doseledger.plans.series.ledger import (
    had_dose,
    is_exempt,
    build_rule_grid,
    series_facts,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def catch_up_plan(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the earliest allowed date for every missing dose in each series the patient is old enough for.

    Refused and contraindicated series are excluded. ``planned_date`` is null for a dose that
    cannot be given by its ``deadline``, and for all later doses in that series.
    """
    return planned_doses(Snapshot(spark, source, as_of)).select(
        "patient_id",
        "vaccine_id",
        "series_id",
        "dose_position",
        "planned_date",
        "deadline",
    )


def planned_doses(snapshot: Snapshot) -> DataFrame:
    """Plan each series' missing doses in order, using window functions instead of iteration.

    ``offset`` is the cumulative minimum interval in days since the last administered dose. Subtracting it
    from a dose's earliest allowed date gives a lower bound on the series' common start date. The planned
    date is the running maximum of these bounds plus the dose's offset.
    """
    cumulative_window = Window.partitionBy(SERIES_KEY).orderBy("dose_position")
    earliest_date = greatest(
        lit(snapshot.as_of),
        date_at_age("eligible_age_from_days"),
        "eligible_again_date",
    )
    start_lower_bound = greatest(date_sub(earliest_date, "offset"), "last_dose_date")
    meets_deadlines = bool_and(col("planned_date") <= col("deadline")).over(
        cumulative_window
    )
    facts_df = series_facts(snapshot)
    return (
        build_rule_grid(snapshot, facts_df, youngest=col("opens_days"))
        .filter(~had_dose() & ~is_exempt())
        .withColumn("deadline", date_at_age("maximum_age_days"))
        .withColumn("gap_days", greatest("minimum_interval_days", lit(1)))
        .withColumn("offset", F.sum("gap_days").over(cumulative_window).cast("int"))
        .withColumn(
            "planned_date",
            date_add(F.max(start_lower_bound).over(cumulative_window), "offset"),
        )
        .withColumn("planned_date", when(meets_deadlines, col("planned_date")))
    )

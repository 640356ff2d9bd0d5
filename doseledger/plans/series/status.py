"""Eligibility and vaccination status evaluated at series level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when, zeroifnull

from doseledger.functions.dates import date_at_age
from doseledger.functions.events import (
    is_administration,
    is_valid_administration,
    yes_no_flag,
)
from doseledger.functions.status import (
    DUE,
    MISSED,
    eligibility_columns,
    history_aggregates,
    status_aggregates,
    status_columns,
    vaccination_status,
)
from doseledger.operators.joins import hashed_join, prevent_broadcast
from doseledger.plans.schedule import dose_position_for_rank
from doseledger.plans.series.events import (
    SERIES_KEY,
    aggregate_event_days,
    series_records,
)
from doseledger.plans.series.ledger import (
    build_rule_grid,
    build_series_grid,
    series_lockouts,
)
from doseledger.plans.series.sequence import is_early, is_late, record_order
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def series_eligibility(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each patient's dose eligibility windows. A wrong product locks out every dose in its series."""
    snapshot = Snapshot(spark, source, as_of)
    return (
        build_rule_grid(snapshot, series_lockouts(snapshot))
        .withColumns(eligibility_columns(as_of))
        .select(
            "patient_id",
            "vaccine_id",
            "series_id",
            "dose_position",
            "eligible_from_date",
            "eligible_to_date",
            "currently_eligible",
            "eligible_again_date",
        )
    )


def series_status_report(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one status per patient and series that has opened, evaluated against the series' required doses.

    The statuses and their precedence match ``vaccination_status_report``. ``out_of_schedule`` flags
    series with any administration in ``early_or_late_doses``.
    """
    return series_report(Snapshot(spark, source, as_of))


def overdue_status_report(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return series statuses, reporting a series that closed without being started as Missed instead of due.

    ``missed_reason`` distinguishes these (never_started) from series started but not completed (unfinished).
    """
    status = col("vaccination_status")
    days_since_close = col("age_days") - col("closes_days")
    never_started = (status == DUE) & (days_since_close > 0)
    unfinished = status == MISSED
    return series_statuses(Snapshot(spark, source, as_of)).select(
        *SERIES_KEY,
        when(never_started, MISSED).otherwise(status).alias("vaccination_status"),
        date_at_age("closes_days").alias("closes_on"),
        when(never_started, "never_started")
        .when(unfinished, "unfinished")
        .alias("missed_reason"),
        when(status.isin(DUE, MISSED) & (days_since_close > 0), days_since_close).alias(
            "days_overdue"
        ),
    )


def series_statuses(snapshot: Snapshot) -> DataFrame:
    """Return ``build_series_grid`` with ``vaccination_status``: a cheaper plan for jobs that need no dates or codes."""
    facts = (
        series_records(snapshot, "observation_id")
        .select(*SERIES_KEY, "kind", "observation_id")
        .distinct()
        .groupBy(SERIES_KEY)
        .agg(*status_aggregates(lit(1)))
    )
    return build_series_grid(snapshot, facts).withColumn(
        "vaccination_status", vaccination_status(col("required_doses"))
    )


def series_report(
    snapshot: Snapshot, daily_counts: DataFrame | None = None
) -> DataFrame:
    """Build the rows of ``series_status_report``.

    If provided, ``daily_counts`` (distinct record counts per ``DAY_KEY``) is used instead of the raw records.
    """
    if daily_counts is None:
        events = aggregate_event_days(snapshot, also_by=["code_no"])
    else:
        snapshot = snapshot.with_gathered_cohort()
        partitioned_counts = snapshot.by_patient(daily_counts).withColumnRenamed(
            "count", "records"
        )
        cohort_counts = partitioned_counts.join(
            prevent_broadcast(snapshot.cohort), "patient_id"
        )
        events = hashed_join(
            cohort_counts, snapshot.schedule.series_index().drop("vaccine_name"), "code"
        )
    off_schedule = bool_or(is_administration() & (is_early() | is_late())).alias(
        "off_schedule"
    )
    first_rule_record_count = when(
        col("dose_position") == dose_position_for_rank("first_rank"), col("records")
    )
    facts = (
        _days_with_rules(snapshot, events)
        .groupBy(SERIES_KEY)
        .agg(
            off_schedule,
            *history_aggregates(),
            *status_aggregates(first_rule_record_count),
        )
    )
    return (
        build_series_grid(snapshot, facts)
        .withColumns(status_columns(col("required_doses")))
        .select(
            *SERIES_KEY,
            "vaccine_name",
            "vaccination_status",
            zeroifnull("given_records").alias("given_records"),
            "date_vaccinated",
            yes_no_flag(col("off_schedule")).alias("out_of_schedule"),
            "next_eligible_date",
            "incomplete_reason",
            "code_used",
        )
    )


def _days_with_rules(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Join each ``aggregate_event_days`` row to every rule that one of its records is assigned to.

    Records with the same date and code are interchangeable, so only each row's range of ranks is needed.
    This assigns the same rules as ``dose_sequence`` without ranking individual records.
    """
    valid_record_count = when(is_valid_administration(), col("records"))
    cumulative_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy(record_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn(
            "last_rank",
            when(
                is_valid_administration(),
                F.sum(valid_record_count).over(cumulative_window),
            ).otherwise(1),
        )
        .withColumn(
            "first_rank", coalesce(col("last_rank") - valid_record_count + 1, lit(1))
        )
        .join(snapshot.schedule.rules, "series_id")
        .filter(
            col("dose_position").between(
                dose_position_for_rank("first_rank"),
                dose_position_for_rank("last_rank"),
            )
        )
    )

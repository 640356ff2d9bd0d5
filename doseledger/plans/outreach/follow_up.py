"""Follow-up reports for refusals, contraindications and wrong-product events.

All three jobs use ``aggregate_event_days``, so their windows and arrays hold daily aggregates, not raw records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    count,
    datediff,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from doseledger.functions.events import (
    is_contraindication,
    is_valid_administration,
    is_refusal,
    lockout_end_date,
)
from doseledger.operators.joins import colocated_join
from doseledger.plans.series.events import SERIES_KEY, aggregate_event_days, is_dose
from doseledger.plans.series.ledger import dose_aggregates, series_facts
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def refusal_reversals(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise dated refusals per patient and series, with the first dose dated after the last refusal.

    The status reports keep a series Declined permanently, so later acceptance is reported here instead.
    """
    event_days_df = aggregate_event_days(
        Snapshot(spark, source, as_of), only=is_refusal() | is_valid_administration()
    )
    refusal_date = when(is_refusal() & (col("event_date") <= as_of), col("event_date"))
    histories_df = event_days_df.groupBy(SERIES_KEY).agg(
        F.min(refusal_date).alias("first_refused_date"),
        F.max(refusal_date).alias("last_refused_date"),
        count(refusal_date).cast("int").alias("refusal_days"),
        *dose_aggregates(as_of),
    )
    accepted_date = array_min(
        F.filter("dose_dates", lambda dose_date: dose_date > col("last_refused_date"))
    )
    return histories_df.filter(col("refusal_days") > 0).select(
        *SERIES_KEY,
        "first_refused_date",
        "last_refused_date",
        "refusal_days",
        accepted_date.alias("accepted_date"),
        datediff(accepted_date, "last_refused_date").alias("days_to_accept"),
    )


def doses_after_contraindication(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return doses given on or after a dated contraindication of their series, with the latest as of each dose."""
    event_days_df = aggregate_event_days(
        Snapshot(spark, source, as_of),
        only=is_contraindication() | is_valid_administration(),
    )
    # Order by date only, so the default range frame includes all events on the dose date.
    cumulative_window = Window.partitionBy(SERIES_KEY).orderBy("event_date")
    contraindication = when(
        is_contraindication(), struct("event_date", "last_observation_id")
    )
    return (
        event_days_df.filter(col("event_date") <= as_of)
        .withColumn("warning", F.max(contraindication).over(cumulative_window))
        .filter(is_dose(as_of) & isnotnull("warning"))
        .select(
            *SERIES_KEY,
            col("event_date").alias("dose_date"),
            col("warning.event_date").alias("contraindicated_date"),
            col("warning.last_observation_id").alias("contraindication_id"),
            datediff("event_date", "warning.event_date").alias("days_since"),
        )
    )


def lockout_periods(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge lockouts into contiguous periods, with the dose count during each and the first dose date after it.

    A period runs from ``locked_from`` (inclusive) to ``eligible_again_date`` (exclusive). Lockouts are merged
    if they overlap or one starts on the day another ends.
    """
    snapshot = Snapshot(spark, source, as_of).for_series_with(
        col("ineligibility_period_months") > 0
    )
    start = col("locked_from")
    end = col("eligible_again_date")
    doses_during = F.filter(
        "dose_dates", lambda dose_date: (dose_date >= start) & (dose_date < end)
    )
    doses_after = F.filter("dose_dates", lambda dose_date: dose_date >= end)
    periods_df = _merge_lockout_periods(snapshot)
    doses_df = series_facts(snapshot).select(*SERIES_KEY, "dose_dates")
    return colocated_join(periods_df, doses_df, *SERIES_KEY, "left").select(
        *periods_df.columns,
        zeroifnull(array_size(doses_during)).alias("doses_during"),
        array_min(doses_after).alias("next_dose_date"),
    )


def _merge_lockout_periods(snapshot: Snapshot) -> DataFrame:
    """Merge overlapping or adjacent lockouts, starting a new period after each gap (gaps and islands)."""
    start = col("event_date")
    end = lockout_end_date()
    series_window = Window.partitionBy(SERIES_KEY).orderBy(start)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        aggregate_event_days(snapshot, only=col("lockout_months") > 0)
        .filter(start.isNotNull())
        .withColumn(
            "continues", (F.max(end).over(preceding_window) >= start).eqNullSafe(True)
        )
        .withColumn(
            "locked_from", F.max(when(~col("continues"), start)).over(series_window)
        )
        .groupBy(*SERIES_KEY, "locked_from")
        .agg(
            F.max(end).alias("eligible_again_date"),
            F.sum("records").alias("wrong_events"),
        )
    )

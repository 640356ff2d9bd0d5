"""Accuracy and timeliness checks for vaccination records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from doseledger.functions.dates import (
    age_in_days,
    calendar_months_between,
    month_start,
    utc_date,
)
from doseledger.functions.events import is_valid_administration
from doseledger.operators.centiles import centile, with_running_totals
from doseledger.plans.series.events import SERIES_KEY, aggregate_event_days
from doseledger.plans.series.history import get_administered_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def same_day_duplicate_doses(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the days on which a dose was recorded more than once, classified as same_code or mixed_codes.

    The status reports count records, including these duplicates. ``inflates_status`` flags series that
    are reported as Completed only because of them.
    """
    snapshot = Snapshot(spark, source, as_of)
    is_administered = is_valid_administration()
    record_count = col("records")
    event_date = col("event_date")
    daily_counts = (
        aggregate_event_days(snapshot, also_by=["code_no"])
        .groupBy(*SERIES_KEY, event_date, "age_days")
        .agg(
            F.sum(when(is_administered, record_count)).alias("records"),
            F.min(when(is_administered, col("first_observation_id"))).alias(
                "kept_observation_id"
            ),
            count_if(is_administered).alias("distinct_codes"),
            bool_and(is_administered).alias("only_doses"),
        )
    )
    series_window = Window.partitionBy(SERIES_KEY)
    required_doses = col("required_doses")
    is_reported = col("age_days") >= col("opens_days")
    is_reported_completed = (
        is_reported
        & bool_and("only_doses").over(series_window)
        & (F.sum(record_count).over(series_window) >= required_doses)
    )
    distinct_doses = F.sum(when(event_date.isNull(), record_count).otherwise(1)).over(
        series_window
    )
    return (
        daily_counts.join(snapshot.schedule.series, "series_id")
        .select(
            *SERIES_KEY,
            event_date,
            record_count,
            "kept_observation_id",
            when(col("distinct_codes") == 1, "same_code")
            .otherwise("mixed_codes")
            .alias("duplicate_kind"),
            (is_reported_completed & (distinct_doses < required_doses)).alias(
                "inflates_status"
            ),
        )
        .filter(event_date.isNotNull() & (record_count > 1))
    )


def practice_recording_quality(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each practice's vaccine records that are undated, dated before birth, postdated or plausible.

    A postdated record has an event date after its entry date. For plausible records, also report how many
    were entered after the event date, and the mean and exact 95th percentile of the recording lag.
    """
    snapshot = Snapshot(spark, source, as_of)
    days_to_entry = datediff(utc_date("recorded_at"), "event_date").alias(
        "days_to_entry"
    )
    records = (
        snapshot.coded_records(
            snapshot.schedule.series_index(), ["observation_id", "recorded_at"]
        )
        .select("observation_id", "patient_id", "event_date", days_to_entry)
        .distinct()
    )
    is_on_or_after_birth = age_in_days("event_date") >= 0
    is_postdated = col("days_to_entry") < 0
    count_exprs = {
        "records": count("*"),
        "undated": count_if(isnull("event_date")),
        "before_birth": count_if(~is_on_or_after_birth),
        "postdated": count_if(is_on_or_after_birth & is_postdated),
        "plausible": count("lag"),
        "entered_later": count_if(col("lag") > 0),
    }
    lag_histogram = (
        snapshot.join_patients(records, snapshot.cohort)
        .withColumn(
            "lag", when(is_on_or_after_birth & ~is_postdated, col("days_to_entry"))
        )
        .groupBy("practice_id", "lag")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        with_running_totals(lag_histogram, ["practice_id"], "lag", "plausible")
        .groupBy("practice_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            try_divide(F.sum(col("lag") * col("plausible")), F.sum("plausible")).alias(
                "mean_lag_days"
            ),
            centile("lag", 95).alias("p95_lag_days"),
        )
    )


def late_recording_revisions(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Show how late-arriving records increased each month's dose count, by months of delay.

    A dose counts as known from its earliest record. ``share_known`` is the cumulative fraction, rising
    to 1, and indicates how long to wait before treating a month's count as final.
    """
    months_late = greatest(
        calendar_months_between("dose_date", utc_date("recorded_at")), lit(0)
    )
    month_window = Window.partitionBy("month_start")
    return (
        get_administered_doses(Snapshot(spark, source, as_of), earliest=["recorded_at"])
        .groupBy(
            month_start("dose_date").alias("month_start"),
            months_late.alias("months_late"),
        )
        .agg(count("*").alias("doses_added"))
        .withColumn(
            "doses_known",
            F.sum("doses_added").over(month_window.orderBy("months_late")),
        )
        .withColumn(
            "share_known", col("doses_known") / F.sum("doses_added").over(month_window)
        )
    )

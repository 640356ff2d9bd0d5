"""Validation of doses against minimum age and minimum interval rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    date_sub,
    datediff,
    get,
    inline,
    least,
    lit,
    sort_array,
    split,
    struct,
    when,
)

from doseledger.functions.codes import ANNUAL
from doseledger.functions.dates import age_in_days
from doseledger.plans.series.events import SERIES_KEY
from doseledger.plans.series.history import get_administered_doses, ranked_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

# The fold state encodes each verdict as a single digit: its index in this list.
VERDICTS = ["valid", "extra", "too_young", "too_soon"]
VALID, EXTRA, TOO_YOUNG, TOO_SOON = (str(index) for index in range(len(VERDICTS)))


def dose_interval_violations(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return doses given less than their rule's minimum interval after the previous dose in the series.

    The gap is measured from the previous dose whether or not that dose was valid. See
    ``valid_dose_evaluation`` for the stricter check.
    """
    snapshot = Snapshot(spark, source, as_of).for_series_with(
        col("minimum_interval_days") > 0
    )
    days_short = col("minimum_interval_days") - col("gap_days")
    return (
        ranked_doses(snapshot)
        .filter(days_short > 0)
        .select(
            *SERIES_KEY,
            "dose_date",
            "vaccine_id",
            date_sub("dose_date", "gap_days").alias("previous_dose_date"),
            "gap_days",
            days_short.alias("days_short"),
        )
    )


def valid_dose_evaluation(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Validate each dose against the first rule of its series not yet satisfied by an earlier valid dose.

    The verdict is extra (no rules remain), too_young, too_soon (after the previous valid dose) or valid.
    Only a valid dose advances the target rule, and the target never advances past an Annual rule.

    Each verdict depends on the previous ones, which a window function cannot express. Instead, the
    series' dose dates are collected into a sorted array and folded with ``F.aggregate``. The array
    is bounded at one element per day of the patient's life.
    """
    snapshot = Snapshot(spark, source, as_of)
    target_rules = _series_targets(snapshot)
    dose_histories = (
        get_administered_doses(snapshot)
        .groupBy(*SERIES_KEY, "date_of_birth")
        .agg(sort_array(collect_list("dose_date")).alias("dose_dates"))
        .join(target_rules, "series_id")
    )
    initial_state = _build_fold_state(lit(0), lit(None).cast("date"), lit(""))
    verdict_codes = aggregate(
        "dose_dates",
        initial_state,
        _validate_next_dose,
        lambda progress: split(progress["verdicts"], ""),
    )
    evaluated_doses = dose_histories.select(
        *SERIES_KEY,
        inline(arrays_zip("dose_dates", verdict_codes)).alias("dose_date", "digit"),
    )

    is_valid = col("digit") == VALID
    running_valid_count = count_if(is_valid).over(
        Window.partitionBy(SERIES_KEY).orderBy("dose_date")
    )
    return (
        evaluated_doses.withColumn("valid_doses", running_valid_count.cast("int"))
        .join(target_rules, "series_id")
        .select(
            *SERIES_KEY,
            "dose_date",
            _next_target_rule(col("valid_doses") - is_valid.cast("int"))[
                "vaccine_id"
            ].alias("target_vaccine_id"),
            get(lit(VERDICTS), col("digit").cast("int")).alias("verdict"),
            "valid_doses",
        )
    )


def _series_targets(snapshot: Snapshot) -> DataFrame:
    """Return each series' ordered rules as ``targets``, with the index of its first Annual rule, if any."""
    target_rule = struct(
        "dose_position", "vaccine_id", "minimum_age_days", "minimum_interval_days"
    )
    return snapshot.schedule.rules.groupBy("series_id").agg(
        sort_array(collect_list(target_rule)).alias("targets"),
        F.min(when(col("dose_number") == ANNUAL, col("dose_position") - 1)).alias(
            "annual_index"
        ),
    )


def _next_target_rule(valid_doses: Column) -> Column:
    return get("targets", least(valid_doses, col("annual_index")))


def _build_fold_state(
    valid_doses: Column, last_valid_date: Column, verdicts: Column
) -> Column:
    """Build the fold accumulator. Verdicts are a string because appending to an array copies every element."""
    return struct(
        valid_doses.alias("valid_doses"),
        last_valid_date.alias("last_valid_date"),
        verdicts.alias("verdicts"),
    )


def _validate_next_dose(progress: Column, day: Column) -> Column:
    valid_doses, last_valid_date, verdicts = (
        progress[name] for name in ("valid_doses", "last_valid_date", "verdicts")
    )
    target_rule = _next_target_rule(valid_doses)

    def reject_dose(verdict: str) -> Column:
        return _build_fold_state(
            valid_doses, last_valid_date, concat(verdicts, lit(verdict))
        )

    return (
        when(target_rule.isNull(), reject_dose(EXTRA))
        .when(
            age_in_days(day) < target_rule["minimum_age_days"], reject_dose(TOO_YOUNG)
        )
        .when(
            datediff(day, last_valid_date) < target_rule["minimum_interval_days"],
            reject_dose(TOO_SOON),
        )
        .otherwise(
            _build_fold_state(valid_doses + 1, day, concat(verdicts, lit(VALID)))
        )
    )

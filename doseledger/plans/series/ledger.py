"""Aggregates per patient and series, joined to the rules that apply to each patient.

Most reports need a row for every rule a patient is old enough for, including rules with no records.
This patient-rule grid is many times larger than the cohort. The cohort and the aggregates are both
partitioned by patient, so the grid is built within each partition and is never shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    sort_array,
    when,
    zeroifnull,
)

from doseledger.functions.events import is_exemption, is_wrong_product, lockout_end_date
from doseledger.functions.status import status_aggregates
from doseledger.operators.joins import colocated_join
from doseledger.plans.series.events import (
    SERIES_KEY,
    aggregate_event_days,
    is_dose,
    series_records,
)
from doseledger.plans.snapshot import Snapshot


def dose_aggregates(as_of: date) -> list[Column]:
    """Return aggregates over ``aggregate_event_days``: dose count, last dose date and sorted dose dates.

    There is at most one dose per day since birth, so the age limit bounds the array size.
    """
    administered_date = when(is_dose(as_of), col("event_date"))
    return [
        count(administered_date).cast("int").alias("doses"),
        F.max(administered_date).alias("last_dose_date"),
        sort_array(collect_list(administered_date)).alias("dose_dates"),
    ]


def series_facts(snapshot: Snapshot) -> DataFrame:
    """Compute doses, the latest lockout end date and ``status_aggregates`` per patient and series with events.

    Spark prunes any aggregates that the downstream query does not use.
    """
    other_aggregates = (
        F.max(lockout_end_date()).alias("eligible_again_date"),
        *status_aggregates(col("records")),
    )
    return (
        aggregate_event_days(snapshot)
        .groupBy(SERIES_KEY)
        .agg(*dose_aggregates(snapshot.as_of), *other_aggregates)
    )


def series_lockouts(snapshot: Snapshot) -> DataFrame:
    """Compute only ``eligible_again_date``, which needs just the small set of wrong-product records."""
    records = series_records(snapshot, only=is_wrong_product())
    return records.groupBy(SERIES_KEY).agg(
        F.max(lockout_end_date()).alias("eligible_again_date")
    )


def build_rule_grid(
    snapshot: Snapshot,
    facts: DataFrame,
    rules: DataFrame | None = None,
    youngest: Column | None = None,
    oldest: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Return one row per cohort patient and rule for their age, joined to the ``facts`` of the rule's series.

    Defaults to the schedule rules whose starting age the patient has reached. The ``facts`` columns are
    null for a series without events.
    """
    rules = snapshot.schedule.rules if rules is None else rules
    grid = snapshot.join_by_age(snapshot.cohort, rules, youngest, oldest, how)
    return colocated_join(grid, facts, *SERIES_KEY, "left")


def build_series_grid(
    snapshot: Snapshot, facts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per cohort patient and series whose starting age they have reached, joined to ``facts``."""
    return build_rule_grid(
        snapshot, facts, snapshot.schedule.series, youngest=col("opens_days"), how=how
    )


def doses_given() -> Column:
    return zeroifnull("doses")


def had_dose() -> Column:
    """Return whether the patient has received the rule's dose. The nth dose of a series satisfies its nth rule."""
    return doses_given() >= col("dose_position")


def dose_date(rank: Column) -> Column:
    """Return the date of the series' nth dose, or null if there is no such dose."""
    return get("dose_dates", rank - 1)


def is_exempt() -> Column:
    return is_exemption().eqNullSafe(True)

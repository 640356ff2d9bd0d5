"""Vaccination coverage by patient age."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    product,
    size,
    stack,
    trunc,
    try_divide,
    year,
)

from doseledger.functions.dates import date_at_age
from doseledger.operators.centiles import centile, with_running_totals
from doseledger.plans.series.history import scheduled_doses
from doseledger.plans.series.ledger import (
    dose_date,
    doses_given,
    had_dose,
    build_rule_grid,
    series_facts,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def coverage_at_age_milestones(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    milestone_months: Sequence[int] = (12, 24, 60),
) -> DataFrame:
    """Return the share of children up to date with each series, by age milestone and the quarter it was reached.

    A child is covered if, by the milestone, they had received one dose for each rule of the series whose
    eligibility starts before it. Children who declined or have no records stay in the denominator.
    """
    snapshot = Snapshot(spark, source, as_of)
    milestone = col("milestone")
    series = snapshot.schedule.rules.groupBy("series_id", "opens_days").agg(
        collect_list("eligible_age_from_days").alias("opening_ages")
    )
    doses_expected = size(
        F.filter("opening_ages", lambda age: date_at_age(age) < milestone)
    )
    return (
        build_rule_grid(
            snapshot, series_facts(snapshot), series, youngest=col("opens_days")
        )
        .withColumn("milestone_months", explode(lit(list(milestone_months))))
        .withColumn("milestone", add_months("date_of_birth", "milestone_months"))
        .filter((date_at_age("opens_days") < milestone) & (milestone <= as_of))
        .withColumn("is_covered", dose_date(doses_expected) <= milestone)
        .groupBy(
            "milestone_months",
            trunc(milestone, "quarter").alias("quarter_start"),
            "series_id",
        )
        .agg(count("*").alias("patients"), count_if("is_covered").alias("covered"))
        .withColumn("coverage", col("covered") / col("patients"))
    )


def series_dropout(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dropout rate by birth year for each dose after the first in a series.

    The rate is the share of patients who started the series but never received that dose. Only patients
    past the dose's maximum age are included, so the figures are final.
    """
    position = col("dose_position")
    snapshot = Snapshot(spark, source, as_of).for_series_with(position > 1)
    later_rules = snapshot.schedule.rules.filter(position > 1)
    expiry_age = col("maximum_age_days").cast("long") + 1
    return (
        build_rule_grid(
            snapshot, series_facts(snapshot), later_rules, youngest=expiry_age
        )
        .groupBy("vaccine_id", year("date_of_birth").alias("birth_year"))
        .agg(
            count("*").alias("patients"),
            count_if(doses_given() >= 1).alias("started"),
            count_if(doses_given() >= position - 1).alias("had_previous"),
            count_if(had_dose()).alias("had_dose"),
        )
        .withColumn(
            "dropout_rate", try_divide(col("started") - col("had_dose"), "started")
        )
    )


def dose_timeliness(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise the delay from eligibility to administration per rule and year, with exact percentiles."""
    age = col("dose_age_days")
    delay = col("delay")
    doses = col("doses")
    group_columns = ["vaccine_id", "dose_year"]
    delay_counts = (
        scheduled_doses(Snapshot(spark, source, as_of))
        .withColumns(
            {
                "dose_year": year("dose_date"),
                "delay": age - col("eligible_age_from_days"),
            }
        )
        .groupBy(*group_columns, delay)
        .agg(
            count("*").alias("doses"),
            count_if(age < col("minimum_age_days")).alias("early_doses"),
            count_if(age > col("maximum_age_days")).alias("late_doses"),
        )
    )
    return (
        with_running_totals(delay_counts, group_columns, "delay", "doses")
        .groupBy(group_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("doses", "early_doses", "late_doses")
            ),
            (F.sum(delay * doses) / F.sum(doses)).alias("mean_delay_days"),
            centile("delay", 50).alias("median_delay_days"),
            centile("delay", 90).alias("p90_delay_days"),
        )
    )


def uptake_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the Kaplan-Meier estimate of cumulative uptake by age for each rule.

    Patients without the dose are right-censored at their current age. To avoid a cross join of patients
    and rules, each rule starts from the cohort's age histogram, and each dose moves one patient's exit
    from the risk set from their current age to their age at the dose.
    """
    snapshot = Snapshot(spark, source, as_of)
    age_histogram = snapshot.cohort.groupBy("age_days").agg(count("*").alias("exits"))
    censored = snapshot.join_by_age(
        age_histogram, snapshot.schedule.rules, youngest=lit(0)
    )
    event_delta = (col("dose_age_days"), lit(1), lit(1))
    censoring_delta = (col("age_days"), lit(-1), lit(0))
    deltas = stack(lit(2), *event_delta, *censoring_delta).alias(
        "age_days", "exits", "vaccinated"
    )
    counts_by_age = (
        scheduled_doses(snapshot)
        .select("vaccine_id", deltas)
        .unionByName(
            censored.select("vaccine_id", "age_days", "exits"), allowMissingColumns=True
        )
        .groupBy("vaccine_id", "age_days")
        .agg(F.sum("exits").alias("exits"), F.sum("vaccinated").alias("vaccinated"))
    )
    rule_window = Window.partitionBy("vaccine_id")
    survival = product(1 - col("vaccinated") / col("at_risk")).over(
        rule_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("exits").over(rule_window.orderBy(desc("age_days")))
        )
        .filter(col("vaccinated") > 0)
        .select(
            "vaccine_id",
            "age_days",
            "at_risk",
            "vaccinated",
            (1 - survival).alias("uptake"),
        )
    )

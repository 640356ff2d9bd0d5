"""Next-dose and course reports based on the schedule's ``next_dose_vaccine_id`` links, which can cross series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from doseledger.functions.dates import date_at_age
from doseledger.operators.chains import traverse_links
from doseledger.operators.lookups import materialize_lookup
from doseledger.operators.nesting import nest_by
from doseledger.plans.schedule import dose_position_for_rank
from doseledger.plans.series.events import SERIES_KEY
from doseledger.plans.series.ledger import had_dose, build_rule_grid, series_facts
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def next_dose_due(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the next rule and its due date for each series a patient has started.

    The next rule is the one linked from the latest dose. The due date respects that rule's starting
    age, its minimum interval and any lockout on its series. ``due_state`` is expired if the dose can
    no longer be given by the deadline, otherwise upcoming or due. A series is excluded if it has no
    next rule or the next dose has already been given.
    """
    snapshot = Snapshot(spark, source, as_of)
    rules = snapshot.schedule.rules
    next_rules = rules.select(
        col("vaccine_id").alias("next_dose_vaccine_id"), struct("*").alias("next")
    )
    facts = series_facts(snapshot).select(
        *SERIES_KEY, "doses", "last_dose_date", "eligible_again_date"
    )
    facts_by_patient = nest_by(facts, *SERIES_KEY, "ledger").join(
        snapshot.cohort, "patient_id"
    )

    dose_count = col("own.doses")
    last_dose_date = col("own.last_dose_date")
    next_series_facts = try_element_at("ledger", col("next.series_id"))
    deadline = date_at_age(col("next.maximum_age_days"))
    due_date = greatest(
        date_at_age(col("next.eligible_age_from_days")),
        date_add(last_dose_date, col("next.minimum_interval_days")),
        next_series_facts["eligible_again_date"],
    )
    is_expired = deadline < greatest(due_date, lit(as_of))
    return (
        facts_by_patient.select("*", explode("ledger").alias("series_id", "own"))
        .join(rules, "series_id")
        .filter(col("dose_position") == dose_position_for_rank(dose_count))
        .join(next_rules, "next_dose_vaccine_id")
        .filter(zeroifnull(next_series_facts["doses"]) < col("next.dose_position"))
        .select(
            *SERIES_KEY,
            last_dose_date.alias("last_dose_date"),
            col("next_dose_vaccine_id").alias("next_vaccine_id"),
            due_date.alias("due_date"),
            deadline.alias("deadline"),
            when(is_expired, "expired")
            .when(due_date > as_of, "upcoming")
            .otherwise("due")
            .alias("due_state"),
        )
    )


def course_progress(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each patient's progress through every course they are old enough to start.

    A course is a chain of linked rules, starting at a rule with no incoming link.
    ``steps_done`` counts the doses received before the first missing one (``next_vaccine_id``);
    ``steps_after_gap`` counts those received after it.
    """
    snapshot = Snapshot(spark, source, as_of)
    facts = series_facts(snapshot)
    steps = build_rule_grid(
        snapshot, facts, _course_steps(snapshot), youngest=col("course_opens_days")
    )
    missing_step = when(~had_dose(), col("step"))
    courses = steps.groupBy("patient_id", "course_id").agg(
        count("*").cast("int").alias("course_length"),
        count_if(col("eligible_age_from_days") <= col("age_days"))
        .cast("int")
        .alias("steps_reached"),
        coalesce(F.min(missing_step), count("*").cast("int")).alias("steps_done"),
        min_by("vaccine_id", missing_step).alias("next_vaccine_id"),
        count_if(had_dose()).cast("int").alias("steps_had"),
    )
    return courses.withColumn(
        "steps_after_gap", col("steps_had") - col("steps_done")
    ).drop("steps_had")


def _course_steps(snapshot: Snapshot) -> DataFrame:
    """Return one row per course and rule, with a zero-based ``step`` index."""
    rules = snapshot.schedule.table
    link_col = "next_dose_vaccine_id"
    root_rules = rules.join(
        rules.select(col(link_col).alias("vaccine_id")), "vaccine_id", "anti"
    )
    steps = (
        traverse_links(rules, "vaccine_id", link_col)
        .join(root_rules, "vaccine_id")
        .select("vaccine_id", "eligible_age_from_days", posexplode("chain"))
        .toDF("course_id", "course_opens_days", "step", "vaccine_id")
    )
    return materialize_lookup(steps.join(snapshot.schedule.rules, "vaccine_id"))

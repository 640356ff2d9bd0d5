"""Short-term forecasts of dose demand and eligibility, assuming the source data does not change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    trunc,
    when,
)

from doseledger.functions.dates import age_in_days, date_at_age, days_in_next_months
from doseledger.functions.events import NO, YES
from doseledger.plans.series.ledger import (
    had_dose,
    is_exempt,
    build_rule_grid,
    series_facts,
    series_lockouts,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def upcoming_dose_demand(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Forecast dose demand over the next ``months`` by practice, rule and week, for stock ordering.

    ``openings`` counts the eligibility windows that open in the week. ``doses_needed`` excludes patients
    who are exempt from the series or received the dose early. Weeks start on Monday.
    """
    snapshot = Snapshot(spark, source, as_of)
    start_age = col("eligible_age_from_days")
    facts = series_facts(snapshot)
    openings = build_rule_grid(
        snapshot,
        facts,
        youngest=start_age - days_in_next_months(as_of, months),
        oldest=start_age - 1,
    )
    week_start = trunc(date_at_age(start_age), "week").alias("week_start")
    return openings.groupBy("practice_id", "vaccine_id", week_start).agg(
        count("*").alias("openings"),
        count_if(is_exempt()).alias("exempt"),
        count_if(~is_exempt() & had_dose()).alias("already_given"),
        count_if(~is_exempt() & ~had_dose()).alias("doses_needed"),
    )


def eligibility_rollover(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, months: int = 1
) -> DataFrame:
    """Return the dates in the next ``months`` on which a patient gains or loses eligibility for a dose.

    The ``reason`` is window_opened or lockout_ended for Yes, and window_closed or left_cohort for No.
    Eligibility for a dose covers one contiguous age range, so only the two boundaries of that range
    are evaluated rather than every day.
    """
    snapshot = Snapshot(spark, source, as_of)
    days_ahead = days_in_next_months(as_of, months)
    start_age = col("eligible_age_from_days")
    end_age = col("maximum_age_days")
    first_age = greatest(start_age, age_in_days("eligible_again_date"))
    last_age = least(end_age, lit(snapshot.age_limit_days - 1))
    start_row = (
        first_age,
        lit(YES),
        when(first_age == start_age, "window_opened").otherwise("lockout_ended"),
    )
    end_row = (
        last_age + 1,
        lit(NO),
        when(last_age == end_age, "window_closed").otherwise("left_cohort"),
    )
    return (
        build_rule_grid(
            snapshot,
            series_lockouts(snapshot),
            youngest=start_age - days_ahead,
            oldest=end_age,
        )
        .filter(first_age <= last_age)
        .select(
            "*",
            stack(lit(2), *start_row, *end_row).alias(
                "change_age", "currently_eligible", "reason"
            ),
        )
        .filter((col("change_age") - col("age_days")).between(1, days_ahead))
        .select(
            "patient_id",
            "vaccine_id",
            date_at_age("change_age").alias("change_date"),
            "currently_eligible",
            "reason",
        )
    )

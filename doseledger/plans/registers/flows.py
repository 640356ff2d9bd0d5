"""Breakdown of year-over-year changes in practice coverage by patient flow."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    nullif,
    sequence,
    struct,
    try_element_at,
    when,
)

from doseledger.functions.dates import date_at_age
from doseledger.plans.registers.timeline import build_registration_spells
from doseledger.plans.series.ledger import dose_date, build_rule_grid, series_facts
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def practice_coverage_flows(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, years: int = 25
) -> DataFrame:
    """Count patients who stayed, caught up, joined or left, per practice and rule for the last complete ``years``.

    At each year end, a patient is attributed to the practice given by ``registration_timeline`` if they were in
    the rule's age range and under the age limit on that date, so current adults are included in earlier years.
    A patient attributed to a practice at only one of two consecutive year ends has moved in or out if they were
    in the age range at the other, and has otherwise aged in or out. ``covered_before`` and ``covered_after``
    count the attributed patients who had received the dose by the previous and current year end respectively.
    """
    snapshot = Snapshot(spark, source, as_of).of_any_age()
    last_year = (as_of + timedelta(days=1)).year - 1
    max_age = least("maximum_age_days", lit(snapshot.age_limit_days - 1))
    year_cols = {
        "first_end": F.year(date_at_age("eligible_age_from_days")),
        "last_end": _last_year_ended_by(date_at_age(max_age)),
        "dose_year": F.year(dose_date(col("dose_position"))),
    }
    grid = (
        build_rule_grid(snapshot, series_facts(snapshot))
        .withColumns(year_cols)
        .select("patient_id", "vaccine_id", *year_cols)
    )
    grid = grid.join(
        _year_end_practices(snapshot, last_year - years, last_year), "patient_id"
    )
    report_years = _year_range(
        col("first_end"), col("last_end") + 1, last_year - years + 1, last_year
    )

    previous_year = col("report_year") - 1
    report_year = col("report_year")
    attributed_patients = (
        grid.withColumn("report_year", explode(report_years))
        .withColumns(
            {
                "before": _practice_at_year_end(previous_year),
                "after": _practice_at_year_end(report_year),
            }
        )
        .withColumn("practice_id", explode(array("before", nullif("after", "before"))))
        .filter(isnotnull("practice_id"))
    )
    was_attributed, is_attributed = (
        col(name).eqNullSafe(col("practice_id")) for name in ("before", "after")
    )
    flow = (
        when(
            was_attributed & is_attributed,
            when(col("dose_year") == report_year, "caught_up").otherwise("stayed"),
        )
        .when(
            is_attributed,
            when(_is_in_age_range(previous_year), "moved_in").otherwise("aged_in"),
        )
        .otherwise(
            when(_is_in_age_range(report_year), "moved_out").otherwise("aged_out")
        )
    )
    return attributed_patients.groupBy(
        "practice_id", "vaccine_id", "report_year", flow.alias("flow")
    ).agg(
        count("*").alias("patients"),
        count_if(was_attributed & (col("dose_year") <= previous_year)).alias(
            "covered_before"
        ),
        count_if(is_attributed & (col("dose_year") <= report_year)).alias(
            "covered_after"
        ),
    )


def _year_end_practices(
    snapshot: Snapshot, first_year: int, last_year: int
) -> DataFrame:
    """Return a map per patient from each year in the inclusive range to their practice at that year's end."""
    years = _year_range(
        F.year("from_date"), _last_year_ended_by(col("to_date")), first_year, last_year
    )
    year_end_registrations = (
        build_registration_spells(snapshot)
        .dropna(subset="practice_id")
        .withColumn("year", explode(years))
    )
    practice_by_year = map_from_entries(collect_list(struct("year", "practice_id")))
    return year_end_registrations.groupBy("patient_id").agg(
        practice_by_year.alias("practices")
    )


def _year_range(start: Column, end: Column, min_year: int, max_year: int) -> Column:
    start = greatest(start, lit(min_year))
    end = least(end, lit(max_year))
    return when(start <= end, sequence(start, end))


def _last_year_ended_by(cutoff_date: Column) -> Column:
    return F.year(date_add(cutoff_date, 1)) - 1


def _is_in_age_range(year: Column) -> Column:
    return year.between(col("first_end"), col("last_end"))


def _practice_at_year_end(year: Column) -> Column:
    return when(_is_in_age_range(year), try_element_at("practices", year))

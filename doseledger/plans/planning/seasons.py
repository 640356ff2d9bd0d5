"""Per-season vaccination status for annual vaccines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from doseledger.functions.codes import ANNUAL
from doseledger.functions.dates import date_at_age, season_start_year
from doseledger.functions.events import is_valid_administration
from doseledger.functions.status import (
    DUE,
    MISSED,
    status_aggregates,
    vaccination_status,
)
from doseledger.plans.series.events import SERIES_KEY, series_records
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def annual_season_status(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a status per patient, Annual rule and season in which the patient was in the rule's age range.

    Events count only towards the season they are dated in, so a dose or refusal does not carry over
    to later seasons. A season with no events is Missed, or due if it is the current season.
    """
    is_annual = col("dose_number") == ANNUAL
    snapshot = Snapshot(spark, source, as_of).for_series_with(is_annual)
    annual_rules = snapshot.schedule.rules.filter(is_annual)

    first_age = col("eligible_age_from_days")
    last_age = least("maximum_age_days", "age_days")
    seasons = sequence(
        season_start_year(date_at_age(first_age)),
        season_start_year(date_at_age(last_age)),
    )
    patient_seasons = (
        snapshot.join_by_age(snapshot.cohort, annual_rules)
        .filter(first_age <= last_age)
        .select(*SERIES_KEY, "vaccine_id", explode(seasons).alias("season"))
    )

    event_date = col("event_date")
    season_events = (
        series_records(snapshot)
        .filter(event_date <= as_of)
        .groupBy(*SERIES_KEY, season_start_year(event_date).alias("season"))
        .agg(
            F.max(when(is_valid_administration(), event_date)).alias("date_vaccinated"),
            *status_aggregates(lit(1))
        )
    )

    status = vaccination_status(required=lit(1))
    is_past_season = col("season") < season_start_year(lit(as_of))
    return patient_seasons.join(season_events, [*SERIES_KEY, "season"], "left").select(
        "patient_id",
        "vaccine_id",
        "season",
        when(is_past_season & (status == DUE), MISSED)
        .otherwise(status)
        .alias("season_status"),
        "date_vaccinated",
    )

"""Reports that compare patients' missing vaccinations with their clinical contacts of any kind."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from doseledger.functions.dates import age_in_days, date_at_age
from doseledger.functions.events import (
    is_administration,
    is_contraindication,
    is_valid_administration,
    is_refusal,
)
from doseledger.operators.joins import hashed_join
from doseledger.plans.series.ledger import (
    dose_date,
    doses_given,
    build_rule_grid,
    series_facts,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

ZERO_DOSE_FROM_AGE_DAYS = 365


def zero_dose_patients(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return patients aged one or older with no recorded administration of any kind.

    Includes counts of declined and contraindicated series and the last contact date, to distinguish
    patients who refused from those who have not been reached.
    """
    snapshot = Snapshot(spark, source, as_of)
    series_id = col("series_id")
    event_date = col("event_date")
    by_exemption_df = (
        hashed_join(
            snapshot.live_records(), snapshot.schedule.series_index(), "code", "left"
        )
        .groupBy(
            "patient_id",
            when(is_refusal(), series_id).alias("declined"),
            when(is_contraindication(), series_id).alias("contraindicated"),
        )
        .agg(
            bool_or(is_administration()).alias("vaccinated"),
            F.max(when(event_date <= as_of, event_date)).alias("seen"),
        )
    )
    histories_df = by_exemption_df.groupBy("patient_id").agg(
        bool_or("vaccinated").alias("vaccinated"),
        count("declined").cast("int").alias("declined"),
        count("contraindicated").cast("int").alias("contraindicated"),
        F.max("seen").alias("seen"),
    )
    return (
        snapshot.cohort.filter(col("age_days") >= ZERO_DOSE_FROM_AGE_DAYS)
        .join(histories_df, "patient_id", "left")
        .filter(~col("vaccinated").eqNullSafe(True))
        .select(
            "patient_id",
            "practice_id",
            "age_days",
            zeroifnull("declined").alias("series_declined"),
            zeroifnull("contraindicated").alias("series_contraindicated"),
            when(age_in_days("seen") >= 0, col("seen")).alias("last_contact_date"),
        )
    )


def missed_opportunities(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the contact days on which a dose was due but not given, per patient and rule.

    A dose is due when it is next in its series, the patient is within its age range, and its minimum
    interval has elapsed. Series with a refusal, contraindication or wrong product are excluded.
    ``given_date`` is the date the dose was eventually given, or null if it never was.
    """
    snapshot = Snapshot(spark, source, as_of)
    event_date = col("event_date")
    contact_days_df = (
        snapshot.live_records()
        .filter(event_date <= as_of)
        .select("patient_id", event_date)
        .distinct()
    )
    return (
        contact_days_df.repartition("patient_id")
        .join(_periods_due(snapshot), "patient_id")
        .filter(event_date.between(col("due_from"), col("due_until")))
        .groupBy("patient_id", "vaccine_id")
        .agg(
            count("*").cast("int").alias("missed_days"),
            F.min(event_date).alias("first_missed_date"),
            F.max(event_date).alias("last_missed_date"),
            F.max("given_date").alias("given_date"),
        )
    )


def _periods_due(snapshot: Snapshot) -> DataFrame:
    """Return the single date range, if any, in which each patient's dose was due but not given."""
    position = col("dose_position")
    min_interval_date = date_add(
        dose_date(position - 1), greatest("minimum_interval_days", lit(1))
    )
    return (
        build_rule_grid(snapshot, series_facts(snapshot))
        .filter(
            (doses_given() >= position - 1)
            & (isnull("kind") | is_valid_administration())
        )
        .select(
            "patient_id",
            "vaccine_id",
            greatest(date_at_age("eligible_age_from_days"), min_interval_date).alias(
                "due_from"
            ),
            least(
                date_at_age("maximum_age_days"), date_sub(dose_date(position), 1)
            ).alias("due_until"),
            dose_date(position).alias("given_date"),
        )
        .filter(col("due_from") <= col("due_until"))
    )

"""Aggregate vaccine events per patient and rule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from doseledger.functions.events import (
    CONTRAINDICATED,
    DECLINED,
    is_contraindication,
    is_exemption,
    is_valid_administration,
    is_wrong_product,
)
from doseledger.functions.status import (
    lookup_code,
    history_aggregates,
    is_locked_out,
    lookup_reason,
    status_aggregates,
)
from doseledger.operators.joins import hashed_join
from doseledger.operators.tasks import count_by
from doseledger.plans.doses.events import DOSE_KEY
from doseledger.plans.snapshot import DAY_KEY, Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def administered_doses(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the count, latest date and latest code of valid administrations per patient and rule.

    Unlike the status report, this includes rules whose starting age the patient has not reached. Ties on
    the latest date resolve to the greatest code. If no record has a date, both the date and code are null.
    """
    return _build_dose_summaries(
        Snapshot(spark, source, as_of), only=is_valid_administration()
    ).select(
        *DOSE_KEY,
        col("given_records").alias("administered_count"),
        col("last_given_date").alias("last_administered_date"),
        lookup_code("given_code_no").alias("code_used"),
    )


def incorrect_vaccines(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise wrong products per patient and rule, with the reason and whether the lockout is still active.

    Each column's maximum is taken independently, so the values in a row can come from different events.
    """
    return _build_dose_summaries(
        Snapshot(spark, source, as_of), only=is_wrong_product()
    ).select(
        *DOSE_KEY,
        "last_incorrect_date",
        "eligible_again_date",
        lookup_reason().alias("incomplete_reason"),
        lookup_code("incorrect_code_no").alias("code_used"),
        is_locked_out(as_of).alias("locked_out"),
    )


def vaccine_exemptions(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each patient's declined or contraindicated doses, for exclusion from invitations.

    A contraindication takes precedence over a refusal, and a later dose does not clear either.
    """
    return _build_dose_summaries(
        Snapshot(spark, source, as_of), only=is_exemption()
    ).select(
        *DOSE_KEY,
        when(is_contraindication(), CONTRAINDICATED)
        .otherwise(DECLINED)
        .alias("exemption"),
        lookup_code("declined_code_no").alias("declined_code"),
        lookup_code("contraindicated_code_no").alias("contraindicated_code"),
        "last_event_date",
    )


def registration_counts(snapshot: Snapshot, *extra_keys: str) -> DataFrame:
    """Count ``registrations`` per patient and any ``extra_keys``, and partition the result by patient."""
    counts = count_by(
        snapshot.registrations(), ["patient_id", *extra_keys], snapshot.register_count
    )
    return snapshot.by_patient(counts.withColumnRenamed("count", "registrations"))


def counted_events(
    snapshot: Snapshot,
    registrations: DataFrame,
    only: Column | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return the ``vaccine_events`` matching ``only``, with duplicates collapsed into an ``events`` count.

    Records are pre-aggregated per day and multiplied by the ``registration_counts``. This leaves few rows even
    for a placeholder patient id, so partitioning by patient does not cause skew. Pass precomputed daily counts
    as ``days`` to skip scanning the observations.
    """
    code_index = snapshot.schedule.dose_index(only)
    if days is None:
        days = count_by(
            snapshot.coded_records(code_index), DAY_KEY, snapshot.record_count
        )
    # Hash join per partition. Based on its compressed size, Spark would otherwise broadcast the whole register.
    register = registrations.withColumnRenamed("patient_id", "registered_id").hint(
        "shuffle_hash"
    )
    matched_days = snapshot.by_patient(days).join(
        register, col("patient_id") == col("registered_id")
    )
    return hashed_join(matched_days, code_index, "code").withColumn(
        "events", col("count") * col("registrations")
    )


def summarise_doses(
    events: DataFrame, *extra_aggregates: Column, key: Sequence[str] = DOSE_KEY
) -> DataFrame:
    """Aggregate ``counted_events`` per patient and rule, covering all event types in one pass."""
    return events.groupBy(*key).agg(
        *extra_aggregates, *history_aggregates(), *status_aggregates(col("events"))
    )


def _build_dose_summaries(snapshot: Snapshot, only: Column) -> DataFrame:
    events = counted_events(snapshot, registration_counts(snapshot), only)
    summaries = summarise_doses(events, F.max("event_date").alias("last_event_date"))
    return summaries.join(snapshot.schedule.dose_rules, "vaccine_id")

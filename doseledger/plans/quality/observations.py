"""Data quality checks for the full observation table, including non-vaccine records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    trim,
    when,
    xxhash64,
    year,
)

from doseledger.functions.codes import ascii_lower, rule_codes
from doseledger.functions.dates import utc_date
from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import flag_possible_matches, lookup_join
from doseledger.plans.snapshot import Snapshot, is_live
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.schemas import OBSERVATION_SCHEMA
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder

# Outcomes that indicate an invalid record, as opposed to one that is just out of scope.
ERROR_OUTCOMES = ("no_code", "unknown_code", "no_patient", "unregistered")

MONITORED_COLUMNS = ("patient_id", "core_concept_id")
HASH_BUCKETS = 16_384


def observation_exclusion_audit(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count all observations by recorded year and outcome: either used or a single exclusion reason.

    The ``outcome`` is the first match among not_live, no_code, unknown_code, not_scheduled,
    no_patient, unregistered, outside_cohort and used. Invalid rows are written in full, with their
    outcome, to the ``observation_quarantine`` table.
    """
    snapshot = Snapshot(spark, source, as_of)
    classified = _check_codes(snapshot)
    is_unresolved = isnull("outcome")
    is_invalid = col("outcome").isin(*ERROR_OUTCOMES)
    recorded_year = year(utc_date("recorded_at")).alias("recorded_year")
    # Duplicate rows are identical in every column, so distinct counts can be summed across groups.
    counts = checkpoint_rows(
        classified.groupBy(
            recorded_year,
            "outcome",
            when(is_unresolved, col("patient_id")).alias("patient_id"),
        ).agg(
            count("*").alias("row_count"),
            count_distinct("observation_id").alias("records"),
        )
    )
    patient_counts = checkpoint_rows(
        _check_patients(snapshot, counts.filter(is_unresolved))
    )

    unregistered = (
        patient_counts.filter(is_invalid)
        .select("patient_id", col("outcome").alias("verdict"))
        .distinct()
    )
    candidates = flag_possible_matches(
        classified, unregistered, "patient_id", "may_be_stranger"
    )
    candidates = candidates.filter(
        is_invalid | (is_unresolved & col("may_be_stranger"))
    )
    joined = lookup_join(candidates, unregistered, "patient_id", "left")
    invalid_rows = joined.select(
        *OBSERVATION_SCHEMA.names, coalesce("outcome", "verdict").alias("outcome")
    ).filter(is_invalid)
    StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/observation_quarantine"
    ).replace(invalid_rows)

    totals = (F.sum(column).alias(column) for column in ("row_count", "records"))
    return (
        counts.filter(~is_unresolved)
        .unionByName(patient_counts)
        .groupBy("recorded_year", "outcome")
        .agg(*totals)
    )


def _check_codes(snapshot: Snapshot) -> DataFrame:
    """Add the row-level ``outcome`` to each observation, or null if it depends on the patient register."""
    scheduled_codes = snapshot.schedule.table.select(
        explode(rule_codes()).alias("scheduled_code")
    )
    code_lookup = (
        snapshot.schedule.known_codes.join(
            scheduled_codes, col("code_used") == col("scheduled_code"), "left"
        )
        .select(
            col("code_used").alias("core_concept_id"),
            isnotnull("scheduled_code").alias("scheduled"),
        )
        .distinct()
    )
    outcome = (
        when(~is_live().eqNullSafe(True), "not_live")
        .when(isnull("core_concept_id"), "no_code")
        .when(isnull("scheduled"), "unknown_code")
        .when(~col("scheduled"), "not_scheduled")
        .when(isnull("patient_id"), "no_patient")
    )
    observations = lookup_join(
        snapshot.table("observation"),
        checkpoint_rows(code_lookup),
        "core_concept_id",
        "left",
    )
    return observations.select(*OBSERVATION_SCHEMA.names, outcome.alias("outcome"))


def _check_patients(snapshot: Snapshot, counts: DataFrame) -> DataFrame:
    """Resolve the outcomes ``_check_codes`` left null. One input row per patient and year avoids join skew."""
    patients = (
        snapshot.table(
            "patient_identifiable", "patient_id", "date_of_birth", "is_deleted"
        )
        .groupBy("patient_id")
        .agg(bool_or(snapshot.is_reportable().eqNullSafe(True)).alias("in_cohort"))
    )
    outcome = (
        when(isnull("in_cohort"), "unregistered")
        .when(col("in_cohort"), "used")
        .otherwise("outside_cohort")
    )
    return (
        counts.join(patients, "patient_id", "left")
        .withColumn("outcome", outcome)
        .drop("in_cohort")
    )


def unknown_code_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return codes in live records that are missing from the lookup, with usage counts and a suggested match.

    A known code is suggested if it differs only in leading or trailing spaces and ASCII letter case.
    """
    snapshot = Snapshot(spark, source)
    known_codes = snapshot.schedule.known_codes.toDF("code")
    normalized_code = ascii_lower(trim("code")).alias("plain_code")
    suggestions = known_codes.groupBy(normalized_code).agg(
        F.min("code").alias("suggested_cluster_id")
    )
    records = snapshot.live_records("observation_id", "recorded_at").filter(
        isnotnull("code")
    )
    unknown_code_stats = (
        lookup_join(records, known_codes, "code", "anti")
        .groupBy("code")
        .agg(
            count_distinct("observation_id").alias("records"),
            count_distinct("patient_id").alias("patients"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    return (
        unknown_code_stats.select("*", normalized_code)
        .join(suggestions, "plain_code", "left")
        .drop("plain_code")
        .withColumnRenamed("code", "core_concept_id")
    )


def approx_dominant_values(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: patient ids and codes that appear in at least ``min_percent`` of observation rows.

    Counting every value would shuffle one row per patient from every task. Instead, rows are first
    counted in a fixed number of hash buckets, and only values in the few buckets that reach the threshold
    are counted individually. A heavy hitter's bucket always reaches the threshold, so there are no
    false negatives regardless of row order.
    """
    unpivoted = (
        Snapshot(spark, source)
        .table("observation", *MONITORED_COLUMNS)
        .unpivot([], list(MONITORED_COLUMNS), "column_name", "column_value")
        .withColumn("bucket", pmod(xxhash64("column_value"), lit(HASH_BUCKETS)))
    )
    meets_threshold = col("count") * 100 >= col("total_rows") * min_percent
    candidate_buckets = (
        unpivoted.groupBy("column_name", "bucket")
        .count()
        .withColumn(
            "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(meets_threshold)
    )
    # The broadcast side has at most HASH_BUCKETS rows per column, regardless of table size.
    return (
        hashed_join(
            unpivoted.filter(isnotnull("column_value")),
            broadcast(candidate_buckets),
            ["column_name", "bucket"],
        )
        .groupBy("column_name", "column_value", "total_rows")
        .count()
        .filter(meets_threshold)
        .select(
            "column_name",
            "column_value",
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )

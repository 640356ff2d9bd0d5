"""Vaccination coverage aggregated by disease."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
)

from doseledger.plans.coverage.areas import AREA_COLUMNS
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


def disease_protection(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return doses received and doses expected for age, per patient and disease, for outbreak response.

    All vaccines that cover the disease are included. ``protection`` is none, partial or full.
    """
    return _disease_protection(Snapshot(spark, source, as_of))


def immunity_gaps(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target_percent: int = 95,
) -> DataFrame:
    """Count patients per district and disease by ``disease_protection`` level, to identify outbreak risk.

    ``shortfall`` is how many more patients need full protection for the district to reach
    ``target_percent``. Patients with a missing or unknown practice are grouped under a null region and district.
    """
    snapshot = Snapshot(spark, source, as_of)
    protection_levels = {
        "fully_protected": "full",
        "partly_protected": "partial",
        "unprotected": "none",
    }
    target_count = ceil(col("patients") * target_percent / 100)
    return (
        _disease_protection(snapshot, "practice_id")
        .groupBy("practice_id", "disease", "protection")
        .count()
        .join(snapshot.table("practice", *AREA_COLUMNS), "practice_id", "left")
        .groupBy("region_name", "district_name", "disease")
        .agg(
            F.sum("count").alias("patients"),
            *(
                F.sum(
                    when(col("protection") == level, col("count")).otherwise(0)
                ).alias(name)
                for name, level in protection_levels.items()
            ),
        )
        .withColumn(
            "shortfall", greatest(target_count - col("fully_protected"), lit(0))
        )
    )


def _disease_protection(snapshot: Snapshot, *cohort_columns: str) -> DataFrame:
    rules = snapshot.schedule.rules.withColumn("diseases", _parse_diseases())
    position = col("dose_position")
    received = col("doses_received")
    # Extra doses beyond the end of a series are attributed to its last rule.
    latest_rank = when(position == col("last_position"), doses_given()).otherwise(
        position
    )
    protection = (
        when(received == 0, "none")
        .when(received < col("doses_expected"), "partial")
        .otherwise("full")
    )
    return (
        build_rule_grid(snapshot, series_facts(snapshot), rules)
        .withColumn("received_on", when(had_dose(), dose_date(latest_rank)))
        .withColumn("disease", explode("diseases"))
        .groupBy("patient_id", *cohort_columns, "disease")
        .agg(
            count("*").cast("int").alias("doses_expected"),
            count("received_on").cast("int").alias("doses_received"),
            F.max("received_on").alias("last_dose_date"),
        )
        .withColumn("protection", protection)
    )


def _parse_diseases() -> Column:
    """Parse a rule's comma-separated diseases into an array of distinct, trimmed, lowercase names."""
    names = transform(
        split("diseases_protected_against", ","), lambda name: lower(trim(name))
    )
    return array_remove(array_distinct(names), "")

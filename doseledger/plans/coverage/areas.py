"""Series statuses by practice, district and region."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    when,
    year,
)

from doseledger.functions.events import CONTRAINDICATED, DECLINED
from doseledger.functions.status import COMPLETED, DUE, INCOMPLETE, MISSED
from doseledger.plans.series.status import series_statuses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

# The level at index n groups by the first n area columns.
AREA_LEVELS = ("total", "region", "district", "practice")
AREA_COLUMNS = ("region_name", "district_name", "practice_id")

STATUS_COUNTS = {
    "completed": COMPLETED,
    "missed": MISSED,
    "due": DUE,
    "incomplete": INCOMPLETE,
    "declined": DECLINED,
    "contraindicated": CONTRAINDICATED,
}

# Prevents floating-point error from flagging a practice that lies exactly on a control limit.
OUTLIER_TOLERANCE = 1e-6


def coverage_by_area(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count patients per series and status for every practice, district and region, and in total.

    Patients with a missing or unknown practice are grouped under a null region and district, so every level
    adds up to the total. ``coverage`` is the share that completed the series.
    """
    snapshot = Snapshot(spark, source, as_of)
    enriched = count_statuses_by_practice(snapshot).join(
        snapshot.table("practice", *AREA_COLUMNS), "practice_id", "left"
    )
    areas = roll_up_areas(enriched, "patients", *STATUS_COUNTS)
    return areas.withColumn("coverage", col("completed") / col("patients"))


def count_statuses_by_practice(snapshot: Snapshot) -> DataFrame:
    """Count patients per practice and series, in total and by status."""
    counts = (
        count_if(col("vaccination_status") == status).alias(name)
        for name, status in STATUS_COUNTS.items()
    )
    return (
        series_statuses(snapshot)
        .groupBy("practice_id", "series_id")
        .agg(count("*").alias("patients"), *counts)
    )


def roll_up_areas(practice_counts: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` per series at every area level. Pre-aggregated input avoids expanding each patient row."""
    grouping_sets = [
        ["series_id", *AREA_COLUMNS[:depth]] for depth in range(len(AREA_LEVELS))
    ]
    depth = len(AREA_COLUMNS) - bit_count(grouping_id())
    areas = practice_counts.groupingSets(grouping_sets, "series_id", *AREA_COLUMNS).agg(
        get(lit(list(AREA_LEVELS)), depth).alias("area_level"),
        *(F.sum(name).alias(name) for name in measures)
    )
    return areas.select("area_level", *AREA_COLUMNS, "series_id", *measures)


def practice_coverage_outliers(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    std_devs: float = 3.0,
) -> DataFrame:
    """Compare each practice's observed and expected series completions, standardised by birth year.

    Each patient's expected completion rate is the rate for their birth year across all practices. A
    practice is a low or high ``outlier`` if it lies more than ``std_devs`` binomial standard deviations
    from the sum of these rates. Patients without a practice are excluded.
    """
    by_birth_year = (
        series_statuses(Snapshot(spark, source, as_of))
        .filter(isnotnull("practice_id"))
        .groupBy("practice_id", "series_id", year("date_of_birth").alias("birth_year"))
        .agg(
            count("*").alias("patients"),
            count_if(col("vaccination_status") == COMPLETED).alias("completed"),
        )
    )
    cohort_window = Window.partitionBy("series_id", "birth_year")
    patients, rate = col("patients"), col("rate")
    practice_stats = (
        by_birth_year.withColumn(
            "rate",
            F.sum("completed").over(cohort_window)
            / F.sum(patients).over(cohort_window),
        )
        .groupBy("practice_id", "series_id")
        .agg(
            F.sum(patients).alias("patients"),
            F.sum("completed").alias("completed"),
            F.sum(patients * rate).alias("expected"),
            sqrt(F.sum(patients * rate * (1 - rate))).alias("std_dev"),
        )
    )
    residual = col("completed") - col("expected")
    limit = col("std_dev") * std_devs + OUTLIER_TOLERANCE
    outlier = (
        when(residual <= -limit, "low")
        .when(residual >= limit, "high")
        .otherwise("within")
    )
    return practice_stats.withColumn("outlier", outlier)

"""Statistical disclosure control for published coverage tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, struct, when

from doseledger.plans.coverage.areas import (
    AREA_COLUMNS,
    AREA_LEVELS,
    count_statuses_by_practice,
    roll_up_areas,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def publishable_coverage_tables(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, min_count: int = 5
) -> DataFrame:
    """Return series completion by area, suppressing small counts that could identify a patient.

    Primary suppression applies if fewer than ``min_count`` of a row's patients completed the series, or fewer
    than that did not. This includes zero, which would reveal the status of everyone in the area. Secondary
    suppression ensures that no suppressed row, and no unsafe sum of suppressed rows, can be derived by
    subtracting the published rows from their parent totals. Suppressed rows stay in the table with
    ``suppressed`` set and null metrics; the table does not distinguish primary from secondary suppression.

    Only the completed count is protected. Series that start at the same age have the same ``patients``, so a
    suppressed row's value may be published under another series, or be derivable from the rows of several.
    The protection covers exact differencing within one release. It does not stop a reader from bounding
    a suppressed value, or from comparing releases for different dates.
    """
    areas = suppress_areas(_area_counts(Snapshot(spark, source, as_of)), min_count)
    metrics = {
        "patients": col("patients"),
        "completed": col("completed"),
        "coverage": col("completed") / col("patients"),
    }
    masked_metrics = (
        when(~col("suppressed"), metric).alias(name) for name, metric in metrics.items()
    )
    return areas.select(
        "area_level", *AREA_COLUMNS, "series_id", *masked_metrics, "suppressed"
    )


def _area_counts(snapshot: Snapshot) -> DataFrame:
    """Roll up counts by area. Ids absent from the practice table are pooled with null ids and not published."""
    counts = count_statuses_by_practice(snapshot).withColumnRenamed(
        "practice_id", "registered_at"
    )
    practices = snapshot.table("practice", *AREA_COLUMNS)
    enriched = counts.join(
        practices, col("registered_at") == col("practice_id"), "left"
    )
    return roll_up_areas(enriched, "patients", "completed")


def suppress_areas(areas: DataFrame, min_count: int) -> DataFrame:
    """Add a ``suppressed`` flag to the ``patients`` and ``completed`` counts of every area level, top-down.

    Secondary suppression is applied to an area's smallest safe child if the sum of its unsafe children is
    still unsafe, or if the area is suppressed and all its children would be published. One additional row
    is always enough, because a sum that includes a safe row is safe.
    """

    def is_unsafe(patients: Column, completed: Column) -> Column:
        return least(completed, patients - completed) < min_count

    suppressed = col("suppressed")
    areas = areas.withColumn("suppressed", is_unsafe(col("patients"), col("completed")))
    for depth, (parent_level, child_level) in enumerate(
        zip(AREA_LEVELS, AREA_LEVELS[1:])
    ):
        is_parent = col("area_level") == parent_level
        is_child = col("area_level") == child_level
        window = Window.partitionBy("series_id", *AREA_COLUMNS[:depth])
        masked_patients = F.sum(when(is_child & suppressed, col("patients"))).over(
            window
        )
        masked_completed = F.sum(when(is_child & suppressed, col("completed"))).over(
            window
        )
        at_risk = coalesce(
            is_unsafe(masked_patients, masked_completed),
            bool_or(is_parent & suppressed).over(window),
        )
        safe_child = when(
            is_child & ~suppressed, struct("patients", AREA_COLUMNS[depth])
        )
        is_secondary = at_risk & (safe_child == F.min(safe_child).over(window))
        areas = areas.withColumn(
            "suppressed", suppressed | is_secondary.eqNullSafe(True)
        )
    return areas

"""Co-administration of vaccine series at the same visit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    sort_array,
    when,
)

from doseledger.plans.series.history import get_administered_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def coadministration_pairs(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count visits and patients for each pair of series administered to a patient on the same day.

    ``overlap`` is the Jaccard index: visits with both series divided by visits with either. Visits and
    patients are pre-aggregated by series combination, which has low cardinality, and only the combinations
    are exploded into pairs. Self-pairs provide each series' total visit count.
    """
    series_a = col("series_id_a")
    series_b = col("series_id_b")
    joint_visits = col("visits_together")
    pairs = (
        _count_series_combinations(Snapshot(spark, source, as_of))
        .withColumn("series_id_b", explode("companions"))
        .filter(series_a <= series_b)
        .groupBy(series_a, series_b)
        .agg(
            F.sum("visits").alias("visits_together"),
            F.sum("patients").alias("patients"),
        )
    )
    series_visits = F.max(when(series_a == series_b, joint_visits))
    return (
        pairs.withColumn("visits_a", series_visits.over(Window.partitionBy(series_a)))
        .withColumn("visits_b", series_visits.over(Window.partitionBy(series_b)))
        .filter(series_a < series_b)
        .withColumn(
            "overlap", joint_visits / (col("visits_a") + col("visits_b") - joint_visits)
        )
    )


def _count_series_combinations(snapshot: Snapshot) -> DataFrame:
    """Count visits and patients per series and exact set of co-administered series (``companions``).

    A patient's set is the union over all their visits with the series. Set size is bounded by the schedule.
    """
    visits = (
        get_administered_doses(snapshot)
        .groupBy("patient_id", "dose_date")
        .agg(sort_array(collect_list("series_id")).alias("companions"))
        .withColumn("series_id_a", explode("companions"))
    )
    coadministered_series = sort_array(
        array_distinct(flatten(collect_set("companions")))
    )
    patients = visits.groupBy("patient_id", "series_id_a").agg(
        coadministered_series.alias("companions")
    )
    visit_counts = visits.groupBy("series_id_a", "companions").agg(
        count("*").alias("visits")
    )
    patient_counts = patients.groupBy("series_id_a", "companions").agg(
        count("*").alias("patients")
    )
    return visit_counts.unionByName(patient_counts, allowMissingColumns=True)

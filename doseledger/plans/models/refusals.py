"""Frequent itemset mining of vaccines that are refused together."""

from datetime import date
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, product, size

from doseledger.functions.events import is_refusal
from doseledger.functions.text import format_id_list
from doseledger.plans.series.events import series_records
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows


def refusal_patterns(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    min_percent: float = 5,
) -> DataFrame:
    """Find sets of series refused by at least ``min_percent`` of patients with a refusal (minimum two patients).

    ``support`` is the fraction of those patients who refused the set. ``lift`` is the support divided by its
    expected value if refusals were independent. Uses FP-growth, which avoids enumerating each patient's subsets.
    """
    snapshot = Snapshot(spark, source, as_of)
    refusals_df = checkpoint_rows(
        series_records(snapshot, only=is_refusal())
        .groupBy("patient_id")
        .agg(collect_set("series_id").alias("items"))
        .join(snapshot.cohort, "patient_id", "semi")
        .select("items")
    )
    patient_count = max(refusals_df.count(), 1)
    min_patients = max(ceil(patient_count * min_percent / 100), 2)
    # FP-growth converts minSupport back to a count; subtract 0.5 so floating-point error cannot change that count.
    fp_growth = FPGrowth(
        minSupport=min((min_patients - 0.5) / patient_count, 1.0),
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    itemsets_df = fp_growth.fit(refusals_df).freqItemsets.select(
        "items",
        size("items").alias("set_size"),
        col("freq").alias("patients"),
        (col("freq") / patient_count).alias("support"),
        explode("items").alias("series_id"),
    )
    # An itemset's support never exceeds that of its items, so the maximum is the single-item support.
    item_support = F.max("support").over(Window.partitionBy("series_id"))
    return (
        itemsets_df.withColumn("own_support", item_support)
        .filter((col("set_size") > 1) & (col("patients") >= min_patients))
        .groupBy(
            format_id_list("items").alias("series_ids"),
            "set_size",
            "patients",
            "support",
        )
        .agg((col("support") / product("own_support")).alias("lift"))
    )

"""Approximate distinct counts and quantiles from fixed-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    year,
)

from doseledger.operators.lookups import lookup_join
from doseledger.plans.series.history import get_administered_doses, ranked_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder

# 2^14 HyperLogLog registers take 16 KB and give a standard error of about 0.8%.
SKETCH_REGISTERS_LOG2 = 14

# The rank error of a percentile is at most the group size divided by this value.
CENTILE_ACCURACY = 1000


def approx_patients_reached(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count doses and approximate distinct patients per series and year, with all subtotals (null means all).

    One HyperLogLog sketch per series and year is stored in the ``patient_sketches`` table. Totals are computed
    by merging the sketches, so other groupings can be derived later without rescanning the records.
    """
    sketch_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/patient_sketches"
    )
    # Hash the id first so that empty ids are counted; the sketch would otherwise ignore them.
    sketch = hll_sketch_agg(xxhash64("patient_id"), SKETCH_REGISTERS_LOG2)
    sketch_table.replace(
        get_administered_doses(Snapshot(spark, source, as_of))
        .groupBy("series_id", year("dose_date").alias("dose_year"))
        .agg(count("*").alias("doses"), sketch.alias("sketch"))
    )
    approx_patients = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "approx_patients"
    )
    return (
        sketch_table.read()
        .cube("series_id", "dose_year")
        .agg(F.sum("doses").alias("doses"), approx_patients)
    )


def approx_dose_age_quantiles(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    centiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate the given ``centiles`` of age at administration, per rule and practice region."""
    snapshot = Snapshot(spark, source, as_of)
    regions = snapshot.table("practice", "practice_id", "region_name")
    ages = percentile_approx(
        "dose_age_days", [centile / 100 for centile in centiles], CENTILE_ACCURACY
    )
    age_by_centile = map_from_arrays(lit(list(centiles)), ages)
    return (
        lookup_join(ranked_doses(snapshot), regions, "practice_id", "left")
        .groupBy("vaccine_id", "region_name")
        .agg(count("*").alias("doses"), age_by_centile.alias("ages"))
        .select("*", explode("ages").alias("centile", "approx_age_days"))
        .select("vaccine_id", "region_name", "centile", "doses", "approx_age_days")
    )

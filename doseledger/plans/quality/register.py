"""Data quality checks for the patient register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from doseledger.operators.lookups import lookup_join
from doseledger.plans.snapshot import Snapshot, is_live
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def patient_register_audit(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find register errors that exclude or double-count a patient in the reports, with affected row counts.

    Rows with a null id are reported only as missing_id. The other findings are bad_flag and, for live rows,
    missing_birth, future_birth, unknown_practice, repeated_live and conflicting_birth.
    """
    snapshot = Snapshot(spark, source, as_of)
    register = snapshot.table(
        "patient_identifiable",
        "patient_id",
        "date_of_birth",
        "is_deleted",
        "practice_id",
    )
    practices = snapshot.table("practice", "practice_id").withColumn(
        "is_known", lit(True)
    )

    is_live_row = is_live()
    birth_date = col("date_of_birth")
    live_row_count = count_if(is_live_row)
    live_birth_date = when(is_live_row, birth_date)
    checks = {
        "bad_flag": count_if(~col("is_deleted").isin(0, 1).eqNullSafe(True)),
        "missing_birth": count_if(is_live_row & birth_date.isNull()),
        "future_birth": count_if(live_birth_date > as_of),
        "unknown_practice": count_if(is_live_row & isnull("is_known")),
        "repeated_live": when(live_row_count > 1, live_row_count),
        "conflicting_birth": when(
            F.min(live_birth_date) < F.max(live_birth_date), live_row_count
        ),
    }
    has_id = isnotnull("patient_id")
    return (
        lookup_join(register, practices, "practice_id", "left")
        .groupBy("patient_id")
        .agg(
            when(~has_id, count("*")).alias("missing_id"),
            *(
                when(has_id, row_count).alias(finding)
                for finding, row_count in checks.items()
            ),
        )
        .unpivot("patient_id", None, "finding", "row_count")
        .filter(col("row_count") > 0)
    )

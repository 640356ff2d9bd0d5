"""Status report checks: reconciliation, changes over time and sampling for audit against clinical notes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    row_number,
    sha2,
    when,
)

from doseledger.functions.dates import age_in_days, shift_months, utc_date
from doseledger.functions.events import is_valid_administration
from doseledger.functions.status import STATUSES, status_aggregates, vaccination_status
from doseledger.operators.joins import colocated_join
from doseledger.plans.doses.status import dose_statuses
from doseledger.plans.series.events import SERIES_KEY, series_records
from doseledger.plans.series.ledger import build_series_grid
from doseledger.plans.series.status import series_statuses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source


def status_report_reconciliation(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count patients per vaccine by their statuses in the dose-level and series-level reports.

    ``dose_statuses`` is a ``|``-delimited list of a patient's distinct dose-level statuses for the vaccine.
    Rows where ``agrees`` is false count the patients whose status differs between the two reports.
    """
    snapshot = Snapshot(spark, source, as_of)
    join_keys = ["patient_id", "vaccine_name"]
    distinct_statuses = (
        when(bool_or(col("vaccination_status") == status), status)
        for status in sorted(STATUSES)
    )
    dose_report = (
        dose_statuses(snapshot)
        .filter(isnotnull("patient_id"))
        .groupBy(join_keys)
        .agg(concat_ws("|", *distinct_statuses).alias("dose_statuses"))
    )
    series_report = series_statuses(snapshot).select(
        *join_keys, col("vaccination_status").alias("series_status")
    )
    return (
        colocated_join(
            dose_report, snapshot.by_patient(series_report), *join_keys, "left"
        )
        .groupBy("vaccine_name", "dose_statuses", "series_status")
        .agg(count("*").alias("patients"))
        .withColumn("agrees", col("dose_statuses").eqNullSafe(col("series_status")))
    )


def status_transitions(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    months_back: int = 12,
) -> DataFrame:
    """Count patients per series by their current status and their status ``months_back`` months earlier.

    The earlier status uses the records entered by the end of the cutoff date (UTC), with the current cohort
    and delete flags. It is null if the patient had not yet reached the series' starting age. Both statuses
    are computed in a single pass.
    """
    snapshot = Snapshot(spark, source, as_of)
    cutoff_date = shift_months(as_of, -months_back)
    known_at_cutoff = col("known_then")
    facts = (
        series_records(snapshot, "observation_id", "recorded_at")
        .select(
            *SERIES_KEY,
            "kind",
            "observation_id",
            (utc_date("recorded_at") <= cutoff_date).alias("known_then"),
        )
        .distinct()
        .groupBy(SERIES_KEY)
        .agg(
            bit_or(when(known_at_cutoff, col("kind"))).alias("kind_then"),
            count_if(known_at_cutoff & is_valid_administration()).alias("given_then"),
            *status_aggregates(lit(1)),
        )
    )
    required_doses = col("required_doses")
    open_at_cutoff = age_in_days(lit(cutoff_date)) >= col("opens_days")
    previous_status = when(
        open_at_cutoff, vaccination_status(required_doses, "kind_then", "given_then")
    )
    return (
        build_series_grid(snapshot, facts)
        .groupBy(
            "series_id",
            previous_status.alias("status_then"),
            vaccination_status(required_doses).alias("status_now"),
        )
        .agg(count("*").alias("patients"))
    )


def status_audit_sample(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    per_stratum: int = 20,
) -> DataFrame:
    """Sample up to ``per_stratum`` patients per series and status, with weights that sum to the report totals.

    The sample takes the smallest SHA-256 digests of ``patient_id:vaccine_name``, so an auditor can reproduce
    it with any tool. Spark keeps only each task's top-ranked rows per stratum before the shuffle.
    """
    stratum_cols = ["series_id", "vaccination_status"]
    report = series_statuses(Snapshot(spark, source, as_of))
    statuses = report.select("patient_id", "vaccine_name", *stratum_cols)
    stratum_sizes = statuses.groupBy(stratum_cols).agg(count("*").alias("stratum_size"))

    sample_hash = sha2(concat_ws(":", "patient_id", "vaccine_name"), 256)
    sample_window = Window.partitionBy(stratum_cols).orderBy(sample_hash, "patient_id")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        statuses.withColumn("draw_order", row_number().over(sample_window))
        .filter(col("draw_order") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(
            "patient_id",
            *stratum_cols,
            "draw_order",
            "stratum_size",
            weight.alias("weight"),
        )
    )

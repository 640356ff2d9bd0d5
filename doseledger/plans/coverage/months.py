"""Monthly coverage and activity reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    try_divide,
)

from doseledger.functions.dates import (
    age_in_days,
    month_start,
    month_starts,
    shift_months,
)
from doseledger.functions.events import is_refusal, is_wrong_product
from doseledger.plans.series.events import SERIES_KEY, aggregate_event_days, is_dose
from doseledger.plans.series.ledger import dose_date, build_rule_grid, series_facts
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder


def coverage_month_ends(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 24,
) -> DataFrame:
    """Backfill and return the coverage of every rule at each of the last ``months`` month ends.

    Each month counts the patients in the current cohort who were within the rule's age range at month end,
    and how many of them had received the dose by then. The ``coverage_month_ends`` table is partitioned by
    month end. Existing partitions are left unchanged; all missing ones are computed in one pass.
    """
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/coverage_month_ends",
        partition_by="month_end",
    )
    open_month_start = (as_of + timedelta(days=1)).replace(day=1)
    requested_months = {
        shift_months(open_month_start, -offset) - timedelta(days=1)
        for offset in range(months)
    }
    is_requested = col("month_end").isin(requested_months)

    existing = (
        table.read().filter(is_requested).select("month_end").distinct().collect()
        if table.exists()
        else []
    )
    missing_months = requested_months - {row.month_end for row in existing}
    if missing_months:
        table.append(
            _coverage_on(Snapshot(spark, source, as_of), sorted(missing_months))
        )
    return table.read().filter(is_requested)


def _coverage_on(snapshot: Snapshot, month_ends: list[date]) -> DataFrame:
    exploded_month_end = explode(lit(month_ends)).alias("month_end")
    lookback_days = (snapshot.as_of - month_ends[0]).days
    max_age = col("maximum_age_days").cast("long") + lookback_days
    counts = (
        build_rule_grid(snapshot, series_facts(snapshot), oldest=max_age)
        .select("*", exploded_month_end)
        .filter(
            age_in_days("month_end").between(
                col("eligible_age_from_days"), col("maximum_age_days")
            )
        )
        .groupBy("month_end", "vaccine_id")
        .agg(
            count("*").alias("in_window"),
            count_if(dose_date(col("dose_position")) <= col("month_end")).alias(
                "covered"
            ),
        )
    )
    return (
        snapshot.schedule.table.select(exploded_month_end, "vaccine_id")
        .join(counts, ["month_end", "vaccine_id"], "left")
        .fillna(0, ["in_window", "covered"])
        .withColumn("coverage", try_divide("covered", "in_window"))
    )


def monthly_activity(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count doses, patients who refused and patients given a wrong product, per series and month.

    Every month since the cohort's earliest possible birth date has a row, zero-filled if it had no activity.
    Each row includes the rolling 12-month dose total and the doses in the same month of the previous year.
    """
    snapshot = Snapshot(spark, source, as_of)
    counts = (
        aggregate_event_days(snapshot)
        .groupBy(*SERIES_KEY, month_start("event_date").alias("month_start"))
        .agg(count_if(is_dose(as_of)).alias("doses"), bit_or("kind").alias("kind"))
        .groupBy("series_id", "month_start")
        .agg(
            F.sum("doses").alias("doses"),
            count_if(is_refusal()).alias("refusing_patients"),
            count_if(is_wrong_product()).alias("wrong_product_patients"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("month_start")
    return (
        build_series_month_grid(snapshot, snapshot.earliest_birth, as_of)
        .join(counts, ["series_id", "month_start"], "left")
        .fillna(0)
        .withColumn(
            "doses_12_months", F.sum("doses").over(series_window.rowsBetween(-11, 0))
        )
        .withColumn("doses_year_before", lag("doses", 12).over(series_window))
    )


def build_series_month_grid(
    snapshot: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Build a date spine with one row per series and ``month_start``, so reports can include empty months."""
    series = snapshot.schedule.table.groupBy("vaccine_name").agg(
        F.min("vaccine_id").alias("series_id")
    )
    return series.select(
        "series_id", explode(month_starts(start_date, end_date)).alias("month_start")
    )

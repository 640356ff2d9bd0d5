"""Build one timeline per patient from overlapping, nested or open-ended registrations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder

# Added to epoch days so that dates before 1970 also map to positive numbers.
_DAY_OFFSET = 1 << 31


def registration_timeline(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each patient's responsible practice as numbered spells up to ``as_of``.

    Where registrations overlap, the latest start date takes precedence, with ties broken by the highest ID. An
    older registration therefore resumes when a newer one ends. Gaps after the first registered day become spells
    with a null practice. Invalid rows are written to ``registration_quarantine`` with their ``reason``.
    """
    snapshot = Snapshot(spark, source, as_of)
    invalid_rows = (
        snapshot.table("practice_registration")
        .withColumn("reason", _reject_reason())
        .dropna(subset="reason")
    )
    StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/registration_quarantine"
    ).replace(invalid_rows)
    return build_registration_spells(snapshot)


def build_registration_spells(snapshot: Snapshot) -> DataFrame:
    """Build the rows of ``registration_timeline``, partitioned by patient."""
    as_of = lit(snapshot.as_of)
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    periods = snapshot.table("practice_registration").filter(
        _reject_reason().isNull() & (col("start_date") <= as_of)
    )
    boundaries = _practice_at_boundaries(
        periods.withColumn("end_date", least("end_date", as_of))
    )
    is_change = ~col("practice_id").eqNullSafe(lag("practice_id").over(patient_window))
    return (
        boundaries.filter(col("day") <= as_of)
        .withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "patient_id",
            row_number().over(patient_window).alias("spell_no"),
            "practice_id",
            col("day").alias("from_date"),
            coalesce(date_sub(lead("day").over(patient_window), 1), as_of).alias(
                "to_date"
            ),
        )
    )


def _reject_reason() -> Column:
    return (
        when(isnull("patient_id"), "no_patient")
        .when(isnull("practice_id"), "no_practice")
        .when(isnull("start_date"), "no_start")
        .when(col("end_date") < col("start_date"), "ends_before_start")
    )


def _practice_at_boundaries(periods: DataFrame) -> DataFrame:
    """Return the responsible practice on each date where it can change, without a range join.

    Dates are recursively bisected, as in an interval tree. Each period spans the midpoint of one block, whose
    halves are 2 ** ``level`` days long. It covers the first half from its start date and the second half up to
    its end date, so the highest-priority registration for a level and day is a running maximum towards the
    midpoint. Periods are aggregated by endpoint before the shuffle by patient, which leaves at most one row
    per patient, level and day.
    """

    def to_day_number(column_name: str) -> Column:
        return unix_date(column_name).cast("long") + _DAY_OFFSET

    level = (
        length(F.bin(to_day_number("start_date").bitwiseXOR(to_day_number("end_date"))))
        - 1
    )
    endpoints = (
        periods.withColumn("end", explode(array("start_date", "end_date")))
        .groupBy("patient_id", "end", level.alias("own_level"))
        .agg(
            F.max(struct("start_date", "registration_id", "practice_id")).alias("claim")
        )
    )
    query_points = (
        endpoints.withColumn(
            "levels", collect_set("own_level").over(Window.partitionBy("patient_id"))
        )
        .withColumn("level", explode("levels"))
        .withColumn("day", explode(array("end", date_add("end", 1))))
        .withColumn(
            "half", call_function("shiftright", to_day_number("day"), col("level"))
        )
        .withColumn(
            "inwards",
            when(col("half") % 2 == 0, to_day_number("day")).otherwise(
                -to_day_number("day")
            ),
        )
    )
    registration = when(
        (col("level") == col("own_level")) & (col("day") == col("end")), col("claim")
    )
    half_block_window = Window.partitionBy("patient_id", "level", "half").orderBy(
        "inwards"
    )
    best_per_level = query_points.withColumn(
        "strongest", F.max(registration).over(half_block_window)
    )
    return best_per_level.groupBy("patient_id", "day").agg(
        F.max("strongest")["practice_id"].alias("practice_id")
    )

"""Safety signal detection for clinical findings that cluster shortly after vaccination."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_date,
)

from doseledger.functions.codes import incompatible_codes, rule_codes
from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import materialize_lookup
from doseledger.plans.series.history import get_administered_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

# Dates are bucketed into bands of this many days. Each day is one bit in its band's bitmask.
BAND_DAYS = 60


def post_dose_safety_screen(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    window_days: int = 28,
    threshold: float = 4.0,
) -> DataFrame:
    """Compare post-dose and pre-dose finding counts for each series and clinical code.

    A finding is a distinct patient, date and known code that no rule references. It counts as post-dose or pre-dose
    if it falls 1 to ``window_days`` days after or before one of the patient's doses, and is excluded if it is both.
    Only doses with both full windows between birth and ``as_of`` are used, so patients act as their own controls.
    ``score`` is the difference between the counts divided by the square root of their sum. ``signal`` flags scores
    above ``threshold``; it calls for review and is not evidence of harm.

    To avoid a many-to-many join with doses, each finding joins to one bitmask row per series on patient and band.
    This also spreads skewed keys, such as placeholder patient IDs, across bands.
    """
    snapshot = Snapshot(spark, source, as_of)
    event_day = unix_date("event_date")
    is_after, is_before = (
        getbit(mask_col, pmod(event_day, lit(BAND_DAYS))) == 1
        for mask_col in ("after", "before")
    )
    findings_df = _non_vaccine_records(snapshot).withColumn(
        "band", _band_index(event_day)
    )
    in_window_df = findings_df.join(
        _build_window_bitmasks(snapshot, window_days), ["patient_id", "band"]
    ).filter(is_after != is_before)
    after_count = count_if(is_after)
    before_count = count_if(is_before)
    score = (after_count - before_count) / sqrt(after_count + before_count)
    return in_window_df.groupBy("series_id", col("code").alias("core_concept_id")).agg(
        after_count.alias("findings_after"),
        before_count.alias("findings_before"),
        count_distinct("patient_id").alias("patients"),
        score.alias("score"),
        (score > threshold).alias("signal"),
    )


def _non_vaccine_records(snapshot: Snapshot) -> DataFrame:
    vaccine_codes_df = snapshot.schedule.table.select(
        explode(concat(rule_codes(), incompatible_codes()))
    )
    other_codes_df = materialize_lookup(
        snapshot.schedule.known_codes.subtract(vaccine_codes_df).toDF("code")
    )
    return hashed_join(
        snapshot.live_records().dropna(), other_codes_df, "code", "semi"
    ).distinct()


def _build_window_bitmasks(snapshot: Snapshot, window_days: int) -> DataFrame:
    """Build bitmasks of the days in the windows ``after`` and ``before`` a dose, per patient, band and series."""
    cutoff_date = snapshot.as_of - timedelta(days=window_days)
    dose_day = unix_date("dose_date")
    observable_df = get_administered_doses(snapshot).filter(
        (col("dose_age_days") >= window_days) & (col("dose_date") <= cutoff_date)
    )
    bands = sequence(
        _band_index(dose_day - window_days), _band_index(dose_day + window_days)
    )

    def mask_before(end_day: Column) -> Column:
        bit_count = least(
            greatest(end_day - col("band") * BAND_DAYS, lit(0)), lit(BAND_DAYS)
        )
        return call_function("shiftleft", lit(1).cast("bigint"), bit_count) - 1

    return (
        observable_df.withColumn("band", explode(bands))
        .groupBy("patient_id", "band", "series_id")
        .agg(
            bit_or(
                mask_before(dose_day + window_days + 1) - mask_before(dose_day + 1)
            ).alias("after"),
            bit_or(mask_before(dose_day) - mask_before(dose_day - window_days)).alias(
                "before"
            ),
        )
    )


def _band_index(epoch_day: Column) -> Column:
    return floor(epoch_day / BAND_DAYS).cast("int")

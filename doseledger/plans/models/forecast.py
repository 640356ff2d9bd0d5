"""Monthly dose forecast, backtested on the past year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from doseledger.functions.dates import (
    calendar_months_between,
    month_start,
    month_starts,
    shift_months,
)
from doseledger.plans.coverage.months import build_series_month_grid
from doseledger.plans.series.history import get_administered_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

MONTHS_PER_YEAR = 12


def monthly_dose_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    history_years: int = 5,
) -> DataFrame:
    """Forecast doses per series for the twelve months up to ``as_of``, using the preceding years as history.

    Demand depends on the number of children reaching each age, so the model estimates each series' doses per
    patient by age in months, applies those rates to the cohort's monthly age distribution, and adjusts for
    seasonality. Actual and prior-year dose counts are included for comparison.
    """
    snapshot = Snapshot(spark, source, as_of)
    forecast_from = shift_months(as_of.replace(day=1), 1 - MONTHS_PER_YEAR)
    history_from = shift_months(forecast_from, -history_years * MONTHS_PER_YEAR)
    monthly_df = (
        build_series_month_grid(snapshot, history_from, as_of)
        .join(
            _expected_by_age(snapshot, history_from, forecast_from),
            ["series_id", "month_start"],
            "left",
        )
        .fillna(0)
    )
    prior_year_doses = lag("actual_doses", MONTHS_PER_YEAR).over(
        Window.partitionBy("series_id").orderBy("month_start")
    )
    return (
        _with_seasonal_factor(monthly_df, forecast_from)
        .select(
            "series_id",
            "month_start",
            "actual_doses",
            prior_year_doses.alias("doses_year_before"),
            (col("expected") * col("seasonal_factor")).alias("forecast_doses"),
        )
        .filter(col("month_start") >= forecast_from)
    )


def _expected_by_age(
    snapshot: Snapshot, history_from: date, forecast_from: date
) -> DataFrame:
    """Return ``actual_doses`` per series and month, with the doses ``expected`` from historical rates by age."""
    month = col("month_start")
    patient_count = col("patients")
    is_history = month < forecast_from
    age_months = calendar_months_between("date_of_birth", month).alias("age_months")
    population_df = (
        snapshot.cohort.groupBy(month_start("date_of_birth").alias("date_of_birth"))
        .agg(count("*").alias("patients"))
        .withColumn("month_start", explode(month_starts(history_from, snapshot.as_of)))
        .select(month, age_months, patient_count)
        .withColumn(
            "history_patients",
            F.sum(when(is_history, patient_count)).over(
                Window.partitionBy("age_months")
            ),
        )
    )
    doses_by_age_df = (
        get_administered_doses(snapshot)
        .filter(col("dose_date") >= history_from)
        .withColumn("month_start", month_start("dose_date"))
        .groupBy("series_id", age_months, month)
        .agg(count("*").alias("doses"))
        .groupBy("series_id", "age_months")
        .agg(
            F.sum(when(is_history, col("doses"))).alias("history_doses"),
            map_from_entries(collect_list(struct(month, "doses"))).alias(
                "doses_by_month"
            ),
        )
    )
    return (
        doses_by_age_df.join(population_df, "age_months")
        .groupBy("series_id", month)
        .agg(
            F.sum(try_element_at("doses_by_month", month)).alias("actual_doses"),
            F.sum(col("history_doses") / col("history_patients") * patient_count).alias(
                "expected"
            ),
        )
    )


def _with_seasonal_factor(monthly_df: DataFrame, forecast_from: date) -> DataFrame:
    """Add each calendar month's historical ratio of actual to expected doses, shrunk towards 1.

    With no seasonality, twelve months give a chi-squared statistic of about 11. Deviations are weighted by the
    fraction of the statistic above that value (James-Stein shrinkage) to avoid fitting noise as seasonality.
    """
    is_history = col("month_start") < forecast_from
    month_window = Window.partitionBy("series_id", F.month("month_start"))
    observed, expected = col("seen"), col("due")
    # Sum over the forecast year, which contains each calendar month exactly once.
    chi_squared = F.sum(
        when(~is_history, try_divide((observed - expected) ** 2, expected))
    ).over(Window.partitionBy("series_id"))
    seasonal_weight = greatest(
        1 - try_divide(lit(MONTHS_PER_YEAR - 1), chi_squared), lit(0.0)
    )
    totals = {
        "seen": F.sum(when(is_history, col("actual_doses"))).over(month_window),
        "due": F.sum(when(is_history, col("expected"))).over(month_window),
    }
    factor = 1 + seasonal_weight * zeroifnull(try_divide(observed, expected) - 1)
    return (
        monthly_df.repartition("series_id")
        .withColumns(totals)
        .withColumn("seasonal_factor", factor)
    )

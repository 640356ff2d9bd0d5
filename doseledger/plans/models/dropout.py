"""Predict which children will drop out of the programme after their first year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    row_number,
    when,
)

from doseledger.functions.dates import age_in_days
from doseledger.functions.events import is_refusal
from doseledger.plans.schedule import dose_position_for_rank
from doseledger.plans.series.events import SERIES_KEY, aggregate_event_days, is_dose
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows

DAYS_PER_YEAR = 365

# Cap on the mean delay feature; longer delays add no predictive information.
MAX_DELAY_DAYS = 60

FEATURES = ["log_doses", "delay_days", "has_refused"]
REGULARISATION = 0.01


def second_year_dropout_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    train_born_before: date = date(2018, 1, 1),
) -> DataFrame:
    """Predict the ``risk`` that a child aged one or older receives no doses in their second year of life.

    Trains a logistic regression on patients born before ``train_born_before`` and scores the rest. The features
    are the first year's dose count, mean delay and refusal flag. ``dropped_out`` is the observed label, or null
    if the second year has not ended, so the result also serves as a holdout set for evaluating the model.
    """
    features_df = checkpoint_rows(_first_year_histories(Snapshot(spark, source, as_of)))
    is_training = col("date_of_birth") < train_born_before
    risk = _fit_risk_model(features_df.filter(is_training & isnotnull("dropped_out")))
    return features_df.filter(~is_training).select(
        "patient_id", "first_year_doses", "dropped_out", risk.alias("risk")
    )


def _first_year_histories(snapshot: Snapshot) -> DataFrame:
    """Build each child's label and features. The features use only events dated before the first birthday."""
    event_age = age_in_days("event_date")
    has_dose = is_dose(snapshot.as_of)
    in_first_year = event_age < DAYS_PER_YEAR
    rank = row_number().over(
        Window.partitionBy(*SERIES_KEY, has_dose).orderBy("event_date")
    )
    mean_delay = avg(
        when(has_dose & in_first_year, event_age - col("eligible_age_from_days"))
    ).cast("int")
    histories_df = (
        aggregate_event_days(snapshot)
        .filter(event_age < 2 * DAYS_PER_YEAR)
        .withColumn("rank", rank)
        .join(snapshot.schedule.rules, "series_id")
        .filter(col("dose_position") == dose_position_for_rank("rank"))
        .groupBy("patient_id")
        .agg(
            count_if(has_dose & in_first_year).cast("int").alias("first_year_doses"),
            least(greatest(mean_delay, lit(0)), lit(MAX_DELAY_DAYS)).alias(
                "delay_days"
            ),
            bool_or(is_refusal() & in_first_year).cast("int").alias("has_refused"),
            bool_or(has_dose & ~in_first_year).cast("int").alias("stayed"),
        )
    )
    return (
        snapshot.cohort.filter(col("age_days") >= DAYS_PER_YEAR)
        .join(histories_df, "patient_id", "left")
        .fillna(0, histories_df.columns)
        .withColumn("log_doses", log1p("first_year_doses"))
        .withColumn(
            "dropped_out", when(col("age_days") >= 2 * DAYS_PER_YEAR, 1 - col("stayed"))
        )
        .select(
            "patient_id", "date_of_birth", "first_year_doses", "dropped_out", *FEATURES
        )
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Return the fitted probability as an expression over ``FEATURES``, or 0.5 if the training set is empty."""
    weighted_df = checkpoint_rows(training_df.groupBy("dropped_out", *FEATURES).count())
    if weighted_df.isEmpty():
        return lit(0.5)
    regression = LogisticRegression(
        labelCol="dropped_out",
        weightCol="count",
        family="binomial",
        regParam=REGULARISATION,
    )
    model = regression.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted_df)
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

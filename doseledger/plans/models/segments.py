"""Patient segmentation by vaccine uptake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from doseledger.functions.dates import age_in_days
from doseledger.functions.events import DECLINED
from doseledger.functions.status import COMPLETED, status_aggregates, vaccination_status
from doseledger.operators.clustering import MAX_ITERATIONS, fit_centres, nearest_centre
from doseledger.plans.series.events import SERIES_KEY, aggregate_event_days, is_dose
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows

SHARE_COLUMNS = ["completed_share", "declined_share", "delayed_share"]

# A series' first dose is delayed if it was given more than this many days after the patient became eligible.
DELAYED_AFTER_DAYS = 30


def patient_uptake_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    segments: int = 4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster patients into ``segments`` by their shares of completed, declined and late-started series.

    Uses k-means, initialised from equal-width bins of ``completed_share``. Segments are numbered in descending
    order of completion and are unlabelled; use their mean shares to interpret them (e.g. on time or delayed).
    Patients not yet old enough for any series are excluded. Warns if k-means has not converged after
    ``max_iterations``.
    """
    shares_df = checkpoint_rows(_uptake_shares(Snapshot(spark, source, as_of)))
    weighted_df = checkpoint_rows(shares_df.groupBy(SHARE_COLUMNS).count())
    initial_cluster = least(floor(col("completed_share") * segments), lit(segments - 1))
    centroids = fit_centres(
        weighted_df, SHARE_COLUMNS, "count", initial_cluster, segments, max_iterations
    )
    return shares_df.withColumn("segment", nearest_centre(SHARE_COLUMNS, centroids))


def _uptake_shares(snapshot: Snapshot) -> DataFrame:
    """Compute each patient's shares of completed, declined and delayed series.

    Statuses count only for series the patient is old enough for; first doses count regardless.
    """
    first_dose_rules_df = snapshot.schedule.rules.filter(col("dose_position") == 1)
    first_dose_age = F.min(
        when(is_dose(snapshot.as_of), age_in_days("event_date"))
    ).alias("first_dose_age")
    status = when(
        col("age_days") >= col("opens_days"), vaccination_status(col("required_doses"))
    )
    delay = col("first_dose_age") - col("eligible_age_from_days")
    uptake_df = (
        aggregate_event_days(snapshot)
        .groupBy(*SERIES_KEY, "age_days")
        .agg(first_dose_age, *status_aggregates(col("records")))
        .join(first_dose_rules_df, "series_id")
        .groupBy("patient_id")
        .agg(
            count_if(status == COMPLETED).alias("completed"),
            count_if(status == DECLINED).alias("declined"),
            try_divide(count_if(delay > DELAYED_AFTER_DAYS), count(delay)).alias(
                "delayed_share"
            ),
        )
    )
    eligible_series_df = snapshot.join_by_age(
        snapshot.cohort, snapshot.schedule.series, youngest=col("opens_days")
    )
    return (
        eligible_series_df.groupBy("patient_id")
        .agg(count("*").alias("series"))
        .join(uptake_df, "patient_id", "left")
        .select(
            "patient_id",
            (col("completed") / col("series")).alias("completed_share"),
            (col("declined") / col("series")).alias("declined_share"),
            "delayed_share",
        )
        .fillna(0.0)
    )

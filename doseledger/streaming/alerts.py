"""Generate wrong-product alerts from the observation change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from doseledger.functions.events import is_wrong_product, lockout_end_date
from doseledger.operators.joins import hashed_join
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.plans.snapshot import Snapshot, to_live_records
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.keyed_reads import read_rows_by_keys
from doseledger.sources.schemas import RECORD_COLUMNS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Folders
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder
from doseledger.streaming.feeds import pin_as_of_date, read_feed, run_stream

ALERT_KEY = ["observation_id", "series_id"]
ALERT_DETAILS = ("patient_id", "code_used", "event_date", "eligible_again_date")


def stream_wrong_product_alerts(
    spark: SparkSession,
    source: Folders,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update the ``wrong_product_alerts`` table from ``observation_changes`` and return it.

    An alert is raised per observation and series when any change shows a wrong product for a cohort
    patient. It carries the details of the latest such change. The alert is open while that is also the
    observation's latest change overall, and withdrawn once a correction or deletion follows.
    ``as_of`` is pinned on the first run; a different date requires a new output folder.
    """
    snapshot = Snapshot(spark, source, as_of)
    changes = read_feed(
        spark, source, "observation_changes", ["change_id", *RECORD_COLUMNS]
    )
    folder = resolve_output_folder(spark, output_dir)
    table = StoredTable(
        spark, f"{folder}/wrong_product_alerts", ALERT_KEY, sort_by="observation_id"
    )
    pin_as_of_date(table, as_of)
    cohort = StoredTable(
        spark, resolve_output_folder(spark, None), sort_by="patient_id"
    )
    cohort.replace(snapshot.cohort.select("patient_id"))
    wrong_products = hashed_join(
        to_live_records(changes),
        snapshot.schedule.series_index(is_wrong_product()),
        "code",
    )

    # State holds one row per alert and patient, plus one per observation (null series_id) covering all its changes.
    change_events = (
        wrong_products.withColumn("eligible_again_date", lockout_end_date())
        .select(*ALERT_KEY, "change_id", *ALERT_DETAILS)
        .unionByName(
            changes.select("observation_id", "change_id"), allowMissingColumns=True
        )
        .withColumns(
            {"first_change_id": col("change_id"), "last_change_id": col("change_id")}
        )
    )
    summaries = _aggregate_alerts(change_events, "patient_id")
    table.create_if_missing(summaries.withColumn("alert_state", lit("")).schema)
    run_stream(
        summaries,
        lambda batch: _update_alerts(table, batch, cohort),
        f"{table.path}_checkpoint",
    )
    return table.read().drop("last_change_id")


def _aggregate_alerts(df: DataFrame, *also_by: str) -> DataFrame:
    aggregated = df.groupBy(*ALERT_KEY, *also_by).agg(
        F.min("first_change_id").alias("first_change_id"),
        F.max("last_change_id").alias("last_change_id"),
        max_by(struct(*ALERT_DETAILS), "last_change_id").alias("details"),
    )
    return aggregated.select(
        *ALERT_KEY, "first_change_id", "last_change_id", "details.*"
    )


def _update_alerts(
    table: StoredTable, summaries: DataFrame, cohort: StoredTable
) -> None:
    """Upsert the state of every new or existing alert whose observation changed in this batch.

    The cohort is joined here rather than in the stream so that hot patient keys can be salted per batch.
    Only the pages that contain the batch's keys are read from the cohort and alert tables.
    """
    summaries = checkpoint_rows(summaries)
    is_alert = isnotnull("series_id")
    latest_changes = summaries.filter(~is_alert).select(
        "observation_id", col("last_change_id").alias("newest_id")
    )
    candidates = summaries.filter(is_alert)
    cohort_patients = read_rows_by_keys(cohort, candidates, "patient_id")
    new_alerts = salted_join(
        candidates,
        cohort_patients,
        ["patient_id"],
        "semi",
        build_hot_key_condition(candidates, ["patient_id"]),
    )
    existing_alerts = read_rows_by_keys(table, latest_changes, "observation_id").drop(
        "alert_state"
    )
    alerts = _aggregate_alerts(existing_alerts.unionByName(new_alerts)).join(
        latest_changes, "observation_id"
    )
    alert_state = when(col("last_change_id") == col("newest_id"), "open").otherwise(
        "withdrawn"
    )
    table.upsert(alerts.withColumn("alert_state", alert_state).drop("newest_id"))

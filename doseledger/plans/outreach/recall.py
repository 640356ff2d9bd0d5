"""Per-practice recall lists of patients who are due for vaccination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count

from doseledger.functions.dates import date_at_age
from doseledger.functions.status import is_locked_out
from doseledger.functions.text import format_id_list
from doseledger.operators.ordering import number_rows
from doseledger.operators.skew import build_hot_key_condition
from doseledger.plans.series.ledger import (
    doses_given,
    is_exempt,
    build_rule_grid,
    series_facts,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF, SHUFFLE_PARTITIONS
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder

LIST_ORDER = ("practice_id", "call_order")


def recall_list(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return each practice's patients with a dose due, earliest deadline first.

    A dose is due if it is next in its series, the patient is within its age range and not locked out,
    and the series was never refused or contraindicated. The ``recall_list`` table is partitioned by
    practice and sorted by call order; patients without a practice form a separate list.
    """
    snapshot = Snapshot(spark, source, as_of)
    patients_df = checkpoint_rows(patients_to_invite(snapshot))
    is_hot_key = build_hot_key_condition(patients_df, ["practice_id"])
    ranked_df = number_rows(
        patients_df,
        ["practice_id"],
        ["deadline", "patient_id"],
        "call_order",
        is_hot_key,
    )
    ranked_df = ranked_df.withColumn("call_order", col("call_order").cast("int"))
    # Range partitioning lets several tasks write one large practice while keeping its files in call order.
    sorted_df = ranked_df.repartitionByRange(
        SHUFFLE_PARTITIONS.of(spark), *LIST_ORDER
    ).sortWithinPartitions(*LIST_ORDER)

    recall_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/recall_list",
        partition_by="practice_id",
    )
    recall_table.replace(sorted_df, keep_order=True)
    return recall_table.read()


def patients_to_invite(snapshot: Snapshot) -> DataFrame:
    """Return the rows of ``recall_list`` without ``call_order``."""
    facts_df = series_facts(snapshot)
    is_next_dose = col("dose_position") == doses_given() + 1
    return (
        build_rule_grid(snapshot, facts_df, oldest=col("maximum_age_days"))
        .filter(is_next_dose & ~is_exempt() & ~is_locked_out(snapshot.as_of))
        .groupBy("patient_id", "practice_id")
        .agg(
            count("*").cast("int").alias("doses_due"),
            format_id_list(collect_list("vaccine_id")).alias("due_vaccine_ids"),
            F.min(date_at_age("maximum_age_days")).alias("deadline"),
        )
    )

"""Jobs that merge change data capture (CDC) feeds into the stored observation and patient register tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from doseledger.jobs.applied import AppliedChangeLog
from doseledger.jobs.id_ranges import RangePartitionedTable
from doseledger.operators.changes import with_null_change_id, get_unapplied_changes
from doseledger.operators.ordering import first_row, number_rows
from doseledger.operators.skew import build_hot_key_condition
from doseledger.plans.snapshot import Snapshot, register_precedence
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder

TRACKED_COLUMNS = ("date_of_birth", "is_deleted", "practice_id")


def observation_merge(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Merge ``observation_changes`` into the stored ``observation`` table and return that table.

    The first run initialises the table from the input, with one row per ``observation_id``. Soft-deleted records
    are retained, and ``last_change_id`` identifies the change that produced each row. The merge is idempotent
    and does not depend on how changes are ordered or batched across runs.

    Every report reads this table, so it is copy-on-write and reads are plain scans. It is range-partitioned by
    id, and only partitions with new changes are read and rewritten. When changes are spread across all
    partitions, the ``foldPercent`` setting lets them accumulate before a partition is rewritten.
    """
    snapshot = Snapshot(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    changes = snapshot.table("observation_changes")
    table = RangePartitionedTable(spark, f"{folder}/observation", "observation_id")
    if not table.exists():
        table.start(snapshot.table("observation"))
    change_log = AppliedChangeLog(spark, f"{folder}/merged_changes")
    pending = change_log.pending(changes, "observation_changes")
    if not pending.isEmpty():
        table.merge(pending)
        change_log.add(pending)
    return table.read()


def patient_merge(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Upsert ``patient_changes`` into the stored ``patient_identifiable`` table and return that table.

    The first run initialises the table with one input row per patient of any age, preferring non-deleted rows,
    and writes rows with a null id to ``patient_quarantine``. Changes are applied as in ``observation_merge``.
    """
    snapshot = Snapshot(spark, source)
    changes = snapshot.table("patient_changes")
    folder = resolve_output_folder(spark, output_dir)
    table = StoredTable(spark, f"{folder}/patient_identifiable", key=["patient_id"])
    if not table.exists():
        register = snapshot.table("patient_identifiable")
        StoredTable(spark, f"{folder}/patient_quarantine").replace(
            register.filter(isnull("patient_id"))
        )
        table.replace(with_null_change_id(deduplicate_patients(register)))
    table.upsert(get_unapplied_changes(changes, table.read(), "patient_id"))
    return table.read()


def deduplicate_patients(register: DataFrame) -> DataFrame:
    preferred_row = first_row(
        [*TRACKED_COLUMNS, "updated_at"], [col("is_deleted"), *register_precedence()]
    )
    patients = (
        register.filter(isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(preferred_row.alias("row"))
    )
    return patients.select("patient_id", "row.*")


def patient_register_history(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each patient's birth date, delete flag and practice.

    The register row is the first version, followed by the changes in ``change_id`` order. Changes that modify no
    tracked column are dropped. Each version is valid from its ``updated_at``, used as is, until that of the next.
    ``patient_register_history`` is rebuilt from the full feed, so late-arriving changes are ordered correctly.
    """
    snapshot = Snapshot(spark, source)
    changes = snapshot.table("patient_changes").filter(isnotnull("patient_id"))
    is_hot_key = build_hot_key_condition(changes, ["patient_id"])
    # The register row has a null change_id, so it sorts first.
    states = (
        deduplicate_patients(snapshot.table("patient_identifiable"))
        .unionByName(changes.distinct(), allowMissingColumns=True)
        .select(
            "patient_id",
            "change_id",
            "updated_at",
            struct(*TRACKED_COLUMNS).alias("state"),
        )
    )
    lagged = number_rows(
        states,
        ["patient_id"],
        ["change_id"],
        "state_no",
        is_hot_key,
        {"before": ("state", -1)},
    )
    changed = lagged.filter(~col("state").eqNullSafe(col("before"))).select(
        states.columns
    )
    versions = number_rows(
        changed,
        ["patient_id"],
        ["change_id"],
        "version_no",
        is_hot_key,
        {"valid_to": ("updated_at", 1)},
    )

    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/patient_register_history"
    )
    # Every change has an updated_at, so valid_to is null only for the latest version.
    table.replace(
        versions.select(
            "patient_id",
            col("version_no").cast("int"),
            "state.*",
            "change_id",
            col("updated_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )
    return table.read()

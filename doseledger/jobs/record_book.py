"""Persistent state for incrementally recomputing a report for only the patients affected by changes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64

from doseledger.operators.changes import with_null_change_id, get_unapplied_changes
from doseledger.operators.joins import hashed_join, prevent_broadcast, union_all
from doseledger.operators.lookups import lookup_join
from doseledger.plans.snapshot import DAY_KEY, Snapshot, to_live_records
from doseledger.sources.files import FolderClient
from doseledger.sources.keyed_reads import read_rows_by_keys
from doseledger.sources.store import StoredTable
from doseledger.sources.workspace import checkpoint_rows

# The bucket count is derived from the register size when the store is initialised and is fixed from then on.
PATIENTS_PER_BUCKET = 100_000
MIN_BUCKETS, MAX_BUCKETS = 8, 4096

BUCKET_COLUMNS = ("bucket", "id_hash")


class RecordStore:
    """Three hash-bucketed, sorted tables, laid out so that an update reads only the pages containing its ids.

    ``records`` holds each observation's contribution to the counts, keyed by observation. ``days`` holds vaccine
    record counts per patient, code and day, bucketed by patient; changes append positive or negative deltas. A
    placeholder patient, a hot key present in nearly every update, therefore costs rows in proportion to the
    number of days rather than the number of records. ``register`` is a snapshot of the register at
    initialisation. The input tables are read only to initialise the store.

    Args:
        index: the schedule index whose codes are counted.
        count_copies: whether duplicate rows in the initial table are each counted.
    """

    def __init__(
        self, snapshot: Snapshot, folder: str, index: DataFrame, count_copies: bool
    ):
        spark = snapshot.spark
        self._codes = index.select("code")
        bucketed_table = partial(
            StoredTable, spark, partition_by="bucket", sort_by="id_hash"
        )
        self._records = bucketed_table(f"{folder}/records", key=["observation_id"])
        self._days = bucketed_table(f"{folder}/days")
        self._register = bucketed_table(f"{folder}/register")

        def compute_num_buckets() -> int:
            target_buckets = (
                snapshot.table("patient_identifiable").count() // PATIENTS_PER_BUCKET
            )
            return min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS)

        self._buckets = int(
            FolderClient(spark, folder).settle("buckets", compute_num_buckets)
        )
        if not self._days.exists():
            counts = (
                snapshot.coded_records(index, ["observation_id"])
                .groupBy("observation_id", *DAY_KEY)
                .count()
            )
            records = (
                counts
                if count_copies
                else counts.withColumn("count", lit(1).cast("long"))
            )
            self._register.replace(
                self._in_buckets(snapshot.table("patient_identifiable"), "patient_id")
            )
            self._records.replace(
                self._in_buckets(with_null_change_id(records), "observation_id")
            )
            self._days.replace(
                self._in_buckets(_sum_daily_counts(self._records.read()), "patient_id")
            )

    def days_of(self, patients: DataFrame | None = None) -> DataFrame:
        """Return the vaccine record ``count`` per patient, code and day, optionally filtered to ``patients``."""
        return _sum_daily_counts(
            self._days.read()
            if patients is None
            else self._rows_of(self._days, patients)
        )

    def sized_days_of(self, patients: DataFrame) -> tuple[DataFrame, int]:
        """Return ``days_of(patients)`` and the number of stored rows aggregated to produce it."""
        stored = self._rows_of(self._days, patients)
        return _sum_daily_counts(stored), stored.count()

    def register_of(self, patients: DataFrame) -> DataFrame:
        return self._rows_of(self._register, patients)

    def apply(
        self, changes: DataFrame, update_report: Callable[[DataFrame], None]
    ) -> None:
        """Apply observation changes to the counts and call ``update_report`` with the affected patients.

        ``records`` is written last. Until then, a retry treats the same changes as unapplied and overwrites
        the failed attempt's deltas, so ``update_report`` only needs to be idempotent.
        """
        changes = self._in_buckets(changes, "observation_id")
        stored = read_rows_by_keys(self._records, changes, "id_hash")
        vaccine_records = hashed_join(
            to_live_records(changes), self._codes, "code", "semi"
        )
        applied = stored.select("observation_id", *BUCKET_COLUMNS, "last_change_id")
        new_states = vaccine_records.select(
            "observation_id", col("change_id").alias("last_change_id"), *DAY_KEY
        ).distinct()
        new_states = new_states.withColumn("count", lit(1).cast("long"))
        updates = checkpoint_rows(
            get_unapplied_changes(
                changes.select("observation_id", *BUCKET_COLUMNS, "change_id"),
                applied,
                "observation_id",
            )
            .join(
                prevent_broadcast(new_states),
                ["observation_id", "last_change_id"],
                "left",
            )
            .select(stored.columns)
        )
        superseded = stored.join(prevent_broadcast(updates), "observation_id", "semi")
        retractions = checkpoint_rows(superseded.withColumn("count", -col("count")))
        deltas = self._in_buckets(
            _sum_daily_counts(retractions.unionByName(updates)), "patient_id"
        )
        self._days.append(deltas, label=f"update{self._updates_made()}")

        # A failed attempt may have reported a state that is now stale, so include superseded changes too.
        affected_patients = union_all(
            df.select("patient_id") for df in (retractions, vaccine_records)
        )
        update_report(checkpoint_rows(affected_patients.dropna().distinct()))
        self._records.upsert(updates, label=f"{self._updates_made() + 1}")

    def _updates_made(self) -> int:
        return int(self._records.last_version().label or 0)

    def _rows_of(self, table: StoredTable, patients: DataFrame) -> DataFrame:
        df = read_rows_by_keys(
            table, self._in_buckets(patients, "patient_id"), "id_hash"
        ).drop(*BUCKET_COLUMNS)
        return lookup_join(df, patients, "patient_id", "semi")

    def _in_buckets(self, df: DataFrame, key_column: str) -> DataFrame:
        """Bucket by hash range. If buckets overlapped in sort order, a lookup would read a page from each."""
        bucket = shiftright(
            shiftrightunsigned(xxhash64(key_column), 32) * self._buckets, 32
        )
        return df.withColumns({"bucket": bucket, "id_hash": xxhash64(key_column)})


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(DAY_KEY)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") != 0)
    )

"""Match drug records to administration records as both arrive.

Dates are bucketed into fixed periods, sized so that any two days in a period are within the matching
window. Only the min and max date and ID of a patient's administrations are stored per period. Each drug
record is then compared with three such aggregates, for its own period and the two adjacent ones,
regardless of how many administrations the patient has. Both tables are partitioned by month, and each batch
reads only its own patients in the months around its dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    unix_date,
)

from doseledger.functions.dates import month_start
from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import materialize_lookup, lookup_join
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.plans.snapshot import Snapshot, to_live_records
from doseledger.sources.files import Folder
from doseledger.sources.schemas import RECORD_COLUMNS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Folders
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder
from doseledger.streaming.feeds import read_feed, run_stream

CONFIRM_WITHIN_DAYS = 7
PERIOD_DAYS = CONFIRM_WITHIN_DAYS + 1

LIST_KEY = ["observation_id", "vaccine_name"]
LIST_COLUMNS = [*LIST_KEY, "patient_id", "event_date", "code_used"]
PERIOD_KEY = ["patient_id", "vaccine_name", "period_start"]


def stream_unconfirmed_drug_records(
    spark: SparkSession, source: Folders, output_dir: Folder | None = None
) -> DataFrame:
    """Update and return the ``unconfirmed_drug_records`` table: vaccines issued but not recorded as given.

    A dated drug record is confirmed by any other record for the same patient that has the vaccine's
    administered code and is dated within seven days of it. The confirming record may arrive at any time,
    before or after the drug record, and removes it from the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    feed = to_live_records(
        read_feed(spark, source, "observation", RECORD_COLUMNS)
    ).withColumnRenamed("code", "code_used")
    code_index = _build_code_role_index(Snapshot(spark, source))
    records = hashed_join(
        feed.dropna(subset=["patient_id", "event_date"]), code_index, "code_used"
    )

    administrations = StoredTable(
        spark, f"{folder}/administration_periods", partition_by="month"
    )
    unconfirmed = StoredTable(
        spark, f"{folder}/unconfirmed_drug_records", LIST_KEY, partition_by="month"
    )
    unconfirmed.create_if_missing(
        records.select(*LIST_COLUMNS, month_start("event_date").alias("month")).schema
    )

    def update_unconfirmed(batch: DataFrame) -> None:
        periods = _merge_periods(_as_periods(batch.filter("is_administered")))
        administrations.append(periods.withColumn("month", month_start("period_start")))
        months = unconfirmed.partitions_of(
            batch.select(explode(_nearby_months()).alias("month"))
        )
        patients = checkpoint_rows(batch.select("patient_id").distinct())

        def read_for_batch(table: StoredTable) -> DataFrame:
            return lookup_join(table.read(months), patients, "patient_id", "semi")

        existing = read_for_batch(unconfirmed).select(
            *LIST_COLUMNS, lit(True).alias("is_listed")
        )
        incoming = batch.filter("is_drug").select(
            *LIST_COLUMNS, lit(False).alias("is_listed")
        )
        candidates = _with_nearby_periods(existing.union(incoming))
        flagged = _flag_confirmed_records(
            candidates, _merge_periods(read_for_batch(administrations))
        )
        changes = checkpoint_rows(
            flagged.filter(col("is_listed") == col("is_confirmed"))
        )
        changes = changes.withColumn("month", month_start("event_date"))
        inserts = changes.filter(~col("is_confirmed")).select(*LIST_COLUMNS, "month")
        unconfirmed.upsert(inserts, dropped_keys=changes.filter("is_confirmed"))

    run_stream(records, update_unconfirmed, f"{unconfirmed.path}_checkpoint")
    return unconfirmed.read().drop("month")


def _build_code_role_index(snapshot: Snapshot) -> DataFrame:
    """Build a lookup that flags each known code, per vaccine, as an administered code, a drug code, or both."""
    code = col("code_used")
    administered = col("administered_cluster_id")
    drug = col("drug_cluster_id")
    return materialize_lookup(
        snapshot.schedule.table.withColumn(
            "code_used", explode(array(administered, drug))
        )
        .join(snapshot.schedule.known_codes, "code_used", "semi")
        .groupBy(code, "vaccine_name")
        .agg(
            bool_or(code == administered).alias("is_administered"),
            bool_or(code == drug).alias("is_drug"),
        )
    )


def _period_start() -> Column:
    return date_sub("event_date", pmod(unix_date("event_date"), lit(PERIOD_DAYS)))


def _as_periods(administrations: DataFrame) -> DataFrame:
    bounds = {
        "first_date": col("event_date"),
        "last_date": col("event_date"),
        "first_id": col("observation_id"),
        "last_id": col("observation_id"),
    }
    return administrations.withColumns({"period_start": _period_start(), **bounds})


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(PERIOD_KEY).agg(
        *(F.min(name).alias(name) for name in ("first_date", "first_id")),
        *(F.max(name).alias(name) for name in ("last_date", "last_id")),
    )


def _with_nearby_periods(records: DataFrame) -> DataFrame:
    period_starts = (
        date_add(_period_start(), days) for days in (-PERIOD_DAYS, 0, PERIOD_DAYS)
    )
    return records.withColumn("period_start", explode(array(*period_starts)))


def _nearby_months() -> Column:
    """Return the months that could contain a matching record or the start of its period."""
    return array(
        *(
            month_start(date_add("event_date", days))
            for days in (-2 * PERIOD_DAYS, CONFIRM_WITHIN_DAYS)
        )
    )


def _flag_confirmed_records(candidates: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per distinct drug record in ``candidates``, with an ``is_confirmed`` flag."""
    observation_id = col("observation_id")
    has_other_record = (col("first_id") != observation_id) | (
        col("last_id") != observation_id
    )
    days_apart = greatest(
        datediff("first_date", "event_date"), datediff("event_date", "last_date")
    )
    is_match = (has_other_record & (days_apart <= CONFIRM_WITHIN_DAYS)).eqNullSafe(True)
    return (
        salted_join(
            candidates,
            periods,
            PERIOD_KEY,
            "left",
            build_hot_key_condition(candidates, PERIOD_KEY),
        )
        .groupBy(LIST_COLUMNS)
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_or(is_match).alias("is_confirmed"),
        )
    )

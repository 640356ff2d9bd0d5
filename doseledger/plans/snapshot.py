"""A snapshot of the input tables for one reporting date, used as the input to every report."""

import logging
from collections.abc import Callable, Sequence
from copy import copy
from datetime import date, timedelta
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    xxhash64,
)

from doseledger.functions.codes import exact_spelling
from doseledger.functions.dates import age_in_days, date_literal
from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import fits_broadcast
from doseledger.operators.ordering import first_row
from doseledger.operators.ranges import RangeBins, range_join
from doseledger.operators.skew import find_hot_values, salted_join
from doseledger.operators.tasks import get_partition_count
from doseledger.plans.schedule import Schedule, with_series_metadata
from doseledger.settings import AGE_LIMIT_DAYS, DEFAULT_AS_OF
from doseledger.sources.bucketed import BUCKETED_TABLES, get_shared_hot_key_flag
from doseledger.sources.schemas import TABLE_SCHEMAS
from doseledger.sources.tables import (
    MissingTableError,
    Source,
    conform_to_schema,
    create_table_reader,
)

log = logging.getLogger(__name__)

AGE_BAND_DAYS = 365

# Records with the same values in these columns are interchangeable in the status reports, which only count them.
DAY_KEY = ["patient_id", "code", "event_date"]


def is_live() -> Column:
    """Match rows that are not soft-deleted. A row with a null delete flag is not live."""
    return col("is_deleted") == 0


def to_live_records(observations: DataFrame) -> DataFrame:
    """Filter to live observations and rename the concept and date columns to ``code`` and ``event_date``."""
    live_df = observations.filter(is_live()).drop("is_deleted")
    return live_df.withColumnsRenamed(
        {"core_concept_id": "code", "clinical_effective_date": "event_date"}
    )


def register_precedence() -> list[Column]:
    """Return the sort order for deduplicating register rows: latest update first, with deterministic tie-breakers."""
    return [-unix_micros("updated_at"), col("date_of_birth"), col("practice_id")]


class Snapshot:
    """Input tables, reporting date and shared lookups. Reports built on the same snapshot are consistent.

    The date determines ages and lockouts. It does not filter records, so this is not a point-in-time view.
    """

    def __init__(
        self, spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
    ):
        self.spark = spark
        self.as_of = as_of
        self.age_limit_days = AGE_LIMIT_DAYS.of(spark)
        self.earliest_birth = as_of - timedelta(days=self.age_limit_days - 1)
        self._read_table = create_table_reader(spark, source)
        self.schedule = Schedule(self._read_table)

    def replacing(self, **tables: DataFrame) -> "Snapshot":
        """Return a snapshot for the same date with the given tables overridden."""
        snapshot = Snapshot(
            self.spark,
            create_table_reader(self.spark, self._read_table, **tables),
            self.as_of,
        )
        snapshot.earliest_birth = self.earliest_birth
        if tables.keys().isdisjoint({"immunisation_schedule", "codes_lut"}):
            snapshot.schedule = self.schedule
        return snapshot

    def of_any_age(self) -> "Snapshot":
        """Return a copy without the age limit, for historical reports on patients who have since passed it."""
        snapshot = self.replacing()
        snapshot.earliest_birth = date.min
        return snapshot

    def for_series_with(self, rule_condition: Column) -> "Snapshot":
        """Keep only series with at least one matching rule, so records of other series are never shuffled."""
        has_matching_rule = bool_or(rule_condition).over(
            Window.partitionBy("vaccine_name")
        )
        rules = with_series_metadata(self.schedule.table).withColumn(
            "is_wanted", has_matching_rule
        )
        return self.replacing(immunisation_schedule=rules.filter("is_wanted"))

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of an input table (all by default), validated against its declared schema."""
        return conform_to_schema(self._read_table(name), name, columns)

    def optional_table(self, name: str, *columns: str) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the table is missing from the source."""
        try:
            return self.table(name, *columns)
        except MissingTableError:
            pass
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
        log.warning("Table %s was not found, and is taken to be empty", name)
        return conform_to_schema(
            self.spark.createDataFrame([], TABLE_SCHEMAS[name]), name, columns
        )

    def live_records(self, *extra_columns: str) -> DataFrame:
        """Return live observations as ``patient_id``, ``code`` and ``event_date``, plus any ``extra_columns``."""
        columns = (
            "patient_id",
            "core_concept_id",
            "clinical_effective_date",
            "is_deleted",
            *extra_columns,
        )
        return to_live_records(self.table("observation", *columns))

    def coded_records(
        self,
        code_index: DataFrame,
        extra_columns: Sequence[str] = (),
        normalize_code: Callable[[Column], Column] = exact_spelling,
    ) -> DataFrame:
        """Return the live records whose code is in a schedule index. The rest are dropped before any shuffle."""
        records = self.live_records(*extra_columns).withColumn(
            "code", normalize_code(col("code"))
        )
        return hashed_join(records, code_index, "code", "semi")

    def is_reportable(self) -> Column:
        """Match live register rows under the age limit. Filtering on the birth date allows predicate pushdown."""
        return is_live() & (col("date_of_birth") >= date_literal(self.earliest_birth))

    def registrations(self, *extra_columns: str) -> DataFrame:
        """Return the reportable register rows with ``age_days``. Duplicates and null ids are kept."""
        register = self.table(
            "patient_identifiable",
            "patient_id",
            "date_of_birth",
            "is_deleted",
            *extra_columns
        )
        age = age_in_days(lit(self.as_of)).alias("age_days")
        return register.filter(self.is_reportable()).select(
            "patient_id", "date_of_birth", age, *extra_columns
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The ``registrations`` deduplicated to one row per non-null ``patient_id``."""
        registrations = self.registrations("practice_id", "updated_at").filter(
            isnotnull("patient_id")
        )
        latest_row = first_row(
            ["date_of_birth", "age_days", "practice_id"], register_precedence()
        )
        patients = registrations.groupBy("patient_id").agg(
            latest_row.alias("row"), count("*").alias("source_rows")
        )
        return patients.select("patient_id", "row.*", "source_rows")

    @cached_property
    def register_fits_broadcast(self) -> bool:
        return fits_broadcast(self._read_table("patient_identifiable"))

    @cached_property
    def record_count(self) -> int:
        """The number of records the reports shuffle. Jobs that read records from their own table override this."""
        return self._read_table("observation").count()

    @cached_property
    def register_count(self) -> int:
        return self._read_table("patient_identifiable").count()

    @cached_property
    def patient_tasks(self) -> int:
        """The partition count for shuffles by patient, sized for all records plus one row per patient and rule."""
        dose_count = self.register_count * self.schedule.table.count()
        return get_partition_count(self.spark, self.record_count + dose_count)

    def by_patient(self, df: DataFrame) -> DataFrame:
        """Repartition by ``patient_id``. Co-partitioned tables are joined and grouped without another shuffle."""
        return df.repartition(self.patient_tasks, "patient_id")

    def with_gathered_cohort(self) -> "Snapshot":
        """Return a copy whose ``cohort`` is co-partitioned with the output of ``by_patient``."""
        cohort = self.by_patient(self.cohort)
        snapshot = copy(self)
        snapshot.cohort = cohort
        return snapshot

    @cached_property
    def is_busy_patient(self) -> Column | None:
        """A non-null flag for hot patient ids, such as the placeholder for unmatched records. None without skew."""
        # Null ids are counted as the empty string.
        hot_ids = find_hot_values(
            self.table("observation", "patient_id"), coalesce("patient_id", lit(""))
        )
        if not hot_ids:
            return None
        is_hot_id = col("patient_id").isin(hot_ids)
        return (
            is_hot_id | isnull("patient_id")
            if "" in hot_ids
            else is_hot_id & isnotnull("patient_id")
        )

    def split_by_load(self) -> list["Snapshot"]:
        """Split into snapshots for regular and hot-key patients, or return just this one if skew is not a concern.

        Regular patients' records use a plain join, which needs no shuffle if the tables are bucketed. The few
        register rows of hot-key patients are broadcast, so their records are never shuffled either. Spark pushes
        a filter on the result down to both branches.
        """
        tables = {name: self._read_table(name) for name in BUCKETED_TABLES}
        is_hot_key = get_shared_hot_key_flag(tables.values())
        if is_hot_key is None and not self.register_fits_broadcast:
            is_hot_key = self.is_busy_patient
        if is_hot_key is None:
            return [self]
        regular = self.replacing(
            **{name: table.filter(~is_hot_key) for name, table in tables.items()}
        )
        hot = self.replacing(
            **{name: table.filter(is_hot_key) for name, table in tables.items()}
        )
        (
            regular.register_fits_broadcast,
            regular.is_busy_patient,
            hot.is_busy_patient,
        ) = (False, None, lit(True))
        return [regular, hot]

    def join_patients(
        self, records: DataFrame, patients: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join unaggregated observations to ``patients``, which must have no more rows than the register."""
        if self.register_fits_broadcast:
            return hashed_join(records, broadcast(patients), "patient_id", how)
        return salted_join(
            records,
            patients,
            ["patient_id"],
            how,
            self.is_busy_patient,
            xxhash64(*records.columns),
        )

    def join_by_age(
        self,
        patients: DataFrame,
        rules: DataFrame,
        youngest: Column | None = None,
        oldest: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Range join patients to rules on ``age_days``. By default, match every rule they are old enough for."""
        youngest = col("eligible_age_from_days") if youngest is None else youngest
        oldest = (
            lit((self.as_of - self.earliest_birth).days + 1)
            if oldest is None
            else oldest
        )
        age_bins = RangeBins(AGE_BAND_DAYS, self.age_limit_days)
        return range_join(
            patients, col("age_days"), rules, youngest, oldest, age_bins, how
        )

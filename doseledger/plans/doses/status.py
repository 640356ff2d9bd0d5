"""The dose-level status report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lead,
    lit,
    stack,
    when,
    zeroifnull,
)

from doseledger.functions.events import NO, YES, is_administration
from doseledger.functions.status import lookup_code, status_columns
from doseledger.operators.joins import colocated_join
from doseledger.operators.repeats import repeat_rows
from doseledger.plans.doses.events import DOSE_KEY, is_out_of_schedule
from doseledger.plans.doses.summaries import (
    counted_events,
    registration_counts,
    summarise_doses,
)
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

REPORT_VIEW = "vaccination_status_report"
REPORT_ORDER = ("patient_id", "vaccine_name")
REPORT_COLUMNS = (
    *REPORT_ORDER,
    "vaccination_status",
    "date_vaccinated",
    "out_of_schedule",
    "next_eligible_date",
    "incomplete_reason",
    "code_used",
)
EVIDENCE_CODES = (
    "given_code",
    "incorrect_code",
    "declined_code",
    "contraindicated_code",
)


def vaccination_status_report(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the status of every dose whose starting age a patient has reached, sorted by patient and vaccine.

    The six statuses, in order of precedence: Contraindicated, Declined, Incomplete Course (wrong product given),
    Eligible and Due (nothing given), Missed (fewer records than the dose number) and Completed.
    A dose has one row per recorded administration, differing only in ``out_of_schedule``, or a single row
    if there is none. The result is also registered as the temporary view ``vaccination_status_report``.
    """
    report = report_rows(Snapshot(spark, source, as_of), REPORT_ORDER)
    report.createOrReplaceTempView(REPORT_VIEW)
    return report


def dose_status_detail(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The evidence behind ``vaccination_status_report``, once per patient and dose.

    The report repeats rows and does not say which dose of a vaccine a row is about. This answers why a
    patient has a status: the records counted against those required, the code of each kind of event,
    and how many ``report_rows`` the dose gives. Register rows without an id are pooled under null.
    """
    return dose_statuses(Snapshot(spark, source, as_of)).select(
        *DOSE_KEY,
        "vaccine_name",
        "dose_number",
        "vaccination_status",
        "required_records",
        zeroifnull("given_records").alias("given_records"),
        zeroifnull("late_administrations").alias("late_records"),
        "last_given_date",
        "last_incorrect_date",
        "eligible_again_date",
        *(lookup_code(f"{name}_no").alias(name) for name in EVIDENCE_CODES),
        (greatest("administrations", lit(1)) * col("registrations")).alias(
            "report_rows"
        ),
    )


def dose_statuses(
    snapshot: Snapshot, daily_counts: DataFrame | None = None
) -> DataFrame:
    """Return one status per patient and age-eligible rule, with the counts that ``report_rows`` needs.

    Observations are scanned once, or not at all if ``daily_counts`` provides their counts per ``DAY_KEY``.
    The age-eligible dose rows are never shuffled.
    """
    registrations = registration_counts(snapshot, "date_of_birth", "age_days")
    summaries = summarise_doses(
        counted_events(snapshot, registrations, days=daily_counts),
        F.sum(when(is_administration(), col("events"))).alias("administrations"),
        F.sum(when(is_out_of_schedule(), col("events"))).alias("late_administrations"),
        key=[*DOSE_KEY, "registered_id"],
    )
    # Spark infers filters across joins only once. Joining on registered_id pushes them down to the register scan too.
    eligible_doses = _age_eligible_doses(snapshot, registrations).withColumn(
        "registered_id", col("patient_id")
    )
    doses = colocated_join(
        eligible_doses, summaries, "patient_id", ["vaccine_id", "registered_id"], "left"
    )
    return doses.withColumns(status_columns(col("required_records")))


def _age_eligible_doses(snapshot: Snapshot, registrations: DataFrame) -> DataFrame:
    """Return one row per patient and rule, with the number of age-eligible ``registrations``.

    If a patient's register rows have conflicting birth dates, the youngest age-eligible row is kept,
    and its count includes all older rows.
    """
    age_window = Window.partitionBy("patient_id").orderBy("date_of_birth")
    registrations = registrations.withColumns(
        {
            "registrations": F.sum("registrations").over(age_window),
            "next_age": lead("age_days").over(age_window),
        }
    )
    is_youngest_eligible = isnull("next_age") | (
        col("next_age") < col("eligible_age_from_days")
    )
    return snapshot.join_by_age(registrations, snapshot.schedule.dose_rules).filter(
        is_youngest_eligible
    )


def report_rows(snapshot: Snapshot, order_by: Sequence[str] = ()) -> DataFrame:
    """Expand each status into one row per registration and administration."""
    return repeat_rows(
        counted_report_rows(dose_statuses(snapshot)),
        "patient_id",
        order_by,
        snapshot.patient_tasks,
    )


def counted_report_rows(statuses: DataFrame) -> DataFrame:
    """Return the report with duplicates collapsed into a ``copies`` count, at most two rows per patient and rule."""
    late_count = zeroifnull("late_administrations")
    other_count = greatest("administrations", lit(1)) - late_count
    flag_counts = stack(lit(2), lit(YES), late_count, lit(NO), other_count).alias(
        "out_of_schedule", "events"
    )
    copies = (col("events") * col("registrations")).alias("copies")
    return (
        statuses.select("*", flag_counts)
        .select(*REPORT_COLUMNS, copies)
        .filter(col("copies") > 0)
    )

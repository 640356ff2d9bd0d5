"""Classify coded observations as vaccine events, one for each rule that references the code."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from doseledger.functions.codes import loose_spelling
from doseledger.functions.dates import age_in_days
from doseledger.functions.events import lockout_end_date, yes_no_flag
from doseledger.operators.joins import hashed_join, union_all
from doseledger.operators.lookups import materialize_lookup
from doseledger.plans.schedule import build_dose_code_index
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

EVENTS_VIEW = "vaccine_events"
DOSE_KEY = ["patient_id", "vaccine_id"]


def vaccine_events(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return administrations, refusals and contraindications for young patients, one row per record and rule.

    Doses recorded as administered after the rule's maximum age are flagged ``out_of_schedule``. A code
    that its own rule lists as incompatible is flagged ``incorrect_vaccine``, with the lockout end date and
    the rule's explanation. The result is also registered as the temporary view ``vaccine_events``.
    """
    events = dose_events(Snapshot(spark, source, as_of))
    events.createOrReplaceTempView(EVENTS_VIEW)
    return events


def vaccine_events_loose_codes(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ``vaccine_events`` with codes matched as in a collation that ignores ASCII case and trailing spaces.

    ``code_used`` keeps the spelling from the code lookup. Patient ids must still match exactly.
    """
    snapshot = Snapshot(spark, source, as_of)
    index = materialize_lookup(
        build_dose_code_index(
            snapshot.schedule.table, snapshot.schedule.known_codes, loose_spelling
        )
    )
    parts = snapshot.split_by_load()
    return union_all(
        classify_records(part, part.coded_records(index, (), loose_spelling), index)
        for part in parts
    )


def dose_events(snapshot: Snapshot) -> DataFrame:
    """Build the ``vaccine_events`` DataFrame from a snapshot."""
    index = snapshot.schedule.dose_index()
    return union_all(
        classify_records(part, part.coded_records(index), index)
        for part in snapshot.split_by_load()
    )


def is_out_of_schedule() -> Column:
    return age_in_days("event_date") > col("late_after_days")


def classify_records(
    snapshot: Snapshot,
    records: DataFrame,
    code_index: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert batch or streaming coded records into events, with ``passthrough_columns`` first in the output.

    Birth dates are joined first, before the code join widens each record and fans it out to one row per rule.
    """
    birth_dates = snapshot.registrations().select("patient_id", "date_of_birth")
    return hashed_join(
        snapshot.join_patients(records, birth_dates), code_index, "code"
    ).select(
        *passthrough_columns,
        *DOSE_KEY,
        "vaccine_name",
        "dose_number",
        "event_type",
        "event_date",
        yes_no_flag(is_out_of_schedule()).alias("out_of_schedule"),
        "incorrect_vaccine",
        lockout_end_date().alias("eligible_again_date"),
        "incomplete_reason",
        "code_used",
    )

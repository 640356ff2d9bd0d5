"""Derive eligibility and status from a patient's events for one dose or series."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    try_element_at,
    unix_date,
    when,
)

from doseledger.functions.dates import date_at_age
from doseledger.functions.events import (
    CONTRAINDICATED,
    DECLINED,
    EventKind,
    is_contraindication,
    is_valid_administration,
    is_refusal,
    is_wrong_product,
    lockout_end_date,
    yes_no_flag,
)

# Values of vaccination_status, in addition to the event types Contraindicated and Declined.
INCOMPLETE = "Incomplete Course"
MISSED = "Missed"
COMPLETED = "Completed"
DUE = "Eligible and Due"
STATUSES = (CONTRAINDICATED, DECLINED, INCOMPLETE, MISSED, COMPLETED, DUE)

# Greater than any code_no, so the composite key day * _CODES_PER_DAY + code_no sorts by day, then by code.
_CODES_PER_DAY = 2**32


def vaccination_status(
    required: Column, kind_col: str = "kind", given_count_col: str = "given_records"
) -> Column:
    """Return the first matching status for a group's aggregated kind bitmask and administration count.

    Both ``kind_col`` and ``given_count_col`` are null for groups with no events.
    """
    return (
        when(EventKind.CONTRAINDICATION.found_in(kind_col), CONTRAINDICATED)
        .when(EventKind.REFUSAL.found_in(kind_col), DECLINED)
        .when(EventKind.WRONG_PRODUCT.found_in(kind_col), INCOMPLETE)
        .when(isnull(kind_col), DUE)
        .when(col(given_count_col) < required, MISSED)
        .otherwise(COMPLETED)
    )


def status_aggregates(record_count: Column) -> list[Column]:
    """Return the aggregates that ``vaccination_status`` needs, weighting each row by ``record_count``."""
    return [
        bit_or("kind").alias("kind"),
        F.sum(when(is_valid_administration(), record_count)).alias("given_records"),
    ]


def history_aggregates() -> list[Column]:
    """Return aggregates for the dates, codes and reason that support the status of a group of events.

    All use ``max``, so they are computed in one pass and Spark prunes any that a query does not use.
    Strings are dictionary-encoded as ``code_no`` and ``reason_no``, their positions in a sorted list: Spark
    uses hash aggregation for numbers, but would fall back to sorting all events for the max of a string.
    """
    event_date = col("event_date")
    code_no = col("code_no")
    is_given = is_valid_administration()
    is_incorrect = is_wrong_product()
    latest_given_key = F.max(
        when(is_given, unix_date(event_date) * _CODES_PER_DAY + code_no)
    )
    return [
        F.max(when(is_given, event_date)).alias("last_given_date"),
        pmod(latest_given_key, lit(_CODES_PER_DAY)).cast("int").alias("given_code_no"),
        F.max(when(is_refusal(), code_no)).alias("declined_code_no"),
        F.max(when(is_contraindication(), code_no)).alias("contraindicated_code_no"),
        F.max(when(is_incorrect, code_no)).alias("incorrect_code_no"),
        F.max(when(is_incorrect, event_date)).alias("last_incorrect_date"),
        F.max(lockout_end_date()).alias("eligible_again_date"),
        F.max("reason_no").alias("reason_no"),
    ]


def lookup_code(code_no: Column | str) -> Column:
    """Return the code at position ``code_no`` in the sorted ``codes`` array."""
    return try_element_at("codes", code_no)


def lookup_reason() -> Column:
    """Return the reason at position ``reason_no`` in the sorted ``reasons`` array."""
    return try_element_at("reasons", "reason_no")


def status_columns(required: Column) -> dict[str, Column]:
    """Build the status and its detail columns from ``status_aggregates`` and ``history_aggregates``."""
    code_no = coalesce(
        "incorrect_code_no",
        "given_code_no",
        "declined_code_no",
        "contraindicated_code_no",
    )
    return {
        "vaccination_status": vaccination_status(required),
        "date_vaccinated": coalesce("last_given_date", "last_incorrect_date"),
        "next_eligible_date": col("eligible_again_date"),
        "incomplete_reason": lookup_reason(),
        "code_used": lookup_code(code_no),
    }


def is_locked_out(as_of: date) -> Column:
    """Check whether a wrong-product lockout is active. The dose is allowed from ``eligible_again_date`` inclusive."""
    return (col("eligible_again_date") > as_of).eqNullSafe(True)


def eligibility_columns(as_of: date) -> dict[str, Column]:
    """Build the eligibility window and current eligibility flag for a dose whose minimum age has been reached."""
    is_within_max_age = col("age_days") <= col("maximum_age_days")
    return {
        "eligible_from_date": date_at_age("eligible_age_from_days"),
        "eligible_to_date": date_at_age("eligible_age_to_days"),
        "currently_eligible": yes_no_flag(is_within_max_age & ~is_locked_out(as_of)),
    }

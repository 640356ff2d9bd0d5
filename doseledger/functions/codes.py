"""Expressions for clinical codes and the schedule rule columns that reference them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    split,
    translate,
    when,
)

from doseledger.functions.events import EventKind

# Event kind for each code column of a rule. If a code appears in several columns, the first takes precedence.
KIND_BY_CODE_COLUMN = {
    "administered_cluster_id": EventKind.ADMINISTRATION,
    "drug_cluster_id": EventKind.ADMINISTRATION,
    "contraindicated_cluster_id": EventKind.CONTRAINDICATION,
    "declined_cluster_id": EventKind.REFUSAL,
}

# The dose_number of a rule that repeats every season.
ANNUAL = "Annual"

MAX_BIGINT = 2**63 - 1


def rule_codes() -> Column:
    """Return an array of a rule's four codes in order of precedence, including nulls."""
    return array(*KIND_BY_CODE_COLUMN)


def kind_at_position(position: Column) -> Column:
    """Return the event kind of the code at the 1-based ``position`` in ``rule_codes``."""
    return element_at(
        lit([kind.value for kind in KIND_BY_CODE_COLUMN.values()]), position.cast("int")
    )


def incompatible_codes() -> Column:
    """Return a rule's incompatible product codes as listed: untrimmed, including empty and duplicate items."""
    raw_codes = col("incompatible_cluster_ids")
    return when(raw_codes != "", split(raw_codes, ",")).otherwise(array())


def required_records() -> Column:
    """Return the doses needed to complete a single rule: its ``dose_number``, or 1 for a label like Booster."""
    label = col("dose_number")
    return when(
        label.rlike(r"\A[0-9]+\z"), coalesce(label.try_cast("bigint"), lit(MAX_BIGINT))
    ).otherwise(1)


def dose_sequence_number() -> Column:
    """Return a rule's sort key within its series. Numbers longer than nine digits are also treated as labels."""
    return when(length("dose_number") <= 9, required_records().cast("int")).otherwise(1)


def ascii_lower(code: Column) -> Column:
    """Lowercase only the letters A to Z, with a fast path for the common case of pure ASCII input."""
    is_ascii = octet_length(code) == length(code)
    return when(is_ascii, lower(code)).otherwise(
        translate(code, ascii_uppercase, ascii_lowercase)
    )


def exact_spelling(code: Column) -> Column:
    return code


def loose_spelling(code: Column) -> Column:
    """Normalise a code to match a database collation that ignores ASCII case and trailing spaces."""
    return ascii_lower(rtrim(code))

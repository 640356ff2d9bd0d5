"""Vaccine event constants and predicates shared by the dose-level and series-level jobs."""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, when

# Values of the flag columns.
YES = "Yes"
NO = "No"

# Values of event_type.
ADMINISTRATION = "Administration"
CONTRAINDICATED = "Contraindicated"
DECLINED = "Declined"


class EventKind(IntFlag):
    """Bit flags for the ``kind`` column, the internal encoding of ``event_type`` and ``incorrect_vaccine``.

    Aggregating kinds with ``bit_or`` yields another valid bitmask, so the predicates below can also check
    whether a group contains any matching event.
    """

    ADMINISTRATION = 1
    CONTRAINDICATION = 2
    REFUSAL = 4
    WRONG_PRODUCT = 8

    def found_in(self, column: str = "kind") -> Column:
        return col(column).bitwiseAND(self.value) != 0


def is_administration() -> Column:
    return EventKind.ADMINISTRATION.found_in()


def is_contraindication() -> Column:
    return EventKind.CONTRAINDICATION.found_in()


def is_refusal() -> Column:
    return EventKind.REFUSAL.found_in()


def is_exemption() -> Column:
    """Check for a refusal or contraindication, either of which is a reason not to invite the patient."""
    return (EventKind.CONTRAINDICATION | EventKind.REFUSAL).found_in()


def is_wrong_product() -> Column:
    return EventKind.WRONG_PRODUCT.found_in()


def is_valid_administration() -> Column:
    """Check for an administration of the correct product. For a group, every event must be one."""
    return col("kind") == EventKind.ADMINISTRATION.value


def yes_no_flag(condition: Column) -> Column:
    """Convert a boolean condition to a Yes/No flag, treating null as No."""
    return when(condition, YES).otherwise(NO)


def kind_label_columns() -> dict[str, Column]:
    """Decode ``kind`` into the ``event_type`` and ``incorrect_vaccine`` report columns."""
    event_type = (
        when(is_administration(), ADMINISTRATION)
        .when(is_refusal(), DECLINED)
        .otherwise(CONTRAINDICATED)
    )
    return {
        "event_type": event_type,
        "incorrect_vaccine": yes_no_flag(is_wrong_product()),
    }


def lockout_end_date() -> Column:
    """Return the first eligible date after a wrong-product lockout. Other events have null ``lockout_months``."""
    return add_months("event_date", "lockout_months")

"""Parsing and validation of schedule files and observation extracts, which arrive as raw CSV lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, when
from pyspark.sql.types import IntegralType

from doseledger.functions.csv_fields import (
    parse_csv_lines,
    parse_strict_date,
    parse_strict_integer,
    parse_strict_utc_timestamp,
)
from doseledger.sources.schemas import (
    MANDATORY_RULE_COLUMNS,
    OBSERVATION_SCHEMA,
    SCHEDULE_SCHEMA,
)


def is_accepted() -> Column:
    return isnull("reject_reason")


def parse_schedule_lines(lines: DataFrame) -> DataFrame:
    """Parse each schedule line into a typed rule or a ``reject_reason``, skipping headers and blank lines.

    The reason is the first of bad_fields, bad_number, missing_value and repeated_id that applies. If
    several valid lines share a ``vaccine_id``, the first in the file is accepted.
    """
    integer_columns = {
        field.name: parse_strict_integer(col(field.name), field.dataType.simpleString())
        for field in SCHEDULE_SCHEMA
        if isinstance(field.dataType, IntegralType)
    }
    reject_reason = (
        when(~col("well_formed"), "bad_fields")
        .when(
            greatest(
                *(
                    _is_unparseable(name, value)
                    for name, value in integer_columns.items()
                )
            ),
            "bad_number",
        )
        .when(greatest(*map(isnull, MANDATORY_RULE_COLUMNS)), "missing_value")
    )
    parsed_df = parse_csv_lines(lines, SCHEDULE_SCHEMA).withColumns(
        {"reject_reason": reject_reason, **integer_columns}
    )
    first_valid_line = F.min(when(is_accepted(), col("line_no"))).over(
        Window.partitionBy("vaccine_id")
    )
    duplicate_reason = when(col("line_no") > first_valid_line, "repeated_id")
    return parsed_df.withColumn(
        "reject_reason", coalesce("reject_reason", duplicate_reason)
    ).drop("well_formed")


def accepted_rules(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted rules from the output of ``parse_schedule_lines`` as a schedule table."""
    return parsed_lines.filter(is_accepted()).select(SCHEDULE_SCHEMA.names)


def rejected_rule_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that ``accepted_rules`` excludes, with their reject reasons."""
    return parsed_lines.filter(~is_accepted()).select(
        "line_no", "line_text", "reject_reason"
    )


def parse_observation_lines(lines: DataFrame) -> DataFrame:
    """Parse each extract line into typed values or a ``reject_reason``, skipping headers and blank lines.

    The reason is the first of bad_fields, bad_id, bad_date, bad_flag and bad_time that applies, and
    all values of a rejected line are null.
    """
    typed_columns = {
        "observation_id": parse_strict_integer(
            col("observation_id"), "bigint", "[0-9]{1,18}"
        ),
        "clinical_effective_date": parse_strict_date(col("clinical_effective_date")),
        "is_deleted": parse_strict_integer(col("is_deleted"), "int", "[01]"),
        "recorded_at": parse_strict_utc_timestamp(col("recorded_at")),
    }
    reject_reason = (
        when(~col("well_formed"), "bad_fields")
        .when(typed_columns["observation_id"].isNull(), "bad_id")
        .when(
            _is_unparseable(
                "clinical_effective_date", typed_columns["clinical_effective_date"]
            ),
            "bad_date",
        )
        .when(_is_unparseable("is_deleted", typed_columns["is_deleted"]), "bad_flag")
        .when(typed_columns["recorded_at"].isNull(), "bad_time")
    )
    parsed_df = parse_csv_lines(lines, OBSERVATION_SCHEMA).withColumns(
        {"reject_reason": reject_reason, **typed_columns}
    )
    accepted_values = {
        name: when(is_accepted(), col(name)) for name in OBSERVATION_SCHEMA.names
    }
    return parsed_df.withColumns(accepted_values).drop("well_formed")


def _is_unparseable(column_name: str, parsed_value: Column) -> Column:
    """Match rows where the raw field is not null but could not be parsed as its type."""
    return isnotnull(column_name) & parsed_value.isNull()

"""Strict CSV parsing.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently. Malformed clinical
records must be rejected rather than coerced, so these expressions return null for any value that
does not exactly match the expected format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructType

NULL_VALUES = ("", "NULL")

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent backtracking, so free-text notes of any length are matched in linear time.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into one string column per field of ``schema``, plus a ``well_formed`` flag.

    Null lines, empty lines and headers are dropped. A line is well formed if its field count matches
    the schema and every field either contains no quotes or is properly quoted.
    """
    text, fields = col("line_text"), col("fields")
    records_df = lines_df.filter((text != "") & ~text.startswith(schema.names[0]))
    split_df = records_df.withColumn(
        "fields", regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN))
    )
    well_formed = (size(fields) == len(schema)) & (array_join(fields, ",") == text)
    parsed_columns = {
        name: _parse_field(get(fields, index))
        for index, name in enumerate(schema.names)
    }
    return split_df.withColumns({"well_formed": well_formed, **parsed_columns}).drop(
        "fields"
    )


def _parse_field(field: Column) -> Column:
    is_null = field.isin(
        *NULL_VALUES, *(f'"{null_value}"' for null_value in NULL_VALUES)
    )
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)


def parse_strict_integer(
    text: Column, type_name: str, pattern: str = "[0-9]+"
) -> Column:
    """Parse an integer, returning null if it does not match ``pattern`` or overflows the type."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(type_name))


def parse_strict_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid. Year 0 is rejected as it is not a calendar year."""
    return when(text.rlike(rf"\A(?!0000){_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_utc_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp as UTC, returning null if invalid."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(
        text.rlike(rf"\A(?!0000){_DATE_PATTERN} {_TIME_PATTERN}\z"), utc_timestamp
    )

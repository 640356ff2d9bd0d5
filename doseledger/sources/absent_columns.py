"""Detection of Parquet files that are missing a column present in the table's other files.

Spark infers a table's schema from one file and reads a missing column as nulls, so a missing delete flag would
silently drop a file's records. If the column has a default value, Spark fills that in instead, so a sentinel
default reveals the affected files.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

# Two values per type that are unlikely in real data, so file statistics let Spark skip files that have the column.
_SENTINELS = {
    "boolean": ("true", "false"),
    "tinyint": ("-127Y", "127Y"),
    "smallint": ("-32761S", "32761S"),
    "int": ("-2147483641", "2147483641"),
    "bigint": ("-9223372036854775801L", "9223372036854775801L"),
    "string": ("'\U0010fffe absent'", "'\U0010ffff absent'"),
    "date": ("DATE '9998-07-06'", "DATE '9997-06-05'"),
    "timestamp": (
        "TIMESTAMP '9998-07-06 05:04:03Z'",
        "TIMESTAMP '9997-06-05 04:03:02Z'",
    ),
    "timestamp_ntz": (
        "TIMESTAMP_NTZ '9998-07-06 05:04:03'",
        "TIMESTAMP_NTZ '9997-06-05 04:03:02'",
    ),
}


def find_files_missing_columns(
    df: DataFrame, path: str, columns: Collection[str]
) -> dict[str, str]:
    """Map each column missing from a non-empty file to the path of one such file. The check runs on executors."""
    schema = StructType(
        [
            field
            for field in df.schema
            if field.name in columns and field.dataType.simpleString() in _SENTINELS
        ]
    )
    if not schema.names or len(df._jdf.inputFiles()) < 2:
        return {}

    def find_sentinel_matches(sentinel_index: int) -> DataFrame:
        conditions = _sentinel_conditions(schema, sentinel_index)
        scan_df = df.sparkSession.read.schema(
            with_sentinel_defaults(schema, sentinel_index)
        ).parquet(path)
        column = explode(
            array(*(when(condition, name) for name, condition in conditions.items()))
        ).alias("column")
        first_rows = scan_df.filter(
            reduce(or_, conditions.values()) & (col("_metadata.row_index") == 0)
        )
        return first_rows.select("_metadata.file_path", column).dropna()

    if not find_sentinel_matches(0).count():
        return {}
    # Real data can match one sentinel by chance. Only a column filled from the default matches both.
    return dict(
        find_sentinel_matches(0)
        .intersect(find_sentinel_matches(1))
        .groupBy("column")
        .agg(F.min("file_path"))
        .collect()
    )


def with_sentinel_defaults(schema: StructType, sentinel_index: int = 0) -> StructType:
    """Return the schema with defaults added, so that a column missing from a file is read as a sentinel value."""
    defaults = (
        {"EXISTS_DEFAULT": _SENTINELS[field.dataType.simpleString()][sentinel_index]}
        for field in schema
    )
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=default)
            for field, default in zip(schema, defaults)
        ]
    )


def fail_on_sentinels(df: DataFrame) -> DataFrame:
    """Fail the query if a file is missing a column. ``df`` must be read using ``with_sentinel_defaults``."""
    columns = []
    for name, is_missing in _sentinel_conditions(df.schema, 0).items():
        error = raise_error(
            concat(lit(f"Column {name} is missing from "), "_metadata.file_path")
        )
        columns.append(when(is_missing, error).otherwise(col(name)).alias(name))
    return df.select(columns)


def _sentinel_conditions(schema: StructType, sentinel_index: int) -> dict[str, Column]:
    return {
        field.name: col(field.name)
        == expr(_SENTINELS[field.dataType.simpleString()][sentinel_index])
        for field in schema
    }

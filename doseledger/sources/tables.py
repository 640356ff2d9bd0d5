"""Locate input tables and validate them against their declared schemas."""

import os
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from doseledger.sources.absent_columns import find_files_missing_columns
from doseledger.sources.bucketed import BucketedTable
from doseledger.sources.files import FolderClient, Folder
from doseledger.sources.schemas import SCHEDULE_SCHEMA, TABLE_SCHEMAS
from doseledger.sources.store import StoredTable

# One folder, or several to search in order. A folder holds a table as <name>.parquet, or as a
# stored or bucketed table <name> written by one of the jobs.
Folders = Folder | Sequence[Folder]

TableReader = Callable[[str], DataFrame]

# Input source for a batch job: folders, or any function that maps a table name to a
# DataFrame, such as ``spark.table``.
Source = Folders | TableReader

# Maps each declared type to the stored types that are cast to it on read.
CONVERTIBLE_TYPES = {
    "int": {"boolean", "tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp": {"timestamp_ntz"},
}

_ABSENT_FROM = "absent_from"


class InputError(ValueError):
    """An input table is missing, lacks a required column, or has a column of the wrong type."""


class MissingTableError(InputError):
    """The table was not found in any source folder."""


def create_table_reader(
    spark: SparkSession, source: Source, **overrides: DataFrame
) -> TableReader:
    """Return a reader that opens each table in ``source`` at most once. ``overrides`` take precedence."""

    @cache
    def read_table(name: str) -> DataFrame:
        if name in overrides:
            return overrides[name]
        if callable(source):
            return source(name)
        path_or_table = find_table(spark, source, name)
        return (
            read_parquet(spark, path_or_table, name)
            if isinstance(path_or_table, str)
            else path_or_table.read()
        )

    return read_table


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table, tagging columns missing from any file so that only jobs that need them fail."""
    df = spark.read.parquet(path)
    for column, file in find_files_missing_columns(
        df, path, TABLE_SCHEMAS[name].names
    ).items():
        df = df.withMetadata(column, {_ABSENT_FROM: file})
    return df


def find_table(
    spark: SparkSession, folders: Folders, name: str
) -> str | StoredTable | BucketedTable:
    """Return the Parquet path, stored table or bucketed table from the first folder that contains ``name``."""
    search_paths = (
        [os.fspath(folders)]
        if isinstance(folders, Folder)
        else [os.fspath(folder) for folder in folders]
    )
    for folder in search_paths:
        if FolderClient(spark, folder).exists(f"{name}.parquet"):
            return f"{folder}/{name}.parquet"
        for table in (
            StoredTable(spark, f"{folder}/{name}"),
            BucketedTable(spark, folder, name),
        ):
            if table.exists():
                return table
    raise MissingTableError(f"Table {name} was not found in {', '.join(search_paths)}")


def conform_to_schema(
    df: DataFrame,
    name: str,
    columns: Sequence[str] = (),
    convertible: Mapping[str, set[str]] = CONVERTIBLE_TYPES,
) -> DataFrame:
    """Select ``columns`` (default: all) from an input table, cast to their declared types.

    Raises:
        InputError: if any requested column is missing or has an incompatible type. All such columns are listed.
    """
    actual_types = dict(df.dtypes)
    select_exprs, errors = [], []
    for column in columns or TABLE_SCHEMAS[name].names:
        expected_type = TABLE_SCHEMAS[name][column].dataType.simpleString()
        actual_type = actual_types.get(column)
        if actual_type and _ABSENT_FROM in df.schema[column].metadata:
            errors.append(
                f"{column} is missing from {df.schema[column].metadata[_ABSENT_FROM]}"
            )
        elif actual_type == expected_type:
            select_exprs.append(column)
        elif actual_type in convertible.get(expected_type, ()):
            select_exprs.append(f"CAST({column} AS {expected_type}) AS {column}")
        else:
            errors.append(
                f"{column} should be {expected_type} but is {actual_type or 'missing'}"
            )
    if errors:
        raise InputError(f"Table {name} cannot be used: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def snake_case_columns(df: DataFrame, **renames: str) -> DataFrame:
    """Convert a warehouse export's CamelCase columns to snake_case: ``ClusterIDs`` becomes ``cluster_ids``.

    ``renames`` gives explicit names for columns that need more than a case conversion.
    """
    word_boundary = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
    return df.toDF(
        *(
            renames.get(name) or word_boundary.sub("_", name).lower()
            for name in df.columns
        )
    )


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted schedule file by column position, failing on the first malformed line.

    Use the ``schedule_file_load`` job to quarantine malformed lines instead.
    """
    return spark.read.csv(
        path,
        schema=SCHEDULE_SCHEMA,
        header=True,
        escape='"',
        nullValue="NULL",
        mode="FAILFAST",
    )

"""Observation and register tables bucketed by patient, so that they can be joined without a shuffle.

A placeholder patient would make one bucket as large as hundreds of others, so hot-key patients are stored in
separate, unbucketed files. Both tables are written together as an edition, which is visible only once its commit
marker exists.
"""

from collections.abc import Iterable, Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doseledger.sources.files import FolderClient, Folder
from doseledger.sources.schemas import TABLE_SCHEMAS

BUCKETED_TABLES = ("observation", "patient_identifiable")

_HOT_KEY_FLAG = "_is_busy_"


class BucketedTable:
    """One of the ``BUCKETED_TABLES`` in a folder's latest committed edition."""

    def __init__(self, spark: SparkSession, folder: Folder, name: str):
        self._spark, self._name = spark, name
        self._markers = FolderClient(spark, folder).matching(
            "bucketed/edition=*/_buckets=*"
        )

    def exists(self) -> bool:
        return self._name in BUCKETED_TABLES and bool(self._markers)

    def read(self) -> DataFrame:
        """Read all rows. The table is registered in the session catalog, as Spark only gets bucket metadata there."""
        edition_path, _, buckets = max(
            self._markers, key=_parse_edition_number
        ).rpartition("/_buckets=")
        path = f"{edition_path}/{self._name}"
        schema = TABLE_SCHEMAS[self._name]
        location = f"{path}/ordinary".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (patient_id) SORTED BY (patient_id) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )
        flag_column = _HOT_KEY_FLAG + _hash_path(edition_path)
        hot_df = (
            self._spark.read.schema(schema)
            .parquet(f"{path}/busy")
            .withColumn(flag_column, lit(True))
        )
        return (
            self._spark.table(_catalog_name(path))
            .withColumn(flag_column, lit(False))
            .union(hot_df)
        )


def write_bucketed_edition(
    folder: Folder, tables: Mapping[str, DataFrame], is_hot_key: Column, buckets: int
) -> None:
    """Write the ``BUCKETED_TABLES`` with one sorted file per bucket. Hot-key rows are written separately, unshuffled."""
    client = FolderClient(next(iter(tables.values())).sparkSession, folder)
    edition_number = 1 + max(
        map(_parse_edition_number, client.matching("bucketed/edition=*")), default=0
    )
    for name in BUCKETED_TABLES:
        path = f"{client.location}/bucketed/edition={edition_number}/{name}"
        tables[name].filter(is_hot_key).write.parquet(f"{path}/busy")
        regular_df = tables[name].filter(~is_hot_key).repartition(buckets, "patient_id")
        writer = regular_df.write.bucketBy(buckets, "patient_id").sortBy("patient_id")
        writer.saveAsTable(_catalog_name(path), "parquet", path=f"{path}/ordinary")
    client.create(f"bucketed/edition={edition_number}/_buckets={buckets}")


def get_shared_hot_key_flag(tables: Iterable[DataFrame]) -> Column | None:
    """Return the hot-key flag column if all tables were read from the same edition, otherwise None.

    The flag is a literal in each branch of a table's union, so filtering on it prunes the other branch's files.
    """
    flags = set.intersection(
        *(
            {name for name in table.columns if name.startswith(_HOT_KEY_FLAG)}
            for table in tables
        )
    )
    return col(flags.pop()) if flags else None


def _parse_edition_number(path: str) -> int:
    return int(path.rpartition("/edition=")[2].partition("/")[0])


def _catalog_name(path: str) -> str:
    return f"doseledger_{_hash_path(path)}"


def _hash_path(path: str) -> str:
    return sha256(path.encode()).hexdigest()[:24]

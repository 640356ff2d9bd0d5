"""Versioned, file-based result tables with atomic commits.

Every write goes to a new folder, ``<table>/version=<n>``, and is visible only once its commit marker exists.
A version is a full copy of the table (``WHOLE``), a delta on top of earlier versions (``PART``), or a partition
overwrite that supersedes all earlier folders of the partitions it contains (``FOLD``). Files are never modified
or deleted, so a job can safely stop at any point and queries still reading an older version are unaffected.
A table supports one writer at a time and must not have a column named ``version``. Columns whose names start
with an underscore are not returned on read.
"""

import json
import logging
import re
from collections.abc import Collection, Sequence
from itertools import zip_longest
from math import inf
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, zeroifnull
from pyspark.sql.types import StructType

from doseledger.operators.joins import prevent_broadcast
from doseledger.operators.tasks import get_partition_count
from doseledger.settings import BROADCAST_ROWS
from doseledger.sources.files import FolderClient, Folder

log = logging.getLogger(__name__)

WHOLE, PART, FOLD = "whole", "part", "fold"

# A partition that spans this many folders is compacted into one before the next delta is written.
MAX_PARTS = 24

# Parquet stores min/max statistics per page, so a key lookup in a sorted file reads one page of this many rows.
PAGE_ROWS = 100
SORTED_FILE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.size": 8 << 20,
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFAULT_LAYOUT = {
    "key": [],
    "format": "parquet",
    "partition_by": None,
    "sort_by": None,
}
_VERSION_DIR_PATTERN = re.compile(r"version=(\d+)$")
_ROW_COUNT_PATTERN = re.compile(r"version=(\d+)/_rows\.(\d+)$")
_PARTITION_PATTERN = re.compile(r"version=(\d+)/([^/=]+=([^/]*))$")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"version=(\d+)/_finished\.({WHOLE}|{PART}|{FOLD})\.?(.*)$"
)


class Version(NamedTuple):
    number: int
    kind: str
    label: str


class StoredTable:
    """A versioned table in a folder. Its layout is stored with it, so reading or adding rows needs only the path.

    Args:
        key: the columns that ``upsert`` matches on. Each key must have few rows and stay in one partition.
        file_format: any of Spark's file formats.
        partition_by: a low-cardinality column to partition the files by.
        sort_by: a column used for point lookups. Files are sorted by it and written with small pages.
        up_to: ignore versions after this one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Folder,
        key: Sequence[str] | None = None,
        file_format: str | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
        up_to: float = inf,
    ):
        self.spark = spark
        self.path = str(path)
        layout_options = {
            "key": key,
            "format": file_format,
            "partition_by": partition_by,
            "sort_by": sort_by,
        }
        self._chosen = {
            name: value for name, value in layout_options.items() if value is not None
        }
        self._up_to = up_to
        self._files = FolderClient(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the table: the latest full version and those after it."""
        markers = (
            _COMMIT_MARKER_PATTERN.search(path)
            for path in self._files.matching("version=*/_finished.*")
        )
        committed = sorted(
            Version(int(match[1]), match[2], match[3])
            for match in markers
            if int(match[1]) <= self._up_to
        )
        active = [
            version
            for version, successor in zip_longest(committed, committed[1:])
            if not (successor and _is_retry_of(version, successor))
        ]
        base_number = max(
            (version.number for version in active if version.kind == WHOLE), default=0
        )
        return [version for version in active if version.number >= base_number]

    def last_version(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        return max(self.versions(), default=Version(0, WHOLE, ""))

    def exists(self) -> bool:
        return bool(self.versions())

    def folders(self) -> list[str]:
        """Return the current version folders, for tools other than Spark. Earlier version folders can be purged."""
        return [self._folder(version) for version in self.versions()]

    def partitions(self) -> dict[str, list[str]]:
        """Return the current folders of each partition. All other partition folders can be purged."""
        return {name: list(folders) for name, folders in self._partitions().items()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not (partition_column := self._layout()["partition_by"]):
            return {""}
        partition_value = coalesce(
            col(partition_column).cast("string"), lit(_NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current table, optionally limited to some ``partitions`` and the keys that match ``where``.

        Later writes do not affect the returned DataFrame.
        """
        df = self._read(partitions, where)
        return df.select([name for name in df.columns if not name.startswith("_")])

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._finish(
                self._next_version(WHOLE),
                self._layout() | {"schema": schema.jsonValue()},
            )

    def replace(self, df: DataFrame, label: str = "", keep_order: bool = False) -> None:
        """Overwrite the table with ``df``. Rows are rebalanced by partition first, unless ``keep_order`` is set."""
        self._write(
            df,
            self._next_version(WHOLE, label),
            self._layout() | self._chosen,
            keep_order,
        )

    def replace_partitions(self, df: DataFrame, keep_order: bool = False) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, self._next_version(FOLD), self._layout(), keep_order)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to a table that has no key, creating the table if needed.

        A delta with the same ``label`` as the one immediately before it supersedes that one. This makes retries
        idempotent: a job interrupted between writing two tables can write the first again.
        """
        if self._layout()["key"]:
            raise ValueError(f"Table {self.path} has a key, so rows must be upserted.")
        if label or self.exists():
            self._add_part(df, df.schema, label)
        else:
            self.replace(df)

    def upsert(
        self, df: DataFrame, dropped_keys: DataFrame | None = None, label: str = ""
    ) -> None:
        """Atomically replace the stored rows of every key in ``df`` or ``dropped_keys`` with the rows of ``df``."""
        layout, schema = self._layout(), df.schema
        if not layout["key"]:
            raise ValueError(f"Table {self.path} has no key to upsert by.")
        if dropped_keys is not None:
            tombstone_columns = filter(
                None, dict.fromkeys([*layout["key"], layout["partition_by"]])
            )
            tombstones = dropped_keys.select(
                *tombstone_columns, lit(True).alias("_dropped")
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._add_part(df, schema, label)

    def compact(self) -> None:
        """Compact the table into one full version with the same layout and label, so reads become a plain scan."""
        self._write(
            self._read(),
            self._next_version(WHOLE, self.last_version().label),
            self._layout(),
        )

    def _read(
        self, partitions: Collection[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No finished table in {self.path}")
        layout = self._layout()
        key = layout["key"]
        schema = StructType.fromJson(layout["schema"])
        file_schema = (
            StructType(list(schema)).add("_dropped", "boolean").add("version", "long")
        )
        selected = (
            folders
            for name, folders in self._partitions().items()
            if partitions is None or name in partitions
        )
        kind_by_folder = {
            folder: kind for folders in selected for folder, kind in folders.items()
        }
        if not kind_by_folder:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )

        def scan(folders: Collection[str]) -> DataFrame:
            scan_df = self.spark.read.load(
                list(folders), layout["format"], file_schema, basePath=self.path
            )
            return scan_df if where is None else scan_df.filter(where)

        df = scan(kind_by_folder)
        delta_folders = [
            folder for folder, kind in kind_by_folder.items() if kind == PART
        ]
        if key and delta_folders:
            df = _with_latest_version(
                df,
                scan(delta_folders),
                key,
                self._most_rows(delta_folders) if where is None else None,
            )
            df = df.filter(
                (col("version") >= zeroifnull("_newest")) & isnull("_dropped")
            )
        return df.select(schema.names)

    def _most_rows(self, delta_folders: Collection[str]) -> int | None:
        """Return the total row count of the versions containing these folders, or None if any count is missing."""
        row_counts = dict(
            _ROW_COUNT_PATTERN.search(path).groups()
            for path in self._files.matching("version=*/_rows.*")
        )
        version_numbers = {
            folder.removeprefix(f"{self.path}/version=").partition("/")[0]
            for folder in delta_folders
        }
        return (
            sum(int(row_counts[number]) for number in version_numbers)
            if version_numbers <= row_counts.keys()
            else None
        )

    def _add_part(self, df: DataFrame, schema: StructType, label: str) -> None:
        self.create_if_missing(schema)
        layout, versions = self._layout(), self.versions()
        if len(versions) >= MAX_PARTS and not _is_retry_of(
            versions[-1], Version(0, PART, label)
        ):
            partitions_to_compact = {
                name
                for name, folders in self._partitions().items()
                if len(folders) >= MAX_PARTS
            }
            if partitions_to_compact:
                compacted_version = self._next_version(
                    FOLD if layout["partition_by"] else WHOLE, versions[-1].label
                )
                self._write(
                    self._read(partitions_to_compact), compacted_version, layout
                )
        self._write(df, self._next_version(PART, label), layout)

    def _layout(self) -> dict:
        """Return the stored layout. The constructor options apply only if the table does not exist yet."""
        versions = self.versions()
        stored_layout = versions and json.loads(
            self._files.read(f"version={versions[0].number}/_layout.json")
        )
        return _DEFAULT_LAYOUT | (stored_layout or self._chosen)

    def _partitions(self) -> dict[str, dict[str, str]]:
        """Map each partition to its current folders and their kinds. An unpartitioned table counts as one partition."""
        versions = {version.number: version for version in self.versions()}
        partition_column = self._layout()["partition_by"]
        if not partition_column:
            return {
                "": {
                    self._folder(version): version.kind for version in versions.values()
                }
            }
        matches = map(
            _PARTITION_PATTERN.search,
            self._files.matching(f"version=*/{partition_column}=*"),
        )
        partitions: dict[str, dict[str, str]] = {}
        for number, folder, name in sorted(
            (int(match[1]), match[2], unquote(match[3])) for match in matches
        ):
            if version := versions.get(number):
                earlier_folders = (
                    partitions.get(name, {}) if version.kind == PART else {}
                )
                partitions[name] = earlier_folders | {
                    f"{self._folder(version)}/{folder}": version.kind
                }
        return partitions

    def _folder(self, version: Version) -> str:
        return f"{self.path}/version={version.number}"

    def _next_version(self, kind: str, label: str = "") -> Version:
        """Return the next version. Numbers of uncommitted folders left by interrupted writes are not reused."""
        used_numbers = (
            int(_VERSION_DIR_PATTERN.search(path)[1])
            for path in self._files.matching("version=*")
        )
        return Version(max(used_numbers, default=0) + 1, kind, label)

    def _write(
        self, df: DataFrame, version: Version, layout: dict, keep_order: bool = False
    ) -> None:
        partition_columns = [layout["partition_by"]] if layout["partition_by"] else []
        # Rebalancing writes a small partition as one file and still splits a large one across tasks.
        output_df = (
            df.hint("rebalance", *partition_columns)
            if partition_columns and not keep_order
            else df
        )
        options = {"ignoreNullFields": False}
        if sort_by := layout["sort_by"]:
            # Files with overlapping key ranges would each cost a page read per key. Deltas are too small to matter.
            output_df = (
                output_df
                if version.kind == PART
                else df.repartitionByRange(*partition_columns, sort_by)
            )
            output_df = output_df.sortWithinPartitions(*partition_columns, sort_by)
            # Disable dictionary encoding, or a reader would decode the column's whole dictionary for every key lookup.
            options |= SORTED_FILE_OPTIONS | {
                f"parquet.enable.dictionary#{sort_by}": False
            }
        output_df.write.partitionBy(*partition_columns).options(**options).save(
            self._folder(version), layout["format"]
        )
        if version.kind == PART and layout["key"]:
            written_df = self.spark.read.load(
                self._folder(version), layout["format"], df.schema
            )
            self._files.create(f"version={version.number}/_rows.{written_df.count()}")
        self._finish(version, layout | {"schema": df.schema.jsonValue()})

    def _finish(self, version: Version, layout: dict) -> None:
        if version.kind == WHOLE:
            self._files.create(
                f"version={version.number}/_layout.json", json.dumps(layout)
            )
        self._files.create(
            f"version={version.number}/_finished.{version.kind}.{version.label}".rstrip(
                "."
            )
        )
        log.info("Stored %s (%s)", self._folder(version), version.kind)


def _with_latest_version(
    df: DataFrame, deltas_df: DataFrame, key: list[str], count: int | None
) -> DataFrame:
    """Add a ``_newest`` column with the latest version in ``deltas_df`` that contains each row's key.

    Deltas can hold nearly every key of a table in a few megabytes, so the broadcast decision uses their row
    ``count``, not their size. Without a count, as when a read is filtered to some keys, both sides are shuffled.
    """

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(key).agg(F.max("version").alias("_newest"))

    if count is None:
        return df.join(prevent_broadcast(get_latest_versions(deltas_df)), key, "left")
    if count <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(get_latest_versions(deltas_df)), key, "left")
    # With a shuffle hash join, each task holds only its own keys and the much wider table rows need no sort.
    num_partitions = get_partition_count(df.sparkSession, count)
    return df.repartition(num_partitions, *key).join(
        get_latest_versions(deltas_df.repartition(num_partitions, *key)).hint(
            "shuffle_hash"
        ),
        key,
        "left",
    )


def _is_retry_of(earlier: Version, later: Version) -> bool:
    return earlier.kind == later.kind == PART and earlier.label == later.label != ""

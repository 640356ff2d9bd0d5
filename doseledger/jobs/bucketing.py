"""Bucket the large input tables once to speed up reports that read them repeatedly."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from doseledger.plans.doses.events import dose_events
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF, SHUFFLE_PARTITIONS
from doseledger.sources.bucketed import (
    BUCKETED_TABLES,
    BucketedTable,
    write_bucketed_edition,
)
from doseledger.sources.files import Folder
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder

OBSERVATIONS_PER_BUCKET = 20_000_000

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def bucketed_vaccine_events(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the observations and the register bucketed by patient, and return ``vaccine_events`` from them.

    List the output folder first in the source of any other job. Events are then classified without a shuffle, and
    a patient lookup in a published view reads a single bucket. Rows with a null id or a hot key, such as the
    placeholder patient, are stored separately. Each run writes a new version of both tables, and readers switch
    to it atomically.
    """
    snapshot = Snapshot(spark, source, as_of)
    folder = resolve_output_folder(spark, output_dir)
    tables = {name: snapshot.table(name) for name in BUCKETED_TABLES}
    target_buckets = max(
        ceil(tables["observation"].count() / OBSERVATIONS_PER_BUCKET),
        SHUFFLE_PARTITIONS.of(spark),
    )
    is_hot_key = isnull("patient_id")
    if snapshot.is_busy_patient is not None:
        is_hot_key |= snapshot.is_busy_patient
    write_bucketed_edition(folder, tables, is_hot_key, min(target_buckets, MAX_BUCKETS))
    return dose_events(
        snapshot.replacing(
            **{name: BucketedTable(spark, folder, name).read() for name in tables}
        )
    )

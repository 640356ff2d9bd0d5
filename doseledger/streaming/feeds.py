"""Read input tables as file streams and run streaming queries."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from doseledger.settings import STREAM_FILES_PER_BATCH, STREAM_INTERVAL_SECONDS
from doseledger.sources.absent_columns import fail_on_sentinels, with_sentinel_defaults
from doseledger.sources.files import FolderClient
from doseledger.sources.schemas import TABLE_SCHEMAS
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import (
    Folders,
    InputError,
    conform_to_schema,
    find_table,
    read_parquet,
)

# State never expires, so it must be stored on disk rather than on the heap. Session settings take precedence.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, source: Folders, name: str, columns: Sequence[str]
) -> DataFrame:
    """Stream ``columns`` from an input table's existing and new Parquet files, using the declared schema.

    Existing files are validated against the schema before the stream starts. A file that arrives
    later with a missing column fails the stream before any of its batch is written.
    """
    path = _feed_path(spark, source, name)
    schema = StructType([TABLE_SCHEMAS[name][column] for column in columns])
    _check_present_files(spark, path, name, columns)
    reader = spark.readStream.schema(with_sentinel_defaults(schema))
    # By default the file source skips files over a week older than the newest, which could drop restored files.
    reader = reader.options(
        maxFilesPerTrigger=STREAM_FILES_PER_BATCH.of(spark), maxFileAge="36500d"
    )
    # Use a glob pattern so that the path can be either a single file or a folder.
    return fail_on_sentinels(reader.parquet(path.removesuffix("parquet") + "{parquet}"))


def pin_as_of_date(table: StoredTable, as_of: date) -> None:
    """Persist a streaming table's as-of date. Batches rewrite only some rows, so the date cannot change.

    Raises:
        InputError: if the table was created with a different date.
    """
    pinned_date = FolderClient(table.spark, table.path).settle("as_of", as_of.isoformat)
    if pinned_date != as_of.isoformat():
        raise InputError(
            f"{table.path} is kept as of {pinned_date}; use another output folder for {as_of}"
        )


def _check_present_files(
    spark: SparkSession, path: str, name: str, columns: Sequence[str]
) -> None:
    """Validate the schema of existing files. Unlike batch inputs, a feed may be empty and is not cast on read."""
    try:
        conform_to_schema(
            read_parquet(spark, path, name), name, columns, convertible={}
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def _feed_path(spark: SparkSession, source: Folders, name: str) -> str:
    path = find_table(spark, source, name)
    if not isinstance(path, str):
        raise InputError(f"Table {name} must be plain Parquet to be read as a stream")
    return path


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, so a job can create its table before any file arrives."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_columns)


def run_stream(
    stream_df: DataFrame, write_batch: Callable[[DataFrame], None], checkpoint_dir: str
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent.

    Returns once all available files are processed or, if a trigger interval is set, runs until stopped.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_batch(batch)
    )
    interval = STREAM_INTERVAL_SECONDS.of(spark)
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    unset_keys = STATE_STORE_OPTIONS.keys() - spark.conf.getAll.keys()
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_OPTIONS[key])
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()

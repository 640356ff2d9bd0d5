"""Manage the shared folder used for checkpoints, temporary tables, worker code and default output."""

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from doseledger.settings import set_for_now
from doseledger.sources.files import Folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only when Spark runs on one machine."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="doseledger-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: Folder | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir is None:
        return f"{get_shared_folder(spark)}/doseledger-{uuid.uuid4().hex}"
    return os.fspath(output_dir).rstrip("/")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to Python workers so they can import it even if it is installed only on the driver."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_modules(archive, resources.files("doseledger"), "doseledger")
    location = f"{resolve_output_folder(spark, None)}/doseledger-modules.zip"
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path.toString())
    _contexts_with_library.add(context)


def stored(rows: DataFrame, path: Folder | None = None) -> DataFrame:
    """Materialize ``rows`` as a new table, by default in the shared folder, so it survives executor loss."""
    return _write_and_read(rows, resolve_output_folder(rows.sparkSession, path))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` that writes to a temporary folder, which is deleted on exit."""
    folder = resolve_output_folder(spark, None)
    try:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Shuffle files are cleaned up, as they are never reused."""
    spark = rows.sparkSession
    with set_for_now(spark, _SHUFFLE_CLEANUP_OPTION, True):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

"""Helpers for running Python UDFs on executors, using bounded slices of whole texts to limit worker memory."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from doseledger.llm.arrays import iter_bounded_slices
from doseledger.sources.workspace import distribute_library

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    return_type: str,
) -> Column:
    """Apply ``func`` to bounded slices of a text column, broadcasting it and its model once per worker."""
    distribute_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                yield broadcast_func.value(texts[row_slice])
        release_memory()

    return apply_in_slices(sanitize_text(text_col))


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # Trim the C heap, which NumPy also allocates from.
    pa.system_memory_pool().release_unused()


def with_partition_cleanup(func: BatchTask) -> BatchTask:
    """Wrap a ``mapInArrow`` function to release unused memory after each partition."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def with_group_cleanup(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an ``applyInArrow`` function to release unused memory after each group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return wrapper

"""Product quantisation to one byte per subvector, with codebooks trained by Lloyd's algorithm over cover trees."""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size
from pyspark.sql.types import IntegralType

from doseledger.llm.arrays import (
    to_binary_array,
    flatten_strings,
    to_padded_matrix,
    expand_ranges,
)
from doseledger.llm.cover_trees import CoverTree, build_tree, squared_distances
from doseledger.llm.runtime import with_partition_cleanup
from doseledger.sources.workspace import interim_tables, distribute_library

MAX_CODEBOOK_ENTRIES = 256

_TREE_SCHEMA = "part int, points array<long>, starts array<long>, sizes array<long>, radii array<double>, children array<long>"


def train_codebooks(
    vectors: DataFrame,
    parts: int,
    num_centroids: int,
    iterations: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> np.ndarray:
    """Train a codebook for each of ``parts`` equal-width subvectors of integer vectors, using all rows.

    The codebooks are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to
    its nearest centroid (the first on ties) and updates each centroid to the floored mean of its subvectors; unused
    centroids are unchanged. Cover trees are built once per Arrow batch and materialized. An iteration traverses the
    trees and shuffles one sum per centroid and task, so vectors are never shuffled and duplicates add no cost.

    Rows with a null vector or component are ignored. Duplicate rows each count; equal ids are ordered by vector,
    and null ids sort last. Shorter vectors are zero-padded to a multiple of ``parts``. Components are clamped so
    that squared distances cannot overflow int64.

    Returns:
        An array indexed by subvector, centroid and dimension. With fewer than ``num_centroids`` input rows
        (including none), it has one centroid per row.
    """
    if parts < 1 or not 1 <= num_centroids <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"There must be at least one part, and from 1 to {MAX_CODEBOOK_ENTRIES} entries."
        )
    spark = vectors.sparkSession
    distribute_library(spark)
    valid_df = _drop_null_vectors(vectors, vector).select(
        col(vec_id).alias("id"), col(vector).alias("vector")
    )
    part_width = ceil((valid_df.agg(F.max(size("vector"))).first()[0] or 1) / parts)
    initial_vectors = (
        valid_df.orderBy(asc_nulls_last("id"), "vector").limit(num_centroids).toArrow()
    )
    codebooks = _split_subvectors(
        initial_vectors["vector"].combine_chunks(), parts, part_width
    ).copy()
    with interim_tables(spark) as store:
        trees = store(
            valid_df.select("vector").mapInArrow(
                with_partition_cleanup(partial(_build_trees, parts, part_width)),
                _TREE_SCHEMA,
            )
        )
        for _ in range(iterations):
            sum_partition = partial(
                _sum_by_centroid, spark.sparkContext.broadcast(codebooks)
            )
            sums = trees.mapInArrow(
                sum_partition, "cell long, total long, count long"
            ).groupBy("cell")
            # Safe to collect: one row per codebook element.
            for flat_index, total, count in sums.agg(
                F.sum(col("total").cast("decimal(20)")), F.sum("count")
            ).collect():
                codebooks.flat[flat_index] = int(total) // count
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding"
) -> DataFrame:
    """Add ``code``, each subvector's nearest centroid index as one byte, and ``error``, the summed squared distances.

    Rows with a null vector or component are dropped. No shuffle is needed, and empty input gives an empty result.
    Vectors must not have more dimensions than those the codebooks were trained on.
    """
    distribute_library(vectors.sparkSession)
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("struct<code: binary, error: long>")
    def encode(batch: pa.Array) -> pa.Array:
        return _encode(broadcast_codebooks.value, batch)

    encoded = encode(vector)
    return _drop_null_vectors(vectors, vector).withColumns(
        {"code": encoded["code"], "error": encoded["error"]}
    )


def decode_vectors(
    df: DataFrame, codebooks: np.ndarray, code_col: str = "code"
) -> DataFrame:
    """Add ``decoded``, the concatenation of the centroids that each code refers to. A null code decodes to null."""
    distribute_library(df.sparkSession)
    broadcast_codebooks, (parts, _, part_width) = (
        df.sparkSession.sparkContext.broadcast(codebooks),
        codebooks.shape,
    )

    @arrow_udf("array<long>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = flatten_strings(codes.fill_null(bytes(parts)))[0].reshape(
            -1, parts
        )
        offsets = np.arange(len(codes) + 1) * parts * part_width
        values = broadcast_codebooks.value[np.arange(parts), centroid_ids]
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=codes.is_null())

    return df.withColumn("decoded", decode(code_col))


def _drop_null_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    if not isinstance(vectors.schema[vector].dataType.elementType, IntegralType):
        raise TypeError(
            f"Column {vector} must hold whole numbers; see top_k.quantised()."
        )
    return vectors.filter(forall(vector, lambda component: component.isNotNull()))


def _split_subvectors(vectors: pa.Array, parts: int, part_width: int) -> np.ndarray:
    """Return the padded, clamped components as an array indexed by subvector, row and dimension."""
    limit = isqrt(np.iinfo(np.int64).max // (parts * part_width)) // 2
    matrix = to_padded_matrix(vectors, parts * part_width).clip(-limit, limit)
    return matrix.reshape(len(vectors), parts, part_width).swapaxes(0, 1)


def _build_trees(
    parts: int, part_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for part, points in enumerate(
            _split_subvectors(batch["vector"], parts, part_width)
        ):
            tree, _ = build_tree(points.copy())
            columns = {
                name: pa.array([column.ravel()])
                for name, column in tree._asdict().items()
            }
            yield pa.record_batch({"part": pa.array([part], pa.int32()), **columns})


def _sum_by_centroid(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = shared.value
    totals = np.zeros_like(codebooks)
    counts = np.zeros_like(codebooks)
    for batch in batches:
        for row, part in enumerate(batch["part"].to_pylist()):
            points, *nodes = (
                batch[name][row].values.to_numpy() for name in CoverTree._fields
            )
            sums, sizes = CoverTree(
                points.reshape(-1, codebooks.shape[2]), *nodes
            ).cluster_sums(codebooks[part])
            totals[part] += sums
            counts[part] += sizes[:, None]
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": flat_indices,
            "total": totals.flat[flat_indices],
            "count": counts.flat[flat_indices],
        }
    )


def _encode(codebooks: np.ndarray, vectors: pa.Array) -> pa.Array:
    parts, _, part_width = codebooks.shape
    codes = np.zeros((len(vectors), parts), np.uint8)
    errors = np.zeros(len(vectors), np.int64)
    for part, points in enumerate(_split_subvectors(vectors, parts, part_width)):
        tree, row_indices = build_tree(points.copy())
        starts, sizes, centroid_ids, _ = tree.assign(codebooks[part])
        codes[row_indices[expand_ranges(starts, sizes)], part] = np.repeat(
            centroid_ids, sizes
        )
        errors += squared_distances(points, codebooks[part, codes[:, part]])
    code_column = to_binary_array(codes.ravel(), np.arange(len(vectors) + 1) * parts)
    return pa.StructArray.from_arrays([code_column, errors], ["code", "error"])

"""Exact top-k maximum inner product search, pruned by vector norms and partial inner products.

The pruning follows Li et al., "FEXIPRO: fast and exact inner product retrieval in recommender systems".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from doseledger.llm.arrays import (
    to_binary_array,
    find_runs,
    lengths_to_offsets,
    to_padded_matrix,
    expand_ranges,
)
from doseledger.operators.lookups import materialize_lookup
from doseledger.settings import SHUFFLE_PARTITIONS
from doseledger.sources.workspace import interim_tables, distribute_library, stored

# The partial inner product covers the leading singular directions that hold this fraction of the vectors' energy.
HEAD_ENERGY = 0.85

# Bounds are widened by this fraction of the product of the norms, so rounding errors cannot prune a valid result.
ROUNDING_TOLERANCE = 1e-9

# Batch sizes: vectors and queries per bound computation, and components per exact scoring step.
ROWS_PER_STEP = 1024
MAX_SCORED_COMPONENTS = 1 << 20

# Initial score thresholds come from broadcasting the SEED_ROWS largest-norm vectors, with one task per SEED_QUERIES.
SEED_ROWS = 2048
SEED_QUERIES = 256

# Each search round multiplies the total number of blocks covered by this factor.
WAVE_GROWTH = 8

_LONG = np.iinfo(np.int64)
_TOP_K_SCHEMA = "id long, best array<struct<score: long, vec_id: long>>"


def quantised(vector: Column | str, scale: float) -> Column:
    """Quantise each component x to floor(scale * x). Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 16_384,
    query_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding its own id. Ties go to the smaller id.

    Components are integers (see ``quantised``), so scores are exact. The vectors are range-partitioned into blocks
    by descending norm and searched in rounds. A query's current top k sets the score threshold for later rounds,
    and it probes only the blocks whose maximum norm could reach that threshold. A block is replicated once per
    ``query_rows`` queries that probe it, so the shuffle is O(vectors + probes) rows. Each task holds about
    ``block_rows`` vectors and ``query_rows`` queries at a time, regardless of duplicates.

    Rows with a null id, vector or component are ignored. Duplicate ids are deduplicated to the greatest vector.
    Shorter vectors are zero-padded. Scores are clamped to the int64 range. If either input is empty, the result
    is empty.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with up to ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    distribute_library(spark)
    block_count = max(1, ceil(vectors.count() / block_rows))
    with interim_tables(spark) as store:
        by_norm = _prepare_vectors(vectors, vec_id, vector).repartitionByRange(
            block_count, desc("length"), "id"
        )
        blocks = store(by_norm.withColumn("block", spark_partition_id()))
        query_df = store(_prepare_vectors(queries, vec_id, vector))

        # Safe to collect: one row per range partition, comparable to the range bounds Spark itself keeps.
        block_stats = sorted(
            blocks.groupBy("block")
            .agg(F.max("length"), F.max(size("vector")))
            .collect()
        )
        query_count, query_width = query_df.agg(
            count("*"), F.max(size("vector"))
        ).first()
        if not block_stats or not query_count:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        block_ids, max_norms, widths = map(np.array, zip(*block_stats))
        search = spark.sparkContext.broadcast(
            _fit_search(blocks, max(1, query_width, int(widths.max())), k)
        )
        seed = spark.sparkContext.broadcast(
            blocks.orderBy(desc("length"), "id").limit(SEED_ROWS).toArrow()
        )

        partitioned = query_df.repartition(
            min(ceil(query_count / SEED_QUERIES), SHUFFLE_PARTITIONS.of(spark)), "id"
        )
        top_k, start = (
            store(
                partitioned.mapInArrow(
                    partial(_search_seed_block, search, seed), _TOP_K_SCHEMA
                )
            ),
            0,
        )
        while start < len(block_ids):
            block_range = slice(start, max(start * WAVE_GROWTH, 1))
            prune_queries = partial(
                _prune_queries, block_ids[block_range], max_norms[block_range]
            )
            active_queries = _with_score_thresholds(
                query_df.join(top_k, "id", "left"), k
            ).withColumn("last_block", lit(0))
            active_queries = store(
                active_queries.mapInArrow(prune_queries, active_queries.schema)
            )
            candidates = _search_tiles(
                active_queries, blocks, int(block_ids[start]), search, query_rows
            )
            top_k, start = store(_merge(top_k.union(candidates), k)), block_range.stop
        ranked = top_k.select(col("id").alias("query_id"), posexplode("best"))
        return stored(
            ranked.select(
                "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
            )
        )


@dataclass(frozen=True)
class PrunedSearch:
    """Pruned top-k search within a block of vectors.

    ``rotation`` holds the right singular vectors as columns, by descending singular value. The partial inner
    product uses the first ``head`` of them.
    """

    rotation: np.ndarray
    head: int
    k: int

    def best(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Return the block's top k vectors (``best``) that beat each query's threshold, omitting queries with none."""
        block = block.sort_by([("length", "descending"), ("id", "ascending")])
        ids = block["id"].to_numpy()
        vectors = _to_matrix(block, len(self.rotation))
        # Keep the first k + 1 duplicates of a vector: one may be the query itself, and later ones cannot rank.
        is_candidate = _count_prior_duplicates(vectors) <= self.k
        ids = ids[is_candidate]
        vectors = vectors[is_candidate]
        bounds = self._bound_terms(vectors)
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, len(queries), ROWS_PER_STEP):
            matches.append(
                self._scan(queries.slice(start, ROWS_PER_STEP), ids, vectors, *bounds)
            )
        query_ids, vec_ids, scores = np.hstack(matches)
        starts, counts = find_runs(query_ids)
        results = pa.StructArray.from_arrays([scores, vec_ids], ["score", "vec_id"])
        return pa.table(
            {
                "id": query_ids[starts],
                "best": pa.ListArray.from_arrays(lengths_to_offsets(counts), results),
            }
        )

    def _scan(
        self,
        queries: pa.Table,
        ids: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
        terms: np.ndarray,
    ) -> np.ndarray:
        """Return the top-k pairs as three rows (query id, vector id, score), raising thresholds after each step."""
        query_ids, initial_thresholds, threshold_ids = (
            queries[name].to_numpy() for name in ("id", "floor", "floor_id")
        )
        query_matrix = _to_matrix(queries, len(self.rotation))
        query_norms, query_terms = self._bound_terms(query_matrix)
        matches = np.empty((3, 0), np.int64)
        thresholds = initial_thresholds.copy()
        for start in range(0, len(ids), ROWS_PER_STEP):
            min_scores = _threshold_to_bound(thresholds)
            active = np.flatnonzero(
                query_norms * norms[start] * (1 + ROUNDING_TOLERANCE) >= min_scores
            )
            if not len(active):
                break
            query_idx, vec_idx = np.nonzero(
                query_terms[active] @ terms[start : start + ROWS_PER_STEP].T
                >= min_scores[active, None]
            )
            query_idx = active[query_idx]
            vec_idx = start + vec_idx
            _, vec_ids, scores = pairs = np.array(
                [
                    query_idx,
                    ids[vec_idx],
                    _exact_scores(query_matrix, query_idx, vectors, vec_idx),
                ]
            )
            passes_tiebreak = (scores > initial_thresholds[query_idx]) | (
                vec_ids <= threshold_ids[query_idx]
            )
            is_match = (
                (scores >= thresholds[query_idx])
                & passes_tiebreak
                & (vec_ids != query_ids[query_idx])
            )
            matches = np.hstack((matches, pairs[:, is_match]))
            matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
            starts, counts = find_runs(matches[0])
            rank = expand_ranges(np.ones_like(starts), counts)
            thresholds[matches[0, rank == self.k]] = matches[2, rank == self.k]
            matches = matches[:, rank <= self.k]
        return np.array([query_ids[matches[0]], *matches[1:]])

    def _bound_terms(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return norms, and rows whose dot product is the partial inner product plus the tail's Cauchy-Schwarz bound."""
        rotated = vectors @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        tail_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        return norms, np.column_stack(
            (rotated[:, : self.head], tail_norms, norms * ROUNDING_TOLERANCE**0.5)
        )


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(col(vec_id).cast("long").alias("id"), col(vector).alias("vector"))
    if df.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"Column {vector} must hold whole numbers; see quantised().")
    non_null = df.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = non_null.groupBy("id").agg(
        F.max("vector").cast("array<long>").alias("vector")
    )
    return deduplicated.withColumn(
        "length", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x**2))
    )


def _fit_search(blocks: DataFrame, width: int, k: int) -> PrunedSearch:
    """Fit the rotation by SVD of the Gram matrix, which has the same singular vectors and can be summed per task."""

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(pa.table(batch), width).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = blocks.select("vector").mapInArrow(
        partial_gram, "cell long, value double"
    )
    gram = (
        partial_grams.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
    )
    rotation, energy, _ = np.linalg.svd(gram.to_numpy().reshape(width, width))
    return PrunedSearch(
        rotation,
        1 + int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())),
        k,
    )


def _search_seed_block(
    search: Broadcast, seed: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch.append_column("floor", pa.repeat(_LONG.min, len(batch)))
        queries = queries.append_column("floor_id", pa.repeat(_LONG.max, len(batch)))
        yield from search.value.best(pa.table(queries), seed.value).to_batches()


def _with_score_thresholds(queries: DataFrame, k: int) -> DataFrame:
    """Replace ``best`` with the k-th result's score and id, or with sentinels that any result beats if it is missing."""
    kth_result = get("best", k - 1)
    threshold = coalesce(kth_result["score"], lit(_LONG.min))
    threshold_id = coalesce(kth_result["vec_id"], lit(_LONG.max))
    return queries.withColumns({"floor": threshold, "floor_id": threshold_id}).drop(
        "best"
    )


def _prune_queries(
    numbers: np.ndarray, longest: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep queries whose threshold is reachable given some block's maximum norm; ``last_block`` is the last such block."""
    for queries in batches:
        norms = np.maximum(queries["length"].to_numpy(), 1) * (1 + ROUNDING_TOLERANCE)
        probe_counts = np.searchsorted(
            -longest, -_threshold_to_bound(queries["floor"].to_numpy()) / norms, "right"
        )
        last_block = pa.array(numbers[probe_counts - 1], pa.int32())
        yield queries.drop_columns("last_block").append_column(
            "last_block", last_block
        ).filter(probe_counts > 0)


def _search_tiles(
    queries: DataFrame,
    blocks: DataFrame,
    first_block: int,
    search: Broadcast,
    query_rows: int,
) -> DataFrame:
    """Search each block's queries in tiles, replicating the block per tile. Unprobed blocks are not shuffled."""
    probed_block = explode(sequence(lit(first_block), "last_block")).alias("block")
    counts_by_block = (
        queries.groupBy("last_block")
        .count()
        .select(probed_block, "count")
        .groupBy("block")
    )
    tiles = materialize_lookup(
        counts_by_block.agg(F.ceil(F.sum("count") / query_rows).alias("tiles"))
    )
    probes = (
        queries.select("*", probed_block)
        .join(tiles, "block")
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
    )
    replicas = blocks.filter(col("block") >= first_block).join(tiles, "block")
    replicas = replicas.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))

    # Tiles are small but compute-heavy, so set the partition count to stop Spark coalescing them into one task.
    tile_count = tiles.agg(F.sum("tiles")).first()[0] or 1
    probes, replicas = (
        df.drop("tiles").repartition(2 * tile_count, "block", "tile")
        for df in (probes, replicas)
    )
    cogrouped = probes.groupBy("block", "tile").cogroup(
        replicas.groupBy("block", "tile")
    )
    return cogrouped.applyInArrow(
        lambda tile_queries, block: search.value.best(tile_queries, block),
        _TOP_K_SCHEMA,
    )


def _merge(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge results into one top-k list per query. They are shuffled as arrays, then ranked by a sort that can spill."""
    results = partial_results.repartition("id").select("id", inline("best"))
    rank = dense_rank().over(Window.partitionBy("id").orderBy(desc("score"), "vec_id"))
    ranked = results.select(
        "id", rank.alias("rank"), struct("score", "vec_id").alias("result")
    )
    sorted_results = sort_array(collect_set(struct("rank", "result")))["result"]
    return (
        ranked.filter(col("rank") <= k).groupBy("id").agg(sorted_results.alias("best"))
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    return to_padded_matrix(table["vector"].combine_chunks(), width)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of identical rows before it."""
    row_bytes = to_binary_array(
        vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
    )
    group_ids = row_bytes.dictionary_encode().indices.to_numpy()
    group_sizes = np.bincount(group_ids)
    prior_counts = np.empty(len(vectors), np.int64)
    prior_counts[np.argsort(group_ids, kind="stable")] = expand_ranges(
        np.zeros_like(group_sizes), group_sizes
    )
    return prior_counts


def _threshold_to_bound(thresholds: np.ndarray) -> np.ndarray:
    return np.where(thresholds == _LONG.min, -np.inf, thresholds)


def _exact_scores(
    asked: np.ndarray, query: np.ndarray, vectors: np.ndarray, other: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    chunk_size = max(1, MAX_SCORED_COMPONENTS // asked.shape[1])
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = asked[query[chunk]]
        right = vectors[other[chunk]]
        if _max_abs(left) * _max_abs(right) * asked.shape[1] <= _LONG.max:
            scores[chunk] = np.einsum("ij,ij->i", left, right)
        else:
            scores[chunk] = np.clip(
                (left.astype(object) * right.astype(object)).sum(axis=1),
                _LONG.min,
                _LONG.max,
            )
    return scores


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from doseledger.llm import top_k
from doseledger.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from doseledger.llm.top_k import PrunedSearch, quantised, top_inner_products
from doseledger.sources.workspace import stored
from tests.llm.corpus import collect_sorted, run_duckdb_query
from tests.sessions import measuring


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<long>"
    ).withColumn("length", lit("x"))


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_matches_brute_force_across_blocks_with_skewed_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "SEED_ROWS", 5)
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(4500, 6)) * [9, 5, 3, 1, 1, 1] * rng.lognormal(size=(4500, 1))
    ).astype(int)
    matrix[:, 0] = np.abs(matrix[:, 0])
    matrix[::3], matrix[100], matrix[200] = [30, 9, 0, 0, 1, 1], 0, [-50, 0, 0, 0, 0, 0]
    vectors_df = table(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        7,
        block_rows=450,
        query_rows=40,
    )
    assert collect_sorted(result_df) == list(
        brute_force_top_k(matrix, range(0, 4500, 50), 7)
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    scored_counts = []
    exact_scores = top_k._exact_scores
    matrix = (rng.normal(size=(30_000, 8)) * np.geomspace(100, 2, 8)).astype(int)
    vectors = pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": matrix.tolist(),
            "length": np.linalg.norm(matrix, axis=1),
        }
    )
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1])) or exact_scores(*args),
    )
    queries = (
        vectors[:20]
        .append_column("floor", [[-(2**63)] * 20])
        .append_column("floor_id", [[0] * 20])
    )
    results = PrunedSearch(np.eye(8), 3, 5).best(queries, vectors).to_pylist()
    actual = [
        (row["id"], rank, neighbour["vec_id"], neighbour["score"])
        for row in results
        for rank, neighbour in enumerate(row["best"], 1)
    ]
    assert actual == list(brute_force_top_k(matrix, range(20), 5))
    assert sum(scored_counts) < 0.05 * 20 * len(matrix)


def test_low_norm_blocks_are_not_shuffled_to_query_tiles(spark):
    matrix = (
        np.random.default_rng(2).integers(1, 9, (20_000, 4))
        * np.where(np.arange(20_000) < 100, 99, 1)[:, None]
    )
    vectors_df = stored(
        spark.createDataFrame(
            pa.table({"vec_id": range(20_000), "embedding": matrix.tolist()})
        )
    )
    with measuring(spark) as metrics:
        result_df = top_inner_products(
            vectors_df.filter("vec_id % 10 = 0"),
            vectors_df,
            3,
            block_rows=2500,
            query_rows=500,
        )
    assert collect_sorted(result_df) == list(
        brute_force_top_k(matrix, range(0, 20_000, 10), 3)
    )
    # Each vector is shuffled by id and by norm. Replicating it to all four query tiles would shuffle it four more times.
    assert metrics["shuffled"] < 4 * len(matrix)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, [5]),
        (4, []),
        (5, [2**62] * 3),
    ]
    vectors_df = table(spark, rows)
    result_df = top_inner_products(vectors_df.filter("vec_id < 3"), vectors_df, 10)
    assert collect_sorted(result_df) == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 3, 5),
        (0, 3, 4, 0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []
    assert (
        top_inner_products(vectors_df.limit(1), vectors_df.limit(1), 3).collect() == []
    )


def test_float_embeddings_must_be_quantised(spark):
    row = (1, [0.5, -0.01, float("nan"), float("-inf"), None])
    vectors_df = spark.createDataFrame([row], "vec_id long, embedding array<float>")
    assert vectors_df.select(quantised("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="quantised"):
        top_inner_products(vectors_df, vectors_df, 1)


def test_query_matches_reference_sql(spark, larger_sample_dir):
    expected = run_duckdb_query(larger_sample_dir, "embeddings", NEAREST_VECTORS_SQL)
    assert collect_sorted(nearest_vectors(spark, larger_sample_dir)) == expected

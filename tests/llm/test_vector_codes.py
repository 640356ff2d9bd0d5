from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from doseledger.llm.arrays import expand_ranges
from doseledger.llm.cover_trees import build_tree
from doseledger.llm.queries import VECTOR_CODES_SQL, vector_codes
from doseledger.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.corpus import read_sample_rows, collect_sorted, run_duckdb_query


def find_nearest_centroids(points, centroids):
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_product_quantization(
    matrix, num_subspaces, num_centroids, num_iterations
):
    """Run Lloyd's algorithm per subspace and return the codebooks and each row's code and squared error."""
    codebooks, codes, errors = [], [], 0
    for points in np.split(matrix, num_subspaces, axis=1):
        centroids = points[:num_centroids].copy()
        for _ in range(num_iterations):
            assignments, _ = find_nearest_centroids(points, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assignments, squared_distances = find_nearest_centroids(points, centroids)
        codebooks.append(centroids)
        codes.append(assignments.tolist())
        errors += squared_distances
    return np.array(codebooks), [bytes(code) for code in zip(*codes)], errors.tolist()


def expected_codes(rows):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None and None not in row[1] and np.isfinite(row[1]).all()
    )
    ids, vectors, labels = zip(*valid_rows)
    codebooks, codes, errors = reference_product_quantization(
        np.floor(256 * np.array(vectors)).astype(int), 16, 64, 2
    )
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return [
        (*row, error_by_label[label], digest)
        for *row, label in zip(ids, map(bytes.hex, codes), errors, labels)
    ]


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<long>"
    ).withColumn("code", lit("theirs"))


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([1, 2, 4, 40]),
    st.sampled_from([1, 3, 10**7]),
    st.integers(1, 20),
)
def test_tree_assignment_matches_brute_force_including_ties(
    num_points, dim, max_abs, num_centroids
):
    rng = np.random.default_rng([num_points, num_centroids])
    points, centroids = (
        rng.integers(-max_abs, max_abs + 1, (size, dim))
        for size in (num_points, num_centroids)
    )
    tree, row_indices = build_tree(points)
    starts, sizes, centroid_ids, _ = tree.assign(centroids)
    actual = sorted(
        zip(row_indices[expand_ranges(starts, sizes)], np.repeat(centroid_ids, sizes))
    )
    assert actual == list(enumerate(find_nearest_centroids(points, centroids)[0]))


def test_clusters_and_duplicates_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (32, 4))
    points = centroids[rng.integers(32, size=9000)] + rng.integers(-30, 30, (9000, 4))
    points[::3] = (centroids[0] + centroids[1]) // 2
    assignment = build_tree(points)[0].assign(centroids)
    assert len(assignment.starts) < len(points) / 20 and assignment.sizes.max() >= 3000
    assert assignment.distances < len(points) * len(centroids) / 50


def test_multi_partition_training_matches_reference_and_codes_decode_to_centroids(
    spark,
):
    matrix = np.random.default_rng(1).integers(-9, 9, (3000, 6))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, enumerate(matrix.tolist())).repartition(5)
    expected_codebooks, codes, errors = reference_product_quantization(matrix, 2, 10, 3)
    codebooks = train_codebooks(vectors_df, 2, 10, 3)
    assert codebooks.tolist() == expected_codebooks.tolist()
    rows = sorted(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).collect()
    )
    assert [(row.code, row.error) for row in rows] == list(zip(codes, errors))
    assert ((matrix - [row.decoded for row in rows]) ** 2).sum(
        axis=1
    ).tolist() == errors


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1, 2, 3]),
        (0, [1, 2, 3]),
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [2**62, -(2**62)]),
    ]
    vectors_df = table(spark, rows)
    codebooks = train_codebooks(vectors_df, 2, 64, 1)
    assert codebooks.shape == (2, 5, 2)
    encoded = encode_vectors(vectors_df, codebooks).collect()
    expected = [(0, "0000"), (0, "0000"), (None, "0402"), (3, "0202"), (4, "0302")]
    assert [(row.vec_id, row.code.hex()) for row in encoded] == expected and not any(
        row.error for row in encoded
    )
    assert (
        decode_vectors(
            vectors_df.withColumn("code", lit(None).cast("binary")), codebooks
        )
        .first()
        .decoded
        is None
    )
    with pytest.raises(ValueError):
        train_codebooks(vectors_df, 2, 257, 1)


def test_query_handles_edge_case_and_empty_tables(large_spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [
        (n, (rng.integers(-99, 99, 16) / 128).tolist(), [None, 1, 2][n % 3])
        for n in range(5, 95)
    ]
    rows += [
        (0, None, 1),
        (1, [float("nan")] * 16, 1),
        (2, [float("inf")] * 16, None),
        (3, [None] * 16, 2),
    ]
    for name, case_rows in {"odd": rows, "empty": []}.items():
        vectors_df = large_spark.createDataFrame(
            case_rows, "vec_id long, embedding array<float>, label int"
        )
        vectors_df.coalesce(2).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert collect_sorted(vector_codes(large_spark, f"{tmp_path}/{name}")) == (
            case_rows and expected_codes(case_rows)
        )


def test_query_matches_reference_implementation(spark, larger_sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(larger_sample_dir, "embeddings")
    ]
    assert collect_sorted(vector_codes(spark, larger_sample_dir)) == expected_codes(
        rows
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted(vector_codes(spark, sample_dir)) == run_duckdb_query(
        sample_dir, "embeddings", VECTOR_CODES_SQL
    )

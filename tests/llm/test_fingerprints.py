import random
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from doseledger.llm.fingerprints import (
    DEFAULT_CELLS,
    add_fingerprints,
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


def make_paragraphs(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def compute_differences(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "old string, new string").withColumn(
        "difference", lit("replaced")
    )
    return [
        row.difference for row in compare_versions(pairs_df, "old", "new").collect()
    ]


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        tuple(
            make_paragraphs(rng.choices(range(80), k=rng.randrange(90))) for _ in "ab"
        )
        for _ in range(300)
    ]
    pairs += zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))
    for texts, diff in zip(pairs, compute_differences(spark, pairs)):
        old, new = (
            {f"{digest:016x}" for digest in paragraph_digests(text or "")}
            for text in texts
        )
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_table_size_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    small_diff, large_diff = compute_differences(
        spark,
        [
            (long_text, make_paragraphs(range(1, 20_001))),
            (long_text, make_paragraphs(range(500, 20_500))),
        ],
    )
    assert (small_diff.cells, len(small_diff.removed), len(small_diff.added)) == (
        [DEFAULT_CELLS],
        1,
        1,
    )
    assert (
        1000 < large_diff.cells[-1] < 4000
        and len(large_diff.removed) == len(large_diff.added) == 500
    )


def test_similarity_matches_hand_computed_values(spark):
    pairs = [
        ("a\nb\nc", "a\nb\nd"),
        ("a\na", "a"),
        (None, ""),
        (None, "a"),
        ("a\n\n b \r\n", "b\na"),
    ]
    assert [diff.likeness for diff in compute_differences(spark, pairs)] == [
        0.5,
        0.5,
        1,
        0,
        1,
    ]
    assert compute_differences(spark, []) == []


def test_compares_stored_fingerprints_without_source_text(spark):
    texts = [
        make_paragraphs(range(100)),
        make_paragraphs(range(100)),
        make_paragraphs(range(99)),
        make_paragraphs(range(200, 300)),
        None,
        "",
    ]
    baseline, identical, similar, disjoint, null, empty = (
        row[2]
        for row in add_fingerprints(make_docs_df(spark, enumerate(texts))).collect()
    )
    assert baseline == identical != similar and null == empty
    pairs_df = spark.createDataFrame(
        [(baseline, other) for other in (identical, similar, disjoint, None, "AAAA")],
        "a string, b string",
    )
    similarities = [
        row.difference and row.difference.likeness
        for row in compare_fingerprints(pairs_df, "a", "b").collect()
    ]
    assert similarities == [1, 0.99, 0, None, None]


def test_strata_estimator_approximates_diff_and_sizes_retry(spark):
    shifts = [30, 100, 300, 600, 900] * 20
    start_pairs = [
        (index * 2000, index * 2000 + shift) for index, shift in enumerate(shifts)
    ]
    exact_diffs = compute_differences(
        spark,
        [
            tuple(make_paragraphs(range(start, start + 1000)) for start in pair)
            for pair in start_pairs
        ],
    )
    fingerprints_df = spark.createDataFrame(
        [(diff.old, diff.new) for diff in exact_diffs], "a string, b string"
    )
    estimated_diffs = [
        row.difference
        for row in compare_fingerprints(fingerprints_df, "a", "b").collect()
    ]
    assert [diff.changes for diff in exact_diffs] == [2 * shift for shift in shifts]
    assert (
        mean(
            abs(estimate.likeness - diff.likeness)
            for estimate, diff in zip(estimated_diffs, exact_diffs)
        )
        < 0.06
    )
    assert mean(len(diff.cells) <= 2 for diff in exact_diffs) > 0.9


def test_rejects_cell_count_not_divisible_by_three(spark):
    with pytest.raises(ValueError):
        add_fingerprints(make_docs_df(spark, []), cells=10)

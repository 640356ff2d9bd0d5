"""Tests that compare the generic operators with naive reference implementations."""

import random
from collections import Counter
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    floor,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from doseledger.operators.centiles import centile, with_running_totals
from doseledger.operators.chains import traverse_links
from doseledger.operators.clustering import fit_centres
from doseledger.operators.joins import colocated_join, hashed_join
from doseledger.operators.lookups import (
    MAX_LOOKUP_BYTES,
    MAX_LOOKUP_ROWS,
    materialize_lookup,
    flag_possible_matches,
    lookup_join,
)
from doseledger.operators.ordering import first_row, number_rows
from doseledger.operators.ranges import RangeBins, range_join
from doseledger.operators.repeats import repeat_rows
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.settings import BROADCAST_ROWS
from tests.builders import rows


@pytest.fixture
def session(large_spark):
    """Disable AQE partition coalescing so tests can inspect the row distribution."""
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return large_spark


@pytest.fixture
def skewed(session):
    """Return a skewed DataFrame: 50% one hot key, 25% null keys, and the rest two rows per key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, concat(lit("k"), floor(row_id / 8))
    )
    return session.range(0, 4000, numPartitions=16).select(
        key.alias("key"), (row_id * 7919 % 4001).alias("value")
    )


@pytest.fixture
def labels(session):
    pairs = [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)]
    return session.createDataFrame(pairs, "key string, label int")


def largest_partition_share(df):
    partition_sizes = Counter(
        row.partition
        for row in df.select(spark_partition_id().alias("partition")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def has_broadcast_hint(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_detects_hot_keys_including_null(skewed):
    assert rows(
        skewed.filter(build_hot_key_condition(skewed, ["key"])).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert build_hot_key_condition(skewed, ["value"]) is None


def test_default_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 50).alias("key")
    )
    assert rows(df.filter(build_hot_key_condition(df, ["key"])).distinct()) == [(-1,)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hashed_and_lookup_joins_match_plain_join(skewed, labels, how):
    expected = rows(skewed.join(labels, "key", how))
    assert rows(hashed_join(skewed, broadcast(labels), "key", how)) == expected
    assert rows(lookup_join(skewed, labels, "key", how)) == expected


def test_salted_join_distributes_exact_duplicates(skewed, labels):
    duplicates_df = skewed.filter("key = 'hot'").select("key")
    assert largest_partition_share(duplicates_df.join(labels, "key")) == 1
    assert (
        largest_partition_share(
            salted_join(
                duplicates_df,
                labels,
                ["key"],
                "inner",
                build_hot_key_condition(duplicates_df, ["key"]),
            )
        )
        < 0.5
    )


def test_colocated_join_matches_on_both_keys(session):
    left_df = session.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("b", None), (None, 1)],
        "outer string, inner int",
    )
    right_df = session.createDataFrame(
        [("a", 2, "x"), ("b", 2, "y"), (None, 1, "z")],
        "outer string, inner int, v string",
    )
    joined_df = colocated_join(left_df, right_df, "outer", "inner", "left")
    assert rows(joined_df) == rows(left_df.join(right_df, ["outer", "inner"], "left"))


def test_lookup_is_broadcast_only_within_size_limits(spark):
    assert has_broadcast_hint(materialize_lookup(spark.range(MAX_LOOKUP_ROWS)))
    oversized_df = materialize_lookup(spark.range(MAX_LOOKUP_ROWS + 5))
    assert (
        not has_broadcast_hint(oversized_df)
        and oversized_df.count() == MAX_LOOKUP_ROWS + 5
    )
    assert not has_broadcast_hint(
        materialize_lookup(
            spark.range(2).select(repeat(col("id").cast("string"), MAX_LOOKUP_BYTES))
        )
    )


def test_bitmap_filter_flags_all_matches_with_few_false_positives(spark):
    flagged_df = flag_possible_matches(
        spark.range(100_000), spark.range(20_000), "id", "flag"
    ).filter("flag")
    assert (
        flagged_df.filter("id < 20000").count() == 20_000
        and flagged_df.count() < 20_200
    )


def test_hot_key_needs_minimum_row_share_when_many_keys_are_large(session):
    df = session.range(100_000).select(
        when(col("id") < 40_000, -1).otherwise(col("id") % 3000).alias("key")
    )
    assert rows(df.filter(build_hot_key_condition(df, ["key"])).distinct()) == [(-1,)]


def test_skew_aware_row_numbering_matches_window_functions(skewed):
    window = Window.partitionBy("key").orderBy(desc("value"))
    expected_df = skewed.select(
        "*",
        *(expr.over(window) for expr in (row_number(), lag("value"), lead("value"))),
    )
    offset_columns = {"before": ("value", -1), "after": ("value", 1)}
    numbered_df = number_rows(
        skewed,
        ["key"],
        [desc("value")],
        "number",
        build_hot_key_condition(skewed, ["key"]),
        offset_columns,
    )
    assert rows(numbered_df) == rows(expected_df)


def test_row_numbering_distributes_hot_key_across_tasks(session, skewed):
    # Broadcast the per-slice offsets (the default) so each row stays in the task that numbered it.
    session.conf.unset(BROADCAST_ROWS.key)
    numbered_df = number_rows(
        skewed, ["key"], ["value"], "number", build_hot_key_condition(skewed, ["key"])
    )
    assert largest_partition_share(numbered_df.filter("number > 0")) < 0.2


def test_first_row_orders_nulls_last_for_every_sort_column(session):
    df = session.createDataFrame(
        [(None, 1), (2, 1), (1, None), (1, 9), (1, 8)], "a int, b int"
    )
    assert tuple(df.select(first_row(["a", "b"], [col("a"), col("b")])).first()[0]) == (
        1,
        8,
    )


def test_repeat_rows_output_is_complete_sorted_and_balanced(session):
    counts = {"c": 4097, "none": 0, "b": 150_000, "a": 1, "d": 5}
    counts_df = session.createDataFrame(
        list(counts.items()), "name string, copies long"
    )
    sorted_df = repeat_rows(counts_df, "name", ["name"])
    assert [row.name for row in sorted_df.collect()] == sorted(
        Counter(counts).elements()
    )
    assert largest_partition_share(sorted_df) < 0.3
    assert largest_partition_share(repeat_rows(counts_df, "name")) < 0.3


def test_repeat_rows_preserves_partitioning_for_small_counts(session):
    counts_df = (
        session.range(500).withColumn("copies", col("id") % 16).repartition("id")
    )
    repeated_df = repeat_rows(counts_df.withColumn("home", spark_partition_id()), "id")
    same_partition_df = repeated_df.select(col("home") == spark_partition_id())
    assert rows(same_partition_df) == [(True,)] * sum(i % 16 for i in range(500))


def test_range_join_matches_filtered_cross_join(session):
    boundaries = [-500, -1, 0, 9, 10, 11, 99, 100, 101, 5000]
    values_df = session.createDataFrame([(value,) for value in boundaries], "value int")
    ranges_df = session.createDataFrame(
        [(low, high) for low in boundaries for high in boundaries], "low int, high int"
    )
    joined_df = range_join(
        values_df,
        col("value"),
        ranges_df,
        col("low"),
        col("high"),
        RangeBins(width=10, top=100),
    )
    assert rows(joined_df) == [
        (v, low, high)
        for v in boundaries
        for low in boundaries
        for high in boundaries
        if low <= v <= high
    ]


def test_histogram_percentiles_match_nearest_rank_percentiles(session):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.choices(range(-5, 30), k=size)) for size in (1, 2, 10, 70, 101)
    }
    df = session.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "size int, v int",
    )
    histogram_df = with_running_totals(
        df.groupBy("size", "v").count(), ["size"], "v", "count"
    )
    expected = [
        (size, *(values[ceil(size * p / 100) - 1] for p in (50, 90)))
        for size, values in groups.items()
    ]
    assert (
        rows(histogram_df.groupBy("size").agg(centile("v", 50), centile("v", 90)))
        == expected
    )


def test_traverse_links_follows_long_chains_and_stops_at_cycles(spark):
    links = {node: node + 1 for node in range(150)} | {
        150: 140,
        200: 200,
        201: 999,
        202: 201,
        203: None,
    }

    def walk_chain(start):
        chain = [start]
        while links[chain[-1]] in links and links[chain[-1]] not in chain:
            chain.append(links[chain[-1]])
        return start, chain, links[chain[-1]] if links[chain[-1]] in chain else None

    links_df = spark.createDataFrame(list(links.items()), "id long, link long")
    assert rows(traverse_links(links_df, "id", "link")) == [
        walk_chain(start) for start in links
    ]


@pytest.mark.parametrize(
    ("k", "expected"), [(2, [(10.0,), (0.25,)]), (5, [(10.0,), (1.0,), (0.0,)])]
)
def test_clustering_applies_weights_and_reseeds_empty_clusters(spark, k, expected):
    points_df = spark.createDataFrame(
        [(0.0, 3), (1.0, 1), (10.0, 1)], "x double, weight int"
    )
    assert fit_centres(points_df, ["x"], "weight", lit(0), k) == expected


def test_clustering_warns_when_not_converged(spark):
    points_df = spark.createDataFrame(
        [(0.0, 3), (1.0, 1), (10.0, 1)], "x double, weight int"
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_centres(points_df, ["x"], "weight", lit(0), 2, max_iterations=1)

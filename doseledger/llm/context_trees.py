"""Distributed context-tree weighting (CTW) over bytes.

Follows Willems et al., "The context-tree weighting method: basic properties". Each byte is decomposed into eight
binary decisions. Each of the 255 possible decisions has its own tree, which branches on the preceding bytes, most
recent first. A node predicts the decision from its counts using the Krichevsky-Trofimov (KT) estimator. That estimate
is mixed with its children's, in proportion to its share of the node's weighted probability.

A gram packs a byte and its context into one integer: the context bytes, most recent first, then the byte itself.
A node id is a decision (a leading 1 bit, then the byte's earlier bits) followed by a context, so dropping its last
byte gives the parent id.
"""

from collections.abc import Callable
from math import ceil, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    shiftright,
    xxhash64,
)

from doseledger.llm.arrays import find_runs, segment_ids
from doseledger.llm.runtime import with_group_cleanup
from doseledger.sources.workspace import Store

# Bottom levels weighted within one task, which caps a subtree at 256 ** 3 grams. Spark aggregations handle the rest.
SUBTREE_LEVELS = 2
GROUP_GRAMS = 250_000

# The minimum depth leaves one level for Spark to aggregate. The maximum keeps a gram within a positive long.
DEPTHS = range(SUBTREE_LEVELS + 1, 7)

ArrayOrColumn = np.ndarray | Column


def compute_code_lengths(grams: DataFrame, depth: int, store: Store) -> DataFrame:
    """Return the code length in ``bits`` of each distinct ``gram``'s last byte, given its context.

    ``grams`` should already be materialized. The trees are trained on ``count`` occurrences of each gram, which
    may be zero, and are not updated during scoring.
    """
    num_groups = max(1, ceil(grams.count() / GROUP_GRAMS))
    upper_levels = depth - SUBTREE_LEVELS

    def partition_by_subtree(df: DataFrame, context: Column) -> DataFrame:
        group_id = pmod(xxhash64(context), lit(num_groups)).cast("int")
        return df.withColumn("group", group_id).repartitionById(num_groups, "group")

    subtrees = partition_by_subtree(
        grams, shiftright("gram", 8 * (SUBTREE_LEVELS + 1))
    ).groupBy("group")
    root_schema = "node long, zeros long, ones long, weighted double"
    roots = store(
        subtrees.applyInArrow(
            with_group_cleanup(lambda table: _compute_subtree_roots(table, depth)),
            root_schema,
        )
    )
    parent_weights = _join_parent_weights(
        roots.select("node"), _propagate_weights(roots, upper_levels, store)
    )
    parent_weights = partition_by_subtree(
        parent_weights, col("node") % (1 << 8 * upper_levels)
    ).groupBy("group")
    return subtrees.cogroup(parent_weights).applyInArrow(
        lambda table, weights: _compute_gram_bits(table, weights, depth),
        "gram long, bits double",
    )


def kt_log_probability(
    zeros: ArrayOrColumn,
    ones: ArrayOrColumn,
    ln: Callable[[ArrayOrColumn], ArrayOrColumn] = np.log,
) -> ArrayOrColumn:
    """Return the natural log of the Krichevsky-Trofimov probability of any sequence with the given counts."""

    def log_gamma(x: ArrayOrColumn) -> ArrayOrColumn:
        """Approximate log-gamma using Stirling's series at ``x + 6``, where it is accurate to ten decimal places."""
        y = x + 6
        series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / y**2) / y**2) / y**2) / y
        rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
        return (y - 0.5) * ln(y) - y + log(2 * pi) / 2 + series - ln(rising_factorial)

    return (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1.0)
        - log(pi)
    )


def _propagate_weights(children: DataFrame, levels: int, store: Store) -> DataFrame:
    """Weight the levels above ``children`` and return the values that each parent propagates to its children.

    ``zero`` and ``one`` are the bit probabilities accumulated along the path from the root. ``rest`` is the
    remaining mixture weight, which goes to deeper nodes.
    """
    zeros, ones = col("zeros"), col("ones")
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
    parents = children.groupBy(shiftright("node", 8).alias("node")).agg(*sums)
    parents = parents.withColumnRenamed("weighted", "split").withColumn(
        "own", kt_log_probability(zeros, ones, F.ln)
    )
    log_sum = greatest("own", "split") + log1p(exp(-F.abs(col("own") - col("split"))))
    parents = store(parents.withColumn("weighted", log_sum - log(2)))

    if levels == 1:
        with_weights = parents.withColumns(
            {"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)}
        )
    else:
        with_weights = _join_parent_weights(
            parents, _propagate_weights(parents, levels - 1, store)
        )
    node_weight, child_weight = (
        col("rest") * exp(col(name) - log_sum) for name in ("own", "split")
    )
    return with_weights.select(
        "node",
        (col("zero") + node_weight * (zeros + 0.5) / (zeros + ones + 1)).alias("zero"),
        (col("one") + node_weight * (ones + 0.5) / (zeros + ones + 1)).alias("one"),
        child_weight.alias("rest"),
    )


def _join_parent_weights(nodes: DataFrame, parent_weights: DataFrame) -> DataFrame:
    """Join each node to its parent's weights. A parent has at most 256 children, so the join cannot be skewed."""
    parents = parent_weights.withColumnRenamed("node", "parent")
    return nodes.join(parents, shiftright("node", 8) == col("parent")).drop("parent")


def _weight_subtrees(
    grams: pa.Table, depth: int, bit_pos: int
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Compute weighted probabilities bottom-up for the subtrees that predict the bit at ``bit_pos``.

    Returns:
        The columns of the subtree roots, followed by each gram's root index, bit value, and the probability of
        that bit at the root.
    """
    values = grams["gram"].to_numpy()
    counts = grams["count"].to_numpy()
    bits = values >> bit_pos & 1
    nodes, node_idx = np.unique(
        (values & 255 | 256) >> bit_pos + 1 << 8 * depth | values >> 8,
        return_inverse=True,
    )
    zeros, ones = (
        np.bincount(node_idx, counts * (bits == bit)).astype(np.int64) for bit in (0, 1)
    )

    def kt_estimate() -> np.ndarray:
        return (np.where(bits, ones[node_idx], zeros[node_idx]) + 0.5) / (
            zeros + ones + 1
        )[node_idx]

    log_weighted, probability = kt_log_probability(zeros, ones), kt_estimate()
    for _ in range(SUBTREE_LEVELS):
        starts, sizes = find_runs(nodes >> 8)
        nodes, node_idx = nodes[starts] >> 8, segment_ids(sizes)[node_idx]
        zeros, ones, log_split = (
            np.add.reduceat(column, starts) for column in (zeros, ones, log_weighted)
        )
        log_kt = kt_log_probability(zeros, ones)
        log_sum = np.logaddexp(log_kt, log_split)
        probability = (
            np.exp(log_kt - log_sum)[node_idx] * kt_estimate()
            + np.exp(log_split - log_sum)[node_idx] * probability
        )
        log_weighted = log_sum - log(2)
    return (
        {"node": nodes, "zeros": zeros, "ones": ones, "weighted": log_weighted},
        node_idx,
        bits,
        probability,
    )


def _compute_subtree_roots(grams: pa.Table, depth: int) -> pa.Table:
    return pa.concat_tables(
        pa.table(_weight_subtrees(grams, depth, bit_pos)[0]) for bit_pos in range(8)
    )


def _compute_gram_bits(
    grams: pa.Table, parent_weights: pa.Table, depth: int
) -> pa.Table:
    parent_weights = parent_weights.sort_by("node")
    nodes, prob_zero, prob_one, remaining_weight = (
        parent_weights[name].to_numpy() for name in ("node", "zero", "one", "rest")
    )
    code_lengths = np.zeros(len(grams))
    for bit_pos in range(8):
        roots, root_idx, bits, probability = _weight_subtrees(grams, depth, bit_pos)
        weight_idx = np.searchsorted(nodes, roots["node"])[root_idx]
        code_lengths -= np.log2(
            np.where(bits, prob_one[weight_idx], prob_zero[weight_idx])
            + remaining_weight[weight_idx] * probability
        )
    return pa.table({"gram": grams["gram"], "bits": code_lengths})

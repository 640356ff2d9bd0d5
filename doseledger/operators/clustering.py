"""Weighted k-means from a given initial cluster assignment.

Spark ML's KMeans uses random initialisation. Starting from a known assignment instead makes the result
deterministic, and never worse than that assignment.
"""

import warnings
from collections.abc import Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

Centre = tuple[float, ...]

MAX_ITERATIONS = 100
SAME_POINT_DISTANCE = 1e-9


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    initial_cluster: Column,
    k: int,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Centre]:
    """Run k-means from ``initial_cluster`` (at most ``k`` clusters) and return the centres in descending order.

    Returns fewer than ``k`` centres only if there are fewer distinct points. ``points`` is read once
    per iteration, so it should be materialized. Warns if it has not converged after ``max_iterations``.
    """
    means = [
        (F.sum(col(name) * col(weight_col)) / F.sum(weight_col)).alias(name)
        for name in features
    ]
    cluster, centres = initial_cluster, []
    for _ in range(max_iterations):
        new_centres = [
            tuple(row)
            for row in points.groupBy(cluster.alias("group"))
            .agg(*means)
            .drop("group")
            .collect()
        ]
        new_centres = sorted(
            _add_missing_centres(new_centres, points, features, k), reverse=True
        )
        if len(new_centres) == len(centres) and all(
            dist(*pair) < SAME_POINT_DISTANCE for pair in zip(new_centres, centres)
        ):
            return centres
        cluster, centres = nearest_centre(features, new_centres), new_centres
    warnings.warn(
        f"The groups had not settled after {max_iterations} iterations.",
        RuntimeWarning,
        stacklevel=2,
    )
    return centres


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of the centre nearest to each row's features."""
    distances = _squared_distances(features, centres)
    return array_position(distances, array_min(distances)).cast("int")


def _add_missing_centres(
    centres: list[Centre], points: DataFrame, features: Sequence[str], k: int
) -> list[Centre]:
    """Seed each empty cluster with the point farthest from its nearest centre."""
    while 0 < len(centres) < k:
        min_sq_distance = array_min(_squared_distances(features, centres))
        farthest = (
            points.filter(min_sq_distance > SAME_POINT_DISTANCE**2)
            .orderBy(min_sq_distance.desc(), *features)
            .select(*features)
            .first()
        )
        if farthest is None:
            break
        centres = [*centres, tuple(farthest)]
    return centres


def _squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    sums = (
        sum((col(name) - value) ** 2 for name, value in zip(features, centre))
        for centre in centres
    )
    return array(*sums).cast("array<double>")

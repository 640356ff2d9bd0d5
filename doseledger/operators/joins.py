"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64


def hashed_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a 64-bit hash of the key columns.

    Spark probes broadcast tables and sorts much faster on a single numeric key than on string or composite keys.
    The original keys are still compared, and must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_their_{key}" for key in keys}
    renamed = right.dropna(subset=keys).withColumnsRenamed(right_keys)
    same_hash = xxhash64(*keys) == xxhash64(*right_keys.values())
    same_keys = (
        _residual_equals(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(renamed, [same_hash, *same_keys], how).drop(*right_keys.values())


def colocated_join(
    left: DataFrame,
    right: DataFrame,
    outer_key: str,
    inner_key: str | Sequence[str],
    how: str,
) -> DataFrame:
    """Join on a composite key without shuffling sides that are already partitioned by ``outer_key``.

    ``inner_key`` must have low cardinality per outer key (e.g. the rules of a schedule), and together with
    ``outer_key`` must uniquely identify a row of ``right``.
    """
    inner_keys = {
        key: f"_inner_{key}"
        for key in ([inner_key] if isinstance(inner_key, str) else inner_key)
    }
    renamed = right.withColumnsRenamed({outer_key: "_outer_key", **inner_keys})
    conditions = [
        col(outer_key) == col("_outer_key"),
        *(_residual_equals(*keys) for keys in inner_keys.items()),
    ]
    return left.join(renamed, conditions, how).drop("_outer_key", *inner_keys.values())


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a sort-merge join, shuffling both sides.

    Spark estimates table size from compressed files and ignores the rows that ``explode`` adds. Without the hint,
    it can mistake millions of narrow rows for a small table and collect them on the driver to broadcast.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _residual_equals(left: str, right: str) -> Column:
    """Return an equality check that runs as a residual predicate. Spark would add a plain ``=`` to the join key."""
    return col(left).between(col(right), col(right))

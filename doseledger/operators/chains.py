"""Traversal of self-referencing links between rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    get,
    when,
)

from doseledger.operators.lookups import materialize_table


def traverse_links(
    df: DataFrame, key: str, link_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each row's path of keys, following ``link_col`` until a null link, a missing key or a cycle.

    Links connect only rows that match on the ``within`` columns. Returns those columns, ``key``,
    ``chain`` (the keys in order, starting with the row's own) and ``loops_to`` (the key in the chain
    that its last link cycles back to, if any). Uses pointer jumping: each iteration joins every
    incomplete chain to its successor, so n links take about log2(n) iterations.
    """
    chain, next_key = col("chain"), col("onward")
    is_incomplete = ~array_contains(chain, next_key)
    extended_chain = coalesce(array_union(chain, "sequel"), chain).alias("chain")
    cycle_start = get(array_intersect("sequel", chain), 0)
    updated_next_key = (
        when(is_incomplete, coalesce(cycle_start, "sequel_onward"))
        .otherwise(next_key)
        .alias("onward")
    )

    chains = df.select(
        *within, key, array(key).alias("chain"), col(link_col).alias("onward")
    )
    while not chains.filter(is_incomplete).isEmpty():
        successors = chains.toDF(*within, "onward", "sequel", "sequel_onward")
        joined = chains.join(successors, [*within, "onward"], "left")
        chains = materialize_table(
            joined.select(*within, key, extended_chain, updated_next_key)
        )
    return chains.withColumnRenamed("onward", "loops_to")

"""Lookup table helpers that check size before broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from doseledger.operators.joins import hashed_join, prevent_broadcast
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.settings import BROADCAST_ROWS
from doseledger.sources.workspace import checkpoint_rows

MAX_LOOKUP_ROWS = 20_000
MAX_LOOKUP_BYTES = 8 * 1024 * 1024
BITMAP_WORDS = 1 << 20


def materialize_table(df: DataFrame) -> DataFrame:
    """Eagerly materialize a table, such as a rules table, so downstream plans do not recompute it.

    It is kept in memory if it fits within the row and byte limits, and is checkpointed otherwise.
    """
    in_memory = _try_copy_to_memory(df)
    return checkpoint_rows(df) if in_memory is None else in_memory


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Like ``materialize_table``, but a small table gets a broadcast hint, which also applies to its projections."""
    in_memory = _try_copy_to_memory(df)
    return checkpoint_rows(df) if in_memory is None else broadcast(in_memory)


def _try_copy_to_memory(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of the whole table, or None if it is too large."""
    max_rows = min(MAX_LOOKUP_ROWS, BROADCAST_ROWS.of(df.sparkSession))
    head = df.limit(max_rows + 1).toArrow()
    fits = head.num_rows <= max_rows and head.nbytes <= MAX_LOOKUP_BYTES
    return df.sparkSession.createDataFrame(head) if fits else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count is within the broadcast limit. For plain Parquet this reads only file footers."""
    return df.count() <= BROADCAST_ROWS.of(df.sparkSession)


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join a narrow ``lookup`` to a possibly skewed ``df``, using a broadcast join if it fits and salting otherwise.

    ``lookup`` is counted first, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup):
        return hashed_join(df, broadcast(lookup), key, how)
    return salted_join(
        df, prevent_broadcast(lookup), [key], how, build_hot_key_condition(df, [key])
    )


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose key is in ``lookup`` and false for most others.

    Uses a fixed-size bitmap (a single-hash Bloom filter), so wide rows can be pre-filtered before a shuffle join.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS int))")
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return probed.withColumn(
        flag_col, zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")

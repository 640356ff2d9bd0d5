"""Point lookups on a sorted table, using Parquet page statistics to skip data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string

from doseledger.operators.lookups import lookup_join
from doseledger.settings import MAX_PUSHDOWN_KEYS, set_for_now
from doseledger.sources.store import StoredTable
from doseledger.sources.workspace import checkpoint_rows

# Parquet skips pages by individual value only for IN lists up to this threshold; longer lists use just their min/max.
# Spark nests one predicate per value, so keys are split into lists short enough to avoid a stack overflow.
IN_FILTER_THRESHOLD_OPTION = "spark.sql.parquet.pushdown.inFilterThreshold"
MAX_IN_LIST_KEYS = 400


def read_rows_by_keys(table: StoredTable, lookup_df: DataFrame, key: str) -> DataFrame:
    """Eagerly read and checkpoint the rows whose key is in ``lookup_df`` from a table sorted by ``key``.

    Up to the ``pushedKeys`` setting, each key reads about one page, regardless of table size. Above that, the keys
    are semi-joined to a scan of their partitions. ``lookup_df`` must also contain the table's partition column.
    """
    partitions = table.partitions_of(lookup_df)
    max_keys = MAX_PUSHDOWN_KEYS.of(table.spark)
    keys_df = lookup_df.select(key).dropna().distinct()
    literals = (
        keys_df.select(_to_sql_literal(keys_df, key))
        .limit(max_keys + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(literals) > max_keys:
        return checkpoint_rows(
            lookup_join(table.read(partitions), checkpoint_rows(keys_df), key, "semi")
        )
    literals.sort()
    in_lists = (
        ", ".join(literals[start : start + MAX_IN_LIST_KEYS])
        for start in range(0, len(literals), MAX_IN_LIST_KEYS)
    )
    key_filter = expr(
        " OR ".join(f"{key} IN ({in_list})" for in_list in in_lists) or "false"
    )
    with set_for_now(table.spark, IN_FILTER_THRESHOLD_OPTION, MAX_IN_LIST_KEYS):
        return checkpoint_rows(table.read(partitions, key_filter))


def _to_sql_literal(keys_df: DataFrame, key: str) -> Column:
    """Format the key as a SQL literal. Strings are hex-encoded so that they cannot be interpreted as SQL syntax."""
    if dict(keys_df.dtypes)[key] == "string":
        return format_string("CAST(X'%s' AS string)", F.hex(key))
    return format_string("%sL", key)

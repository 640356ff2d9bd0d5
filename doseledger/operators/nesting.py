"""Nesting of small groups of rows into a map column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, struct


def nest_by(
    df: DataFrame, outer_key: str, inner_key: str, output_col: str
) -> DataFrame:
    """Return one row per ``outer_key``, with ``output_col`` mapping ``inner_key`` to a struct of the other columns.

    The two keys must uniquely identify a row. ``inner_key`` must have low cardinality (e.g. the rules
    of a schedule), since that bounds the size of each map.
    """
    values = struct(
        *(column for column in df.columns if column not in (outer_key, inner_key))
    )
    entries = collect_list(struct(inner_key, values))
    return df.groupBy(outer_key).agg(map_from_entries(entries).alias(output_col))

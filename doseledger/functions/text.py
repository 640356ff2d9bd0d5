"""String formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, sort_array


def format_id_list(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string in ascending numeric order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")

"""Frequent values from a sketch: one pass, and only a summary of fixed size leaves each task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, isnotnull, lit

from starloom.session import fits_broadcast

# A key is hot from this many rows on. No more than ``MAX_HOT_KEYS`` keys can each hold 0.5%.
HOT_KEY_MIN_ROWS = 50_000
MAX_HOT_KEYS = 200
# With this many counters a value's count is off by less than 0.1% of all rows.
_SKETCH_COUNTERS = 4096


def estimate_frequent_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Up to ``limit`` of the commonest non-null values: ``value``, ``estimated_rows`` and ``total_rows``."""
    leaders = call_function(
        "approx_top_k", col(column), lit(limit), lit(_SKETCH_COUNTERS)
    )
    summary = df.filter(isnotnull(column)).agg(
        leaders.alias("leaders"), count("*").alias("total_rows")
    )
    return summary.select(
        inline("leaders").alias("value", "estimated_rows"), "total_rows"
    )


def sketch_hot_keys(
    df: DataFrame, column: str, hot_rows: int = HOT_KEY_MIN_ROWS
) -> list:
    """The values with ``hot_rows`` rows or more, sketched now."""
    leaders = estimate_frequent_values(df, column, MAX_HOT_KEYS).collect()
    return [leader.value for leader in leaders if leader.estimated_rows >= hot_rows]


def find_hot_keys(df: DataFrame, column: str, hot_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """``sketch_hot_values``, except that a frame that fits a broadcast is not read for them."""
    return [] if fits_broadcast(df) else sketch_hot_keys(df, column, hot_rows)

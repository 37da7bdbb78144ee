"""Exact quantiles without collecting a group's values in a single task.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. These
operators instead count each value and derive quantiles from the cumulative counts.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from starloom.operators.ordering import running_totals


def distribution(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    *measures: Column,
    weight: str | None = None
) -> DataFrame:
    """Return one row per group and non-null value, with ``rows``, ``rows_so_far`` and ``group_rows`` counts.

    ``measures`` are additional per-value aggregates computed in the same pass. ``weight`` names a
    frequency weight column: the number of rows each input row represents.
    """
    row_count = F.sum(when(isnotnull(value), col(weight))) if weight else count(value)
    value_counts_df = (
        df.groupBy(*by, value)
        .agg(row_count.alias("rows"), *measures)
        .filter("rows > 0")
    )
    return running_totals(
        value_counts_df,
        by,
        [value],
        {"rows_so_far": "rows"},
        overall={"group_rows": "rows"},
    )


def quantile(value: str, probability: Fraction) -> Column:
    """Aggregate a ``distribution`` to the smallest value whose cumulative proportion is at least ``probability``."""
    meets_threshold = (
        col("rows_so_far") * probability.denominator
        >= col("group_rows") * probability.numerator
    )
    return F.min(when(meets_threshold, col(value)))


def median(value: str) -> Column:
    """Aggregate a ``distribution`` to its median, averaging the two middle values if the row count is even."""
    upper_median = F.min(when(col("rows_so_far") * 2 > col("group_rows"), col(value)))
    return (quantile(value, Fraction(1, 2)).cast("double") + upper_median) / 2

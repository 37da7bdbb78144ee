"""Deduplication of records by key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, isnull, min_by, row_number, struct, unix_date

Keep = Literal["first", "last"]


def _keeps_last(keep: Keep) -> bool:
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    return keep == "last"


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: str, keep: Keep = "first"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first or last row by ``order_by``; null sorts lowest.

    Ties are broken by the remaining columns in ascending order, so the result is deterministic. Spark
    applies the rank limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, order_by)]
    window = Window.partitionBy(*keys).orderBy(
        desc(order_by) if _keeps_last(keep) else order_by, *tiebreakers
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def surviving_record(
    columns: Sequence[str], date_column: str, keep: Keep = "first"
) -> Column:
    """Build an aggregate that returns, as a struct, the record ``dedupe`` keeps when ordering by ``date_column``.

    Unlike a window function, it can be combined with other aggregates and stored as streaming state.
    """
    tiebreakers = [column for column in columns if column != date_column]
    sort_keys = (
        [isnull(date_column), -unix_date(date_column)]
        if _keeps_last(keep)
        else [date_column]
    )
    return min_by(struct(*columns), struct(*sort_keys, *tiebreakers))

"""Row numbers, ranks and running totals over groups of any size.

A standard window sorts an entire group in one task, or the entire table if it is unpartitioned.
These operators instead range-partition the rows evenly, regardless of group boundaries. Each
partition is processed independently and then adjusted using aggregates of the preceding partitions.

The sorted partitions are materialized eagerly. Range bounds are sampled, so they can differ
between two evaluations of the same sort.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.columns import ColumnOrName, row_index_in_partition
from starloom.operators.joins import enrich
from starloom.sources.staging import materialize


def _sorted_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows and add the partition ID (``_slice``) and row index within it (``_place``), both zero-based.

    The input partition ID is the final sort key. It allows identical rows to be split across
    partitions and, unlike a random salt, is stable across task retries.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def surrogate_key(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend a gapless surrogate key that numbers the rows from 1 to N by ``order``.

    Tied rows get consecutive numbers, so ``order`` should break all ties between distinct rows.
    Requires one range shuffle and collects only one count per partition.
    """
    sorted_df = _sorted_slices(df, order)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return sorted_df.select(
        (partition_offset + col("_place")).alias(output_col), *df.columns
    )


def rank_descending(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending. Ties share a rank and leave gaps, as in SQL ``RANK``.

    Only the per-group value counts are sorted, and the ranks are joined back to the rows once.
    """
    input_df = materialize(df)
    value_counts_df = input_df.groupBy(*by, value_col).agg(count("*").alias("_tied"))
    ranks_df = running_totals(
        value_counts_df, by, [desc(value_col)], {"_so_far": "_tied"}
    )
    ranks_df = ranks_df.select(
        *by, value_col, expr("_so_far - _tied + 1").alias(output_col)
    )
    return enrich(input_df, ranks_df, [*by, value_col], match_nulls=True)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    so_far: Mapping[str, ColumnOrName],
    *,
    overall: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add cumulative sums, group totals and lagged values for each ``by`` group, sorted by ``order``.

    Each mapping is keyed by output column name. ``so_far`` sums a value up to and including the current
    row (``lit(1)`` gives the row number), ``overall`` sums it over the whole group, and ``previous``
    takes it from the preceding row. Sums ignore nulls.
    """
    overall, previous = overall or {}, previous or {}
    sorted_df = _sorted_slices(df, [*by, *order]).withColumn(
        "_piece", struct("_slice", *by)
    )

    # A segment (``_piece``) is the part of a group that falls within one partition.
    segments_df = sorted_df.groupBy("_slice", *by).agg(
        *(F.sum(value).alias(name) for name, value in {**so_far, **overall}.items()),
        *(max_by(value, "_place").alias(name) for name, value in previous.items()),
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_segments_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = segments_df.select(
        struct("_slice", *by).alias("_piece"),
        count("*").over(full_group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_segments_window).alias(f"_carried_{name}")
            for name in so_far
        ),
        *(
            F.sum(name).over(full_group_window).alias(f"_carried_{name}")
            for name in overall
        ),
        *(lag(name).over(group_window).alias(f"_carried_{name}") for name in previous),
    ).filter("_pieces > 1")

    segment_window = Window.partitionBy("_slice", *by).orderBy("_place")
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {}
    for name, value in so_far.items():
        output_cols[name] = zeroifnull(f"_carried_{name}") + zeroifnull(
            F.sum(value).over(cumulative_window)
        )
    for name, value in overall.items():
        output_cols[name] = coalesce(
            f"_carried_{name}", F.sum(value).over(full_segment_window), lit(0)
        )
    for name, value in previous.items():
        is_segment_start = row_number().over(segment_window) == 1
        output_cols[name] = when(is_segment_start, col(f"_carried_{name}")).otherwise(
            lag(value).over(segment_window)
        )

    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    joined_df = sorted_df.join(broadcast(carryover_df), "_piece", "left")
    return joined_df.select(
        *df.columns, *(column.alias(name) for name, column in output_cols.items())
    )

"""Cube aggregation with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, stack, when

from starloom.functions.measures import total, sum_each
from starloom.operators.rows import spread, estimate_task_count

# Hash table bytes needed for one grouping set, per stored byte of input.
_GROWTH_PER_LEVEL = 10


def cube(
    df: DataFrame,
    attributes: Sequence[str],
    sums: Sequence[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute sums and distinct counts for every grouping set of ``attributes``.

    ``distinct`` maps output names to input columns. A rolled-up attribute is null and sets its bit
    in ``level``, with the first attribute as the most significant bit. A struct with a ``copies``
    field counts as that many distinct values.

    ``DataFrame.cube`` would expand each input row once per grouping set and distinct count before
    shuffling. Instead, rows are pre-aggregated to one per distinct value and finest-grain cell, then
    repartitioned by value, so expanding to coarser cells and deduplicating needs no further shuffle.
    Even a heavily skewed value then has only one row per cell. The expanded data is far larger than
    the shuffled data, so the task count is estimated from the input size.
    """
    distinct_columns = list(distinct.values())
    measure_columns = [*distinct_columns, *sums]
    # Emit one copy of the row per distinct-count column; only the first includes the columns to sum.
    projections = [
        {distinct_columns[0], *sums},
        *({column} for column in distinct_columns[1:]),
    ]
    values = [
        col(name) if name in names else lit(None)
        for names in projections
        for name in measure_columns
    ]
    pre_aggregated = (
        df.select(
            *attributes, stack(lit(len(projections)), *values).alias(*measure_columns)
        )
        .groupBy(*distinct_columns, *attributes)
        .agg(*sum_each(*sums))
    )
    num_levels = 1 << len(attributes)
    repartitioned = spread(
        pre_aggregated,
        distinct_columns,
        estimate_task_count(df, _GROWTH_PER_LEVEL * num_levels),
    )
    rollup_flags = {
        name: col("level").bitwiseAND(1 << bit) != 0
        for bit, name in enumerate(reversed(attributes))
    }
    cell_keys = ["level", *attributes]

    def count_values(column: str) -> Column:
        is_weighted = "copies" in getattr(df.schema[column].dataType, "names", ())
        return total(f"{column}.copies") if is_weighted else count(column)

    return (
        repartitioned.withColumn("level", explode(lit(list(range(num_levels)))))
        .withColumns(
            {
                name: when(~is_rolled_up, col(name))
                for name, is_rolled_up in rollup_flags.items()
            }
        )
        .groupBy(*distinct_columns, *cell_keys)
        .agg(*sum_each(*sums))
        .groupBy(*cell_keys)
        .agg(
            *sum_each(*sums),
            *(count_values(column).alias(name) for name, column in distinct.items()),
        )
    )

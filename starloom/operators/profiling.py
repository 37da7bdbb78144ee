"""Exact column statistics for any table, computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from starloom.functions.text import UNKNOWN
from starloom.operators.rows import union_all


def _as_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return substring_index(value.cast("string"), ".", 1)
    return value.cast("string")


def profile_columns(df: DataFrame, max_text_length: int = 50) -> DataFrame:
    """Return one row of statistics per column, even if the table is empty.

    All columns get ``row_count``, ``null_count``, ``distinct_count``, ``top_count`` (frequency of the
    most common value), ``min_value`` and ``max_value`` as strings, and ``total_length`` (of string
    values only). String columns also get ``max_length``, ``blank_count`` and ``too_long_count``.

    The table is unpivoted and counted by value, so only distinct values are shuffled. There is one
    value column per data type, so min and max use native ordering rather than string ordering.
    """
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_cols = {
        data_type: f"_slot_{index}" for index, data_type in enumerate(data_types)
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    f"`{field.name}`" if data_type == field.dataType else "NULL"
                    for data_type in value_cols
                ),
            ]
        )
        for index, field in enumerate(df.schema)
    )
    value_counts_df = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (_column, {', '.join(value_cols.values())})"
        )
        .groupBy(
            "_column",
            *(
                col(value_col).cast(data_type).alias(value_col)
                for data_type, value_col in value_cols.items()
            ),
        )
        .agg(count("*").alias("_rows"))
    )
    zero_counts_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS _column", "0L AS _rows"
    )

    is_not_null = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in value_cols.values()
    )
    string_col = value_cols[StringType()]
    stats_df = (
        union_all([value_counts_df, zero_counts_df])
        .groupBy("_column")
        .agg(
            # String min/max alone forces a sort-based aggregation; adding collect_set makes it hash-based.
            lit(df.columns)[collect_set("_column")[0]].alias("column_name"),
            expr("sum(_rows) AS row_count"),
            expr(f"sum(if({is_not_null}, 0, _rows)) AS null_count"),
            expr(f"count_if({is_not_null}) AS distinct_count"),
            expr(f"max(if({is_not_null}, _rows, 0)) AS top_count"),
            coalesce(
                *(
                    _as_text(F.min(value_col), data_type)
                    for data_type, value_col in value_cols.items()
                )
            ).alias("min_value"),
            coalesce(
                *(
                    _as_text(F.max(value_col), data_type)
                    for data_type, value_col in value_cols.items()
                )
            ).alias("max_value"),
            expr(f"sum(zeroifnull(length({string_col})) * _rows) AS total_length"),
            expr(f"max(zeroifnull(length({string_col}))) AS max_length"),
            expr(f"sum(if(trim({string_col}) = '', _rows, 0)) AS blank_count"),
            expr(
                f"sum(if(length({string_col}) > {max_text_length}, _rows, 0)) AS too_long_count"
            ),
        )
    )
    is_string = lit([field.dataType == StringType() for field in df.schema])[
        col("_column")
    ]
    string_stats = {
        name: when(is_string, col(name))
        for name in ("max_length", "blank_count", "too_long_count")
    }
    return stats_df.withColumns(string_stats).drop("_column")


def count_missing_cells(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count``, ``null_cells`` and ``na_cells`` (the string 'n/a')."""
    null_count_exprs = [f"count_if(`{name}` IS NULL)" for name in df.columns]
    na_count_exprs = [
        f"count_if(`{name}` = '{UNKNOWN}')"
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return df.selectExpr(
        "count(*) AS row_count",
        f"{' + '.join(null_count_exprs)} AS null_cells",
        f"{' + '.join(na_count_exprs) or '0L'} AS na_cells",
    )

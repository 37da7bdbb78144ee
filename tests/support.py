"""Helpers for building small test inputs and comparing results."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import INPUT_SCHEMAS
from starloom.sources.warehouse import Warehouse

Rows = DataFrame | pa.Table

# Settings that make Spark plan a few thousand rows as it would a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def new_warehouse(spark: SparkSession, root: Path) -> Warehouse:
    warehouse = Warehouse(spark, f"test_{uuid4().hex[:8]}", str(root))
    warehouse.create_layers()
    return warehouse


def _to_arrow(result: Rows) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_tuples(result: Rows) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def collect_multiset(result: Rows) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_tuples(result))


def nulls_first(row: Sequence) -> list[tuple]:
    """Return a sort key that matches Spark's default ordering (ascending, nulls first)."""
    return [(value is not None, value) for value in row]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query against the input tables in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert (actual_table.column_names, actual_table.schema.types) == (
        expected_table.column_names,
        expected_table.schema.types,
    )
    exact_columns = [
        field.name
        for field in actual_table.schema
        if not pa.types.is_floating(field.type)
    ]
    actual_rows = collect_multiset(actual_table.select(exact_columns))
    expected_rows = collect_multiset(expected_table.select(exact_columns))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"surplus rows: {extra[:5]}; missing rows: {missing[:5]}"

    float_columns = [
        name for name in actual_table.column_names if name not in exact_columns
    ]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    for name in float_columns:
        for left, right in zip(
            *(
                table.sort_by(sort_keys)[name].to_pylist()
                for table in (actual_table, expected_table)
            ),
            strict=True,
        ):
            assert left == right or (
                None not in (left, right) and isclose(left, right, rel_tol=1e-9)
            ), (name, left, right)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this includes the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, starting with the last shuffle."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(df)
        )
    ]


@contextmanager
def recorded_writes() -> Iterator[list[tuple[DataFrame, object]]]:
    """Record the DataFrame and partition columns of each Parquet write inside the block."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        writes.append((writer._df, options.get("partitionBy")))
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in collect_tuples(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

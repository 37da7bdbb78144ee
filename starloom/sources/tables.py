"""Helpers for reading Parquet input tables and creating small metadata DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import EXTRACTS, INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def select_data_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the extract lines for a bronze table, excluding file headers."""
    return lines_df.where(
        (col("extract_name") == EXTRACTS[table]) & (col("line_no") != 1)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, filling missing fields with null.

    The rows are transferred via Arrow and embedded in the query plan, so no Python worker is needed.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for timestamping metadata rows."""
    return datetime.now(UTC).replace(tzinfo=None)

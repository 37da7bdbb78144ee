"""Projections, filters and unions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.dates import timestamp_ntz_literal
from starloom.session import (
    get_advisory_partition_bytes,
    get_largest_source_bytes,
    with_settings,
)

# Per-task memory budget, as a multiple of the advisory (compressed) partition size.
_MEMORY_PER_ADVISED_BYTE = 4
# Maximum concurrent output files per task; each has its own buffers.
_MAX_OPEN_FILES = 32


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns. ``column_mapping`` maps each output column to its source column."""
    return df.select(*column_mapping.values()).toDF(*column_mapping)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.dropna(subset=list(keys))


def add_load_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the load timestamp as ``dwh_create_date``."""
    return df.withColumn("dwh_create_date", timestamp_ntz_literal(as_of))


def sort_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort report rows in ascending order, with nulls first and strings compared by code point."""
    return df.orderBy(*columns)


def prepend_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance before a partitioned write, so each rare value goes to one task and skewed values to several."""
    return df.hint("rebalance", column)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers to avoid a sort when writing to a small number of partitions.

    Each task keeps one file open per partition, and nothing is shuffled. A task that exceeds the
    open file limit falls back to sorting its remaining rows.
    """
    return with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, expansion_factor: int) -> int:
    """Estimate the task count that bounds per-task memory, given ``expansion_factor`` in-memory bytes per source byte."""
    bytes_per_task = _MEMORY_PER_ADVISED_BYTE * get_advisory_partition_bytes(
        df.sparkSession
    )
    return max(
        get_shuffle_partitions(df.sparkSession),
        get_largest_source_bytes(df) * expansion_factor // bytes_per_task,
    )


def spread(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` before an operation that is expensive relative to its input size.

    ``num_partitions`` defaults to the shuffle partition count. Adaptive query execution coalesces
    partitions by byte size and cannot anticipate row fan-out, but it respects an explicit count.
    """
    return df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), *keys
    )

"""Shared DataFrame utilities for the corpus operators."""

import io
import json
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from starloom.sources.files import HadoopFileSystem
from starloom.sources.staging import materialize_with_metrics, new_staging_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "starloom-workers.zip"
_COMPLETION_MARKER = "finished.json"
_distribution_lock = Lock()

# Maximum row count for broadcasting a narrow DataFrame (tens of megabytes).
BROADCAST_ROWS = 1_000_000


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the application's Python workers so they can import it without installing it."""
    with _distribution_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            staging_dir = new_staging_path(spark, "code")
            fs = HadoopFileSystem(spark, staging_dir)
            fs.create(staging_dir, _ARCHIVE_NAME, _zip_library())
            spark.sparkContext.addPyFile(fs.qualified(f"{staging_dir}/{_ARCHIVE_NAME}"))


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str) -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, so malformed text cannot fail a batch when passed to Python."""
    return text_or_empty(column).cast("binary")


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` in an Arrow UDF. ``return_type`` is a DDL type string."""
    distribute_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters on its result and evaluates it twice.
    return arrow_udf(apply_to_batch, spark_type).asNondeterministic()


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of ID and text hash to distinguish documents with null or duplicate IDs."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("digest")
    )


def attach(
    df: DataFrame, join_key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, whose first column is a unique join key, onto ``df``, overwriting same-named columns."""
    key_col = temp_column_name()
    value_cols = results_df.columns[1:]
    return (
        df.withColumn(key_col, join_key)
        .drop(*value_cols)
        .join(results_df.toDF(key_col, *value_cols), key_col, how)
        .drop(key_col)
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


def load_or_compute(
    spark: SparkSession, cache_dir: str, source: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the cached result for ``source`` from ``cache_dir``, calling ``compute`` only on a cache miss.

    Each attempt writes Parquet to its own subdirectory and then commits a completion marker, so partial output is
    never read or overwritten. Raises ``ValueError`` if the cache was built from a different source.
    """
    fs = HadoopFileSystem(spark, cache_dir)
    marker_path = f"{cache_dir}/{_COMPLETION_MARKER}"
    if not fs.exists(marker_path):
        df, attempt_id = compute(), uuid4().hex
        df.write.parquet(f"{cache_dir}/{attempt_id}")
        metadata = {
            "source": source,
            "attempt": attempt_id,
            "schema": df.schema.jsonValue(),
        }
        fs.create_text(cache_dir, _COMPLETION_MARKER, json.dumps(metadata))
    metadata = json.loads(fs.read_text(marker_path))
    if metadata["source"] != source:
        raise ValueError(
            f"{cache_dir} holds rows made from {metadata['source']}, not from {source}."
        )
    return spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        f"{cache_dir}/{metadata['attempt']}"
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows`` rows, if small enough, to avoid a shuffle."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS else df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)

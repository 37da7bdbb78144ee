"""A streaming file source and exactly-once sinks for warehouse tables.

Each sink takes a trigger interval, ``every``. If omitted, the sink processes all available data and
then returns, which suits a scheduled job. An interval such as ``"1 minute"`` keeps the query running.
Checkpoints are stored in the warehouse, so both modes resume where the last run stopped.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starloom.operators.changes import in_partitions
from starloom.operators.dedupe import dedupe
from starloom.sources.warehouse import Warehouse

# Limits the input size of each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30

# Use RocksDB for unbounded state, since the default state store keeps it on the heap. Row count
# tracking is disabled because it costs an extra read for every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def read_inbox(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for a query started in this context, without overriding session values."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", warehouse.folder("_streams", table))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_default_settings(
        warehouse.spark, LARGE_STATE_SETTINGS if large_state else {}
    ):
        query = writer.start()
    if not every:
        query.awaitTermination()
        warehouse.spark.catalog.refreshTable(warehouse.qualify(table))
    return query


def append_rows(
    stream_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Append a non-aggregated stream to a table. Spark's file sink hides files from uncommitted batches.

    While the query is running, readers need ``REFRESH TABLE`` to see new batches.
    """
    table_dir = warehouse.ensure_table(table, stream_df.schema).folder
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", table_dir),
        warehouse,
        table,
        every,
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("bigint"))


def append_updates(
    stream_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Append an aggregation's updates from each micro-batch to a table partitioned by ``batch``.

    Writes are idempotent: a retried batch overwrites its own partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            _with_batch_id(batch_df, batch_id), table, [batch_id]
        )

    warehouse.ensure_table(table, _with_batch_id(stream_df, 0).schema, "batch")
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(writer, warehouse, table, every, large_state=True)


def overwrite_aggregates(
    stream_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the complete result of a small aggregation after each micro-batch."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.publish(warehouse.stage(batch_df, table))

    warehouse.ensure_table(table, stream_df.schema)
    return _start_query(
        stream_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        warehouse,
        table,
        every,
    )


def _build_latest_rows_sql(table: str, key: str, columns: Sequence[str]) -> str:
    value_cols_sql = ", ".join(column for column in columns if column != key)
    latest_sql = f"SELECT {key}, max_by(struct({value_cols_sql}), batch) AS latest FROM {table} GROUP BY {key}"
    return f"SELECT {key}, latest.* FROM ({latest_sql})"


def _compact_batches(
    warehouse: Warehouse, changelog_table: str, key: str, before: int
) -> None:
    """Compact completed batches into the latest one, skipping old batches larger than all later ones combined.

    This limits write amplification: a row is rewritten only when its segment of the table has doubled in size.
    """
    completed_df = warehouse.scan(changelog_table).filter(col("batch") < before)
    batch_sizes = sorted(completed_df.groupBy("batch").count().collect())
    while batch_sizes and batch_sizes[0][1] > sum(size for _, size in batch_sizes[1:]):
        batch_sizes.pop(0)
    if batch_ids := [batch_id for batch_id, _ in batch_sizes]:
        latest_df = dedupe(
            completed_df.filter(in_partitions("batch", batch_ids)),
            [key],
            "batch",
            keep="last",
        )
        warehouse.replace_partitions(
            _with_batch_id(latest_df, batch_ids[-1]), changelog_table, batch_ids
        )


def upsert_rows(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    every: str | None = None,
    max_batches: int = 32,
) -> StreamingQuery:
    """Upsert an aggregation's output by ``key``, at a per-batch cost proportional to the changed rows.

    Changes are appended to ``<table>_changes``, and ``table`` is a view of the latest row per key. Earlier
    batches are compacted once ``max_batches`` are stored. A retried batch overwrites its own rows.
    """
    changelog_table = f"{table}_changes"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(warehouse.published(changelog_table).partitions) >= max_batches:
            _compact_batches(warehouse, changelog_table, key, before=batch_id)
        warehouse.replace_partitions(
            _with_batch_id(batch_df, batch_id), changelog_table, [batch_id]
        )

    warehouse.ensure_table(
        changelog_table, _with_batch_id(stream_df, 0).schema, "batch"
    )
    warehouse.publish_view(
        _build_latest_rows_sql(
            warehouse.qualify(changelog_table), key, stream_df.columns
        ),
        table,
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(writer, warehouse, changelog_table, every, large_state=True)

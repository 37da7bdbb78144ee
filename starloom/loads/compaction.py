"""Compaction of the small files that appends create in a partitioned table."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql.functions import broadcast, col, pmod, spark_partition_id, xxhash64

from starloom.operators.changes import in_partitions
from starloom.operators.joins import enrich
from starloom.schemas import BIGINT, TEXT, schema_of
from starloom.sources.tables import create_local_df
from starloom.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 32 << 20


def count_small_files(
    file_sizes: Mapping[str, int], small_file_bytes: int = SMALL_FILE_BYTES
) -> int:
    return sum(size < small_file_bytes for size in file_sizes.values())


def compact(
    warehouse: Warehouse, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> set[str | None]:
    """Compact partitions until each has at most one small file. Return the rewritten partition values as strings.

    Each partition is rewritten in full alongside its old files, which stay readable and are then listed in the
    warehouse's ``unused_folders``. Compacted data compresses better, so a partition may need a second pass
    into fewer files.
    """
    partition_col, rewritten, target_file_bytes = (
        warehouse.published(table).partition_by[-1],
        set(),
        small_file_bytes,
    )
    while True:
        target_file_bytes *= 4
        to_compact = [
            {
                "_value": value,
                "_files": max(sum(file_sizes.values()) // target_file_bytes, 1),
            }
            for value, file_sizes in warehouse.partition_files(table).items()
            if count_small_files(file_sizes, small_file_bytes) > 1
        ]
        if not to_compact:
            return rewritten
        partition_values = [partition["_value"] for partition in to_compact]
        table_df = warehouse.scan(table)
        partitions_df = table_df.withColumn(
            "_value", col(partition_col).cast("string")
        ).filter(in_partitions("_value", partition_values))
        *offsets, num_files = accumulate(
            (partition["_files"] for partition in to_compact), initial=0
        )
        plan_rows = [
            {**partition, "_first": offset}
            for partition, offset in zip(to_compact, offsets, strict=True)
        ]
        # The plan has one row per partition, so it is small enough to broadcast.
        plan_df = broadcast(
            create_local_df(
                warehouse.spark,
                plan_rows,
                schema_of(_value=TEXT, _files=BIGINT, _first=BIGINT),
            )
        )
        file_id = col("_first") + pmod(
            xxhash64(*table_df.columns, spark_partition_id()), "_files"
        )
        # A task sorts everything it writes, so use one task per output file.
        assigned_df = enrich(
            partitions_df, plan_df, "_value", match_nulls=True
        ).withColumn("_file", file_id.cast("int"))
        repartitioned_df = assigned_df.repartitionById(num_files, "_file")
        warehouse.replace_partitions(
            repartitioned_df.select(*table_df.columns), table, partition_values
        )
        rewritten.update(partition_values)

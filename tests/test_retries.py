"""Test that a load writes the same rows when tasks fail and are retried, e.g. after executor loss."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.loads import full
from starloom.loads.audit import load_audit
from starloom.plain_sql import statement
from starloom.plans.layers import Layers
from starloom.schemas import GOLD_SCHEMAS
from starloom.sources.tables import read_input
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, settings


def test_task_retries_do_not_lose_or_duplicate_rows(spark, dirty_dir, warehouse):
    retry_count = spark.sparkContext.accumulator(0)

    def fail_on_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planted loss of a task")
        retry_count.add(1)

    def read_with_task_failures(table: str) -> DataFrame:
        df = read_input(spark, dirty_dir, table).repartition(3)
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    with settings(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": 10},
    ):
        batch_id = full.refresh_gold(warehouse, Layers(spark, read_with_task_failures))

    assert retry_count.value
    audit_row_counts = {
        row.table_name: row.rows_written
        for row in load_audit(warehouse, batch_id).collect()
    }
    for table in GOLD_SCHEMAS:
        expected = run_sql(dirty_dir, statement(table))
        assert_same_rows(warehouse.scan(f"gold.{table}").drop("order_year"), expected)
        assert audit_row_counts[table] == expected.num_rows

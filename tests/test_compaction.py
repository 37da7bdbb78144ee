"""Tests for the per-task sort size when sales are appended and compacted."""

from starloom.loads.rehearsals import compact_stored_sales
from starloom.schemas import SALES
from tests.support import recorded_writes, collect_tuples, write_inputs


def test_each_task_sorts_only_rows_of_its_output_file(spark, tmp_path):
    sales = [
        (f"SO{i}", "P", 1, 20240101 + i % 12 * 100, 0, 0, 6, 2, 3) for i in range(360)
    ]
    with recorded_writes() as writes:
        monthly_stats_df = compact_stored_sales(
            spark, write_inputs(tmp_path, {SALES: sales}), appends=2
        )
    assert (
        collect_tuples(monthly_stats_df.select("lines", "small_files_after"))
        == [(30, 1)] * 12
    )
    assert ["append"] not in [partition_columns for _, partition_columns in writes]
    rows_per_task_df = (
        writes[-1][0].selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [row_count for _, row_count in collect_tuples(rows_per_task_df)] == [30] * 12

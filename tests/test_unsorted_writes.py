"""Test partitioned writes that avoid buffering each task's rows for a sort."""

from pathlib import Path

from starloom.loads import rehearsals
from starloom.loads.full import FACT_TABLE
from starloom.plain_sql import statement
from starloom.schemas import SALES
from starloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    recorded_writes,
    run_sql,
    settings,
    write_inputs,
)


def write_multi_year_sales(base_dir: Path, years: int) -> str:
    """Write sales rows with interleaved order years; every seventh row has no date."""
    order_dates = [
        (2024 - i % years) * 10_000 + 115 if i % 7 else 0 for i in range(400)
    ]
    return write_inputs(
        base_dir / "inputs",
        {SALES: [("SO", "P", 1, day, day, day, 6, 2, 3) for day in order_dates]},
    )


def assert_fact_was_written_unsorted(
    writes: list[tuple], warehouse: Warehouse, input_dir: str
) -> None:
    (fact_df,) = [
        df for df, partition_cols in writes if partition_cols == ["order_year"]
    ]
    # The writer adds its own sort, so it only appears in the plan of a write command.
    explain_sql = (
        f"EXPLAIN INSERT INTO {warehouse.qualify(FACT_TABLE)} SELECT * FROM {{fact}}"
    )
    plan = fact_df.sparkSession.sql(explain_sql, fact=fact_df).first().plan
    assert (
        "WriteFiles" in plan
        and "Sort [order_year" not in plan
        and "partitioning(order_year" not in plan
    )
    assert_same_rows(
        warehouse.scan(FACT_TABLE).drop("order_year"),
        run_sql(input_dir, statement("fact_sales")),
    )


def test_fact_is_partitioned_by_year_without_sorting(spark, tmp_path, warehouse):
    input_dir = write_multi_year_sales(tmp_path, years=4)
    with recorded_writes() as writes:
        rehearsals.store_gold_star(spark, input_dir, warehouse)
    assert_fact_was_written_unsorted(writes, warehouse, input_dir)


def test_fact_is_fully_written_when_partitions_exceed_open_file_limit(
    spark, tmp_path, warehouse
):
    input_dir = write_multi_year_sales(tmp_path, years=45)
    report_df = rehearsals.store_gold_star(spark, input_dir, warehouse)
    assert_same_rows(report_df, run_sql(input_dir, statement("store_gold_star")))
    assert len(warehouse.published(FACT_TABLE).partitions) == 46


def test_fact_write_respects_session_config_without_modifying_it(
    spark, tmp_path, warehouse
):
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        original_conf = spark.conf.getAll
        rehearsals.store_gold_star(
            spark, write_multi_year_sales(tmp_path, years=2), warehouse
        )
        assert spark.conf.getAll == original_conf
    assert {
        file.split(".")[-2] for file in warehouse.scan(FACT_TABLE).inputFiles()
    } == {"gz"}
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


def test_resumed_load_partitions_fact_without_sorting(spark, tmp_path, warehouse):
    input_dir = write_multi_year_sales(tmp_path, years=4)
    with recorded_writes() as writes:
        rehearsals.warehouse_resume_after_stop(spark, input_dir, warehouse)
    assert_fact_was_written_unsorted(writes, warehouse, input_dir)

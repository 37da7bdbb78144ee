"""Test full and incremental loads: audit logging, failure handling and preservation of existing data."""

from collections import Counter
from datetime import date, datetime

import pytest

from starloom.loads import full, rehearsals
from starloom.loads.audit import LOAD_LOG, LoadFailed, load_audit, run_load, table_step
from starloom.plain_sql import statement
from starloom.plans.layers import Layers
from starloom.quality.suites import GOLD_REPORT, SILVER_REPORT, gold_quality_report
from starloom.reports.customers import customer_rfm_scores
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    EXTRACT_LINES,
    GOLD_SCHEMAS,
    LOCATIONS,
    NEXT_CUSTOMERS,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.sources.tables import read_input
from starloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    run_sql,
    collect_tuples,
    write_inputs,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def get_step_statuses(warehouse: Warehouse, batch_id: str) -> list[tuple]:
    return collect_tuples(
        load_audit(warehouse, batch_id)
        .orderBy("step")
        .select("status", "run", "attempts")
    )


def list_partition_files(warehouse: Warehouse, table: str, month: date) -> set[str]:
    return {
        file
        for file in warehouse.scan(table).inputFiles()
        if f"order_month={month}" in file
    }


def create_sales_df(spark, *lines: tuple):
    """Create a silver sales DataFrame from (order number, product, order date, amount) tuples."""
    rows = [
        (order, product, 1, day, day, day, amount, 1, amount)
        for order, product, day, amount in lines
    ]
    return create_df(spark, rows, SILVER_SCHEMAS[SALES])


def test_init_warehouse_resets_to_empty_typed_tables(spark, dirty_dir, warehouse):
    warehouse.full_refresh(spark.range(1), "gold.leftover")
    expected = [
        (layer, table, column.name, position, column.dataType.simpleString(), 0)
        for layer, schemas in {
            "bronze": BRONZE_SCHEMAS,
            "silver": SILVER_SCHEMAS,
        }.items()
        for table, schema in schemas.items()
        for position, column in enumerate(schema, 1)
    ]
    assert collect_multiset(
        rehearsals.init_warehouse(spark, dirty_dir, warehouse)
    ) == Counter(expected)


def test_batch_stops_on_failure_and_resumes_on_rerun(spark, warehouse):
    tables = ["silver.first", "silver.second", "silver.third", "gold.fourth"]
    for table in tables:
        warehouse.full_refresh(spark.range(1), table)

    def build_phases(second_id_expr: str) -> list[list]:
        id_exprs = {"silver.second": second_id_expr}
        steps = [
            table_step(
                warehouse,
                t,
                lambda t=t: spark.range(5).selectExpr(id_exprs.get(t, "id")),
            )
            for t in tables
        ]
        return [steps[:3], steps[3:]]

    with pytest.raises(LoadFailed, match="silver.second") as exc_info:
        run_load(warehouse, build_phases("1 div (id - 4) AS id"))
    batch_id = exc_info.value.batch_id
    assert [warehouse.scan(table).count() for table in tables] == [5, 1, 1, 1]
    assert get_step_statuses(warehouse, batch_id) == [
        ("loaded", 1, 1),
        ("failed", 1, 1),
        ("skipped", 1, 0),
        ("skipped", 1, 0),
    ]
    assert (
        "DIVIDE_BY_ZERO"
        in load_audit(warehouse, batch_id).filter("step = 2").first().error_message
    )

    published_before_rerun = warehouse.published("silver.first")
    run_load(warehouse.reopen(), build_phases("id"), batch_id)
    assert [warehouse.scan(table).count() for table in tables] == [5, 5, 5, 5]
    assert get_step_statuses(warehouse, batch_id) == [
        ("loaded", 1, 1),
        ("loaded", 2, 2),
        ("loaded", 2, 1),
        ("loaded", 2, 1),
    ]
    assert warehouse.published("silver.first") == published_before_rerun
    run_statuses_df = (
        warehouse.scan(LOAD_LOG)
        .filter("step IS NULL AND seconds > 0")
        .select("run", "status")
    )
    assert sorted(collect_tuples(run_statuses_df)) == [(1, "failed"), (2, "loaded")]


def test_failed_fact_load_preserves_existing_fact_and_dimensions(
    spark, dirty_dir, warehouse
):
    def read_with_new_customers_and_failing_sales(table: str):
        df = read_input(
            spark, dirty_dir, NEXT_CUSTOMERS if table == CUSTOMERS else table
        )
        return (
            df.filter("assert_true(sls_cust_id < 0, 'planted') IS NULL")
            if table == SALES
            else df
        )

    full.refresh_gold(warehouse, Layers.from_folder(spark, dirty_dir))
    with pytest.raises(LoadFailed, match="gold.fact_sales") as exc_info:
        full.refresh_gold(
            warehouse, Layers(spark, read_with_new_customers_and_failing_sales)
        )
    assert [
        status for status, *_ in get_step_statuses(warehouse, exc_info.value.batch_id)
    ] == ["skipped", "skipped", "failed"]
    for table in GOLD_SCHEMAS:
        assert_same_rows(
            warehouse.scan(f"gold.{table}").drop("order_year"),
            run_sql(dirty_dir, statement(table)),
        )


def test_bronze_load_stops_at_first_extract_over_reject_threshold(
    spark, samples, warehouse
):
    data_dir = str(samples / "sf0.01")
    outcomes_df = rehearsals.load_bronze_stop_on_error(spark, data_dir, warehouse)
    assert_same_rows(
        outcomes_df.drop("error_message"),
        run_sql(data_dir, statement("bronze_outcomes")),
    )
    (failed_step,) = outcomes_df.filter("error_message IS NOT NULL").collect()
    assert failed_step.status == "failed"
    assert (
        warehouse.scan(full.rejected_lines_table(failed_step.table_name)).count()
        == failed_step.lines_rejected
    )
    previous_df = Layers.from_folder(spark, data_dir).bronze(failed_step.table_name)
    assert_same_rows(warehouse.scan(f"bronze.{failed_step.table_name}"), previous_df)


def test_extract_at_reject_threshold_passes_and_missing_extract_loads_empty(
    spark, tmp_path
):
    # Synthetic extract in which 1% of the lines are missing a field.
    lines = [
        (1, line_number, "loc_a101", "K1,DE" if line_number != 50 else "K1")
        for line_number in range(1, 102)
    ]
    data_dir = write_inputs(
        tmp_path, {EXTRACT_LINES: lines, CATEGORIES: [("AA_BB", "Old", "Old", "No")]}
    )
    outcomes = {
        row.table_name: row[2:6]
        for row in rehearsals.load_bronze_stop_on_error(spark, data_dir).collect()
    }
    assert outcomes == {
        **dict.fromkeys(BRONZE_SCHEMAS, ("loaded", 0, 0, 0)),
        LOCATIONS: ("loaded", 100, 1, 99),
    }


def test_silver_reload_overwrites_rows_and_is_audited(spark, dirty_dir):
    audit_df = rehearsals.load_silver(spark, dirty_dir)
    expected = run_sql(dirty_dir, statement("silver_load_counts"))
    assert_same_rows(audit_df.select(*expected.column_names), expected)
    assert [
        row.table_name
        for row in audit_df.collect()
        if row.rows_read != row.rows_written
    ] == [CUSTOMERS]
    assert audit_df.filter("seconds >= 0").count() == len(SILVER_SCHEMAS)


def test_full_refresh_is_independent_of_previous_warehouse_state(
    spark, samples, dirty_dir, warehouse
):
    full.refresh_warehouse(
        warehouse, rehearsals.land_delivery(spark, str(samples / "sf0.001"))
    )
    full.publish_star_views(warehouse)
    refreshed_df = rehearsals.warehouse_full_refresh(spark, dirty_dir, warehouse)
    assert_same_rows(
        refreshed_df, run_sql(dirty_dir, statement("warehouse_full_refresh"))
    )
    assert (
        warehouse.scan(SILVER_REPORT).count(),
        warehouse.scan(GOLD_REPORT).count(),
    ) == (16, 8)
    assert all(
        "order_year=" in file for file in warehouse.scan("gold.fact_sales").inputFiles()
    )


@pytest.mark.parametrize("load", [rehearsals.load_bronze, rehearsals.store_gold_star])
def test_load_is_idempotent(spark, dirty_dir, warehouse, load):
    for _ in range(2):
        assert_same_rows(
            load(spark, dirty_dir, warehouse),
            run_sql(dirty_dir, statement(load.__name__)),
        )


def test_warehouse_jobs_use_load_time_as_reference_date(spark, dirty_dir, warehouse):
    layers = Layers.from_folder(spark, dirty_dir, as_of=datetime(2024, 6, 1))
    full.refresh_silver(warehouse, layers)
    assert_same_rows(
        customer_rfm_scores(spark, warehouse.reopen()),
        customer_rfm_scores(spark, layers),
    )


def test_star_views_match_reference_sql_without_materializing(
    spark, dirty_dir, warehouse
):
    full.refresh_silver(warehouse, Layers.from_folder(spark, dirty_dir))
    full.publish_star_views(warehouse, slices=8)
    for view in GOLD_SCHEMAS:
        assert_same_rows(
            warehouse.scan(f"gold.{view}"), run_sql(dirty_dir, statement(view))
        )
        assert warehouse.published(f"gold.{view}") is None


def test_gold_checks_detect_star_schema_integrity_violations(spark, warehouse):
    def create_dimension(table: str, *keys: int):
        return create_df(
            spark,
            [(key, *[None] * (len(GOLD_SCHEMAS[table]) - 1)) for key in keys],
            GOLD_SCHEMAS[table],
        )

    fact_rows = [
        ("SO", *foreign_keys, *[None] * 6)
        for foreign_keys in [(1, 1), (1, 7), (7, 1), (None, None)]
    ]
    warehouse.full_refresh(
        create_dimension("dim_customers", 1, 1, 2), "gold.dim_customers"
    )
    warehouse.full_refresh(create_dimension("dim_products", 1, 2), "gold.dim_products")
    warehouse.full_refresh(
        create_df(spark, fact_rows, GOLD_SCHEMAS["fact_sales"]), "gold.fact_sales"
    )
    warehouse.full_refresh(
        create_sales_df(spark, ("SO", "P", JANUARY, 1)), f"silver.{SALES}"
    )
    failed_checks_df = (
        gold_quality_report(spark, warehouse)
        .filter("NOT passed")
        .select("check_name", "violations")
    )
    assert dict(collect_tuples(failed_checks_df)) == {
        "customer_key": 1,
        "no_customer": 2,
        "no_product": 2,
        "orphans": 3,
        "extra_rows": 3,
    }


@pytest.fixture
def history(spark):
    return create_sales_df(
        spark,
        ("A", "P", JANUARY, 1),
        ("B", "P", FEBRUARY, 2),
        ("C", "Q", MARCH, 3),
        (None, "P", None, 4),
    )


@pytest.fixture
def delivery(spark):
    """Return a batch where order A is unchanged, B moves from February to March and one line has a null order number."""
    return create_sales_df(
        spark, ("A", "P", JANUARY, 1), ("B", "P", MARCH, 5), (None, "Q", JANUARY, 6)
    )


def test_table_is_replaced_only_on_successful_load(spark, warehouse):
    failing_df = spark.range(9).filter("assert_true(id < 8, 'planted') IS NULL")
    stages_df = rehearsals.replace_after_failure(
        warehouse, "silver.numbers", spark.range(1), failing_df, spark.range(5, 6)
    )
    assert sorted(collect_tuples(stages_df)) == [
        ("after_failure", 0),
        ("after_refresh", 5),
    ]


def test_compaction_preserves_rows_and_reports_replaced_files(spark, tmp_path):
    lines = [
        (f"SO{n % 3}", "P", n, 20240105 * (n % 2), 0, 0, 2, 1, 2) for n in range(400)
    ]
    data_dir = write_inputs(
        tmp_path, {SALES: [*lines, ("SO", "P", 1, 20240301, 0, 0, 2, 1, 2)]}
    )
    assert collect_multiset(
        rehearsals.compact_stored_sales(spark, data_dir)
    ) == Counter(
        [
            (JANUARY, 200, 3, 200, 400, 8, 1, 8),
            (None, 200, 3, 200, 400, 8, 1, 8),
            (MARCH, 1, 1, 1, 2, 1, 1, 0),
        ]
    )


def test_resuming_unknown_batch_raises(warehouse):
    with pytest.raises(ValueError, match="no batch mistyped"):
        full.refresh_warehouse(warehouse, {}, batch_id="mistyped")

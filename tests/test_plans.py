"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from starloom.jobs import JOBS
from starloom.loads.full import publish_star_views, refresh_silver
from starloom.plain_sql import statement
from starloom.plans.catalog import data_catalog
from starloom.plans.layers import Layers
from starloom.quality.suites import silver_suite
from starloom.schemas import CUSTOMERS, GOLD_SCHEMAS, LOCATIONS, SALES, SILVER_SCHEMAS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
    write_inputs,
)


@pytest.mark.parametrize(
    "name",
    [
        "silver_sales",
        "silver_demographics",
        "silver_locations",
        "check_ship_before_order",
    ],
)
def test_row_level_rules_avoid_shuffles_and_python_udfs(spark, dirty_dir, name):
    assert not re.search(
        "Exchange|Python", get_physical_plan(JOBS[name](spark, dirty_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["dim_customers", "fact_sales", "customer_order_history", "product_abc_classes"],
)
def test_ordering_shuffles_only_per_range_aggregates_to_single_partition(
    spark, dirty_dir, name
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_physical_plan(JOBS[name](spark, dirty_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys=\[_slice#\d+\]", exchange_child)


def test_dimensions_are_broadcast_only_below_threshold(spark, dirty_dir):
    assert (
        get_physical_plan(JOBS["fact_sales"](spark, dirty_dir)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        fact_df = JOBS["fact_sales"](spark, dirty_dir)
        assert "Broadcast" not in get_physical_plan(fact_df)
        assert_same_rows(fact_df, run_sql(dirty_dir, statement("fact_sales")))


def test_silver_suite_scans_each_table_once(spark, dirty_dir):
    # Sales need one extra scan because both the raw and cleaned rows are checked.
    assert (
        get_physical_plan(silver_suite(Layers.from_folder(spark, dirty_dir))).count(
            "FileScan"
        )
        == len(SILVER_SCHEMAS) + 1
    )


def test_fact_view_distributes_skewed_dimension_key_across_tasks(
    spark, tmp_path, warehouse
):
    tables = {
        CUSTOMERS: [
            (customer_id, f"KN{customer_id}", *[None] * 5) for customer_id in range(50)
        ],
        LOCATIONS: [("KN1", "DE")] * 40_000,
        SALES: [("SO", "P", customer_id, *[None] * 6) for customer_id in range(60)],
    }
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, LARGE_DATA_SETTINGS | skew_join_settings):
        refresh_silver(
            warehouse,
            Layers.from_folder(spark, write_inputs(tmp_path / "inputs", tables)),
        )
        publish_star_views(warehouse)
        keys_df = warehouse.scan("gold.fact_sales").selectExpr(
            "spark_partition_id() AS task", "customer_key"
        )
        rows_per_task = [
            row_count
            for _, row_count in collect_tuples(
                keys_df.groupBy("task").agg({"customer_key": "count"})
            )
        ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, dirty_dir):
    sales_df = (
        Layers.from_folder(spark, dirty_dir)
        .silver(SALES)
        .filter("sls_cust_id = 7")
        .select("sls_order_dt")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(sales_df)
    assert "EqualTo(sls_cust_id,7)" in plan
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>" in plan


def test_catalog_documents_and_profiles_every_gold_column(spark, dirty_dir):
    catalog = data_catalog(spark, dirty_dir).toArrow()
    profile = run_sql(dirty_dir, statement("star_profile")).rename_columns(
        {"view_name": "table_name"}
    )
    assert_same_rows(catalog.select(profile.column_names), profile)
    entries = {
        (row["table_name"], row["column_name"]): row for row in catalog.to_pylist()
    }
    assert list(entries) == [
        (table, column)
        for table, schema in GOLD_SCHEMAS.items()
        for column in schema.names
    ]
    assert entries["dim_customers", "country"]["silver_source"] == "erp_loc_a101.cntry"
    columns_without_source = {
        column for (_, column), row in entries.items() if not row["silver_source"]
    }
    assert columns_without_source == {"customer_key", "product_key"}

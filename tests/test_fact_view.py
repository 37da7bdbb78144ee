"""Test the shuffle behavior of the star schema views and that their results do not depend on it."""

import pytest

from starloom.loads.full import publish_star_views, refresh_silver
from starloom.plain_sql import statement
from starloom.plans.gold_views import build_row_number_sql
from starloom.plans.layers import Layers
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
    write_inputs,
)


@pytest.mark.parametrize("customer", [1, -1, None])
def test_rows_with_hot_keys_are_not_shuffled(spark, tmp_path, warehouse, customer):
    tables = {
        CUSTOMERS: [(i, f"KN{i}", *[None] * 5) for i in range(20)],
        PRODUCTS: [(i, f"AA-BB-P{i}", *[None] * 5) for i in range(20)],
        SALES: [
            (f"SO{i}", f"P{i % 19}", i % 20 or customer, *[None] * 6)
            for i in range(2000)
        ],
    }
    refresh_silver(
        warehouse, Layers.from_folder(spark, write_inputs(tmp_path / "inputs", tables))
    )
    publish_star_views(warehouse)
    with settings(spark, LARGE_DATA_SETTINGS):
        order_numbers = [
            order_number
            for order_number, *_ in collect_tuples(warehouse.scan("gold.fact_sales"))
        ]
    assert order_numbers == [order_number for order_number, *_ in tables[SALES]]


@pytest.mark.parametrize("limit", ["-1", "320b", "10m"])
def test_fact_view_rows_are_independent_of_broadcast_threshold(
    spark, large_dir, warehouse, limit
):
    refresh_silver(warehouse, Layers.from_folder(spark, large_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        publish_star_views(warehouse)
        assert_same_rows(
            warehouse.scan("gold.fact_sales"),
            run_sql(large_dir, statement("fact_sales")),
        )


def test_no_shuffle_after_row_numbering(spark):
    numbered_df = spark.sql(
        build_row_number_sql("SELECT * FROM {rows}", ["id"], ["id"], "key", slices=32),
        rows=spark.range(100),
    )
    downstream_plan, window, _ = get_physical_plan(numbered_df).partition("Window")
    assert window and "Exchange" not in downstream_plan

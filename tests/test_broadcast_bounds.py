"""Tests for lookup tables that are small on disk but have too many rows to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.loads import rehearsals
from starloom.operators.joins import enrich, salted_lookup, tiered_lookup
from starloom.plain_sql import statement
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starloom.session import fits_broadcast
from starloom.sources.staging import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    recorded_writes,
    run_sql,
    settings,
    write_inputs,
)

LOW_BROADCAST_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": "128k",
}


def create_stored_lookup(
    spark: SparkSession, num_rows: int, key_expr: str
) -> DataFrame:
    lookup_df = materialize(
        spark.range(0, num_rows, 1, 1).selectExpr(
            f"{key_expr} AS key", "id % 97 AS value"
        )
    )
    assert fits_broadcast(lookup_df)
    return lookup_df


def test_resumed_load_does_not_broadcast_erp_tables(spark, tmp_path, warehouse):
    # The customer data is synthetic.
    customer_ids = range(6000)
    tables = {
        CUSTOMERS: [
            (i, f"KN{i}" if i else None, "Ana", "Berg", "S", None, None)
            for i in customer_ids
        ],
        DEMOGRAPHICS: [(f"NASKN{i}" if i else None, None, "F") for i in customer_ids],
        LOCATIONS: [(f"KN-{i % 5990}", "DE") for i in customer_ids],
        SALES: [
            ("SO", "P", i, 20240101, 20240102, 20240103, 6, 2, 3) for i in range(20)
        ],
    }
    input_dir = write_inputs(tmp_path / "inputs", tables)
    with settings(spark, LOW_BROADCAST_SETTINGS), recorded_writes() as writes:
        report_df = rehearsals.warehouse_resume_after_stop(spark, input_dir, warehouse)
        assert all(
            fits_broadcast(warehouse.scan(f"silver.{table}"))
            for table in (DEMOGRAPHICS, LOCATIONS)
        )
        (plan,) = [
            plan
            for df, _ in writes
            if re.search(r"Join.*cst_key", plan := get_physical_plan(df), re.DOTALL)
        ]
    assert "Broadcast" not in plan
    assert_same_rows(
        report_df, run_sql(input_dir, statement("warehouse_resume_after_stop"))
    )
    assert_same_rows(
        warehouse.scan("gold.dim_customers"),
        run_sql(input_dir, statement("dim_customers")),
    )


@pytest.mark.parametrize("prepare", [salted_lookup, tiered_lookup])
def test_broadcasts_only_hot_keys_of_large_dimension(spark, prepare):
    fact_df = materialize(
        spark.range(40_000).selectExpr(
            "if(id % 2 = 0, id % 10, id % 7000) AS key", "id"
        )
    )
    with settings(spark, LOW_BROADCAST_SETTINGS):
        lookup_df = create_stored_lookup(spark, 18_000, "nullif(id % 6000, 9)")
        joined_df = fact_df.transform(prepare(lookup_df, "key", facts=fact_df))
        assert set(re.findall(r"\w+Join", get_physical_plan(joined_df))) == {
            "BroadcastHashJoin",
            "ShuffledHashJoin",
        }
        assert_same_rows(joined_df, enrich(fact_df, lookup_df, "key"))


def test_highly_compressed_duplicate_keys_are_spread_across_partitions(spark):
    fact_df = spark.range(-2, 1000).withColumnRenamed("id", "key")
    with settings(spark, LOW_BROADCAST_SETTINGS):
        lookup_df = create_stored_lookup(spark, 20_000, "if(id < 900, id, -1)")
        joined_df = fact_df.transform(salted_lookup(lookup_df, "key", hot_rows=1000))
        assert largest_partition_share(joined_df) < 0.6
        assert_same_rows(joined_df, enrich(fact_df, lookup_df, "key"))


def test_small_lookup_still_uses_broadcast_join(spark):
    fact_df = spark.range(40_000).withColumnRenamed("id", "key")
    with settings(spark, LOW_BROADCAST_SETTINGS):
        lookup_df = create_stored_lookup(spark, 1000, "id")
        for join_lookup in (
            salted_lookup(lookup_df, "key"),
            tiered_lookup(lookup_df, "key", fact_df),
        ):
            assert re.findall(
                r"\w+Join", get_physical_plan(fact_df.transform(join_lookup))
            ) == ["BroadcastHashJoin"]

"""Test jobs whose dimensions are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.jobs import JOBS
from starloom.operators.joins import enrich, tiered_lookup
from starloom.plain_sql import statement
from starloom.sources.staging import materialize
from tests.large_star import LOW_BROADCAST_SETTINGS, sorts_sales_for_join
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    recorded_writes,
    run_sql,
    settings,
)

SORT_FREE_JOBS = [
    "publish_star_as_one",
    "store_gold_star",
    "quarantine_sales",
    "warehouse_resume_after_stop",
    "conformed_fact_sales",
    "sales_quality_incidents",
]


@pytest.mark.parametrize("name", SORT_FREE_JOBS)
def test_dimension_joins_do_not_sort_sales_lines(spark, large_dir, name):
    with settings(spark, LOW_BROADCAST_SETTINGS), recorded_writes() as writes:
        result_df = materialize(JOBS[name](spark, large_dir))
        assert not any(sorts_sales_for_join(df) for df, _ in writes)
    assert_same_rows(result_df, run_sql(large_dir, statement(name)))


@pytest.mark.parametrize("common", [7, -1, None])
def test_tiered_lookup_avoids_partition_skew_on_hot_keys(spark, common):
    key = when(col("id") % 4 > 0, lit(common)).otherwise(col("id") / 4).cast("long")
    fact_df = materialize(spark.range(0, 40_000, 1, 8).withColumn("key", key))
    lookup_df = materialize(
        spark.range(8000).selectExpr("nullif(id % 7000, 9) AS key", "id AS value")
    )
    with settings(
        spark, {**LOW_BROADCAST_SETTINGS, "spark.sql.files.minPartitionNum": 8}
    ):
        joined_df = fact_df.transform(tiered_lookup(lookup_df, "key", fact_df))
        assert_same_rows(joined_df, enrich(fact_df, lookup_df, "key"))
        assert largest_partition_share(joined_df) < 0.4

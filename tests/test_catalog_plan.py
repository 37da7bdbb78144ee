"""Query plan tests for the data catalog of a star schema whose dimensions are too large to broadcast."""

from starloom.plain_sql import statement
from starloom.plans.catalog import data_catalog
from tests.large_star import LOW_BROADCAST_SETTINGS
from tests.support import assert_same_rows, get_physical_plan, run_sql, settings


def test_fact_profiling_avoids_sort_merge_join_for_key_lookups(spark, large_dir):
    expected = run_sql(large_dir, statement("star_profile")).rename_columns(
        {"view_name": "table_name"}
    )
    with settings(spark, LOW_BROADCAST_SETTINGS):
        catalog_df = data_catalog(spark, large_dir)
        assert "SortMergeJoin [_left_key" not in get_physical_plan(catalog_df)
        assert_same_rows(catalog_df.select(*expected.column_names), expected)


def test_distinct_values_are_aggregated_without_sorting(spark, large_dir):
    plan = get_physical_plan(data_catalog(spark, large_dir))
    assert "SortAggregate" not in plan and "Sort [_column" not in plan

"""Registry of all jobs, grouped by topic.

A job takes a SparkSession and an input and returns a DataFrame. If its second parameter is ``source``,
it accepts a directory of raw tables or a loaded warehouse; if it is ``data_dir``, only a directory.
"""

from collections.abc import Callable
from inspect import getdoc, signature

from pyspark.sql import DataFrame

from starloom.loads import rehearsals
from starloom.matching import duplicates, golden
from starloom.mining import baskets
from starloom.models import (
    forecast,
    product_line,
    recommendations,
    repeat_purchase,
    segments,
)
from starloom.plans import catalog, marts, summaries, tables
from starloom.quality import (
    completeness,
    inputs,
    keys,
    master_data,
    monitoring,
    star,
    suites,
)
from starloom.quality import sales as sales_quality
from starloom.reports import customers, estimates, growth, products, sales
from starloom.streaming import replay

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Tables": [
        tables.silver_customers,
        tables.silver_products,
        tables.silver_sales,
        tables.silver_demographics,
        tables.silver_locations,
        rehearsals.silver_categories,
        tables.dim_customers,
        tables.dim_products,
        tables.fact_sales,
        marts.dim_dates,
        marts.dim_customer_history,
        marts.conformed_fact_sales,
        summaries.fact_orders,
        catalog.data_catalog,
    ],
    "Load rehearsals": [
        rehearsals.init_warehouse,
        rehearsals.ingest_sales_csv,
        rehearsals.load_bronze,
        rehearsals.load_bronze_stop_on_error,
        rehearsals.load_silver,
        rehearsals.publish_gold_views,
        rehearsals.store_gold_star,
        rehearsals.warehouse_full_refresh,
        rehearsals.warehouse_resume_after_stop,
        rehearsals.upsert_customers_stable_keys,
        rehearsals.merge_sales_orders,
        rehearsals.merge_fact_sales,
        rehearsals.relink_orphan_facts,
        rehearsals.refresh_monthly_summary,
        rehearsals.warehouse_incremental_load,
        rehearsals.publish_star_as_one,
        rehearsals.warehouse_layer_commands,
        rehearsals.compact_stored_sales,
    ],
    "Quality of inputs and master data": [
        suites.silver_quality_report,
        inputs.profile_raw_columns,
        inputs.rejected_csv_lines,
        master_data.check_source_keys,
        master_data.check_outer_spaces,
        master_data.profile_code_values,
        master_data.check_product_costs,
        master_data.check_product_periods,
        master_data.check_source_end_dates,
        master_data.check_birthdates,
        master_data.crm_erp_coverage,
        master_data.customer_source_conflicts,
        master_data.dedupe_customers_latest,
        master_data.customer_extract_diff,
        keys.profile_key_formats,
        keys.check_column_dependencies,
        keys.customer_key_drift,
    ],
    "Quality of sales and the star": [
        suites.gold_quality_report,
        sales_quality.check_raw_sales_dates,
        sales_quality.check_ship_before_order,
        sales_quality.check_sales_amounts,
        sales_quality.sales_repair_audit,
        sales_quality.quarantine_sales,
        sales_quality.unmatched_sales_keys,
        sales_quality.check_order_consistency,
        sales_quality.check_price_outliers,
        monitoring.sales_quality_incidents,
        monitoring.delivery_drift,
        completeness.delivery_restatement,
        completeness.check_order_number_gaps,
        completeness.check_sales_timeline,
        star.check_fact_orphans,
        star.check_dimension_fanout,
        star.reconcile_layers,
    ],
    "Reports": [
        sales.sales_by_category,
        sales.sales_trends,
        sales.sales_cube,
        sales.daily_sales_moving_average,
        sales.shipping_lead_times,
        sales.order_backlog,
        products.product_performance,
        products.top_products_by_country,
        products.product_year_over_year,
        products.product_abc_classes,
        products.margin_by_subcategory,
        products.sales_at_product_version,
        products.cost_restatement,
        products.product_price_history,
        customers.customer_behavior,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_order_history,
        customers.sales_by_demographics,
        growth.revenue_bridge,
        growth.customer_lifecycle,
    ],
    "Estimates": [
        estimates.approx_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_sales_keys,
        estimates.approx_key_overlap,
    ],
    "Baskets": [
        baskets.basket_pairs,
        baskets.frequent_subcategory_sets,
        baskets.product_copurchase_rank,
    ],
    "Customer matching": [
        duplicates.customer_identity_groups,
        duplicates.similar_customers,
        golden.golden_customer_records,
    ],
    "Models": [
        segments.customer_segments,
        repeat_purchase.repeat_purchase_model,
        forecast.category_sales_forecast,
        recommendations.product_recommendations,
        product_line.impute_product_line,
    ],
    "Stream replays": [
        replay.stream_sales_files,
        replay.stream_fact_sales,
        replay.stream_silver_customers,
        replay.stream_distinct_sales_lines,
        replay.stream_daily_sales,
        replay.stream_quality_counts,
    ],
}

JOBS = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}

# Jobs that compare the loaded tables with a pending delivery.
_PREVIEW_JOBS = {
    master_data.customer_extract_diff,
    keys.customer_key_drift,
    monitoring.delivery_drift,
    completeness.delivery_restatement,
    products.cost_restatement,
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return getdoc(job).splitlines()[0].replace("``", "")


def supports_warehouse(job: Job) -> bool:
    """Return whether the job can run on a loaded warehouse, which contains no pending deliveries."""
    return "source" in signature(job).parameters and job not in _PREVIEW_JOBS

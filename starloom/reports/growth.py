"""Growth reports: the price/volume revenue bridge, and customer acquisition, retention and churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    when,
    year,
)

from starloom.functions.dates import month_start
from starloom.functions.measures import total, sum_each
from starloom.operators.joins import enrich
from starloom.operators.rows import drop_null_keys
from starloom.plans.gold import PRODUCT
from starloom.plans.layers import Source, open_layers
from starloom.schemas import SALES


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four effects that sum to it exactly.

    Products sold in only one of the two years count as ``new_products`` or ``dropped_products``. For the
    others, ``volume_effect`` is the change in units at the prior year's price and ``price_effect`` is the
    remainder. Only lines with a product, a date and a positive quantity and amount are included. A category
    that stops selling still gets a row for the following year, unless that is after the last year with any sales.
    """
    lines, products = open_layers(spark, source).fact_apart_from(PRODUCT, "category")
    yearly_sales = (
        lines.filter("quantity > 0 AND sales_amount > 0")
        .groupBy("product", year("order_date").alias("order_year"))
        .agg(*sum_each("quantity", "sales_amount"))
    )
    # Emit each row twice: as current values for its own year and as prior-year values for the next.
    stack_expr = """stack(2,
        order_year, quantity, sales_amount, 0L, 0L,
        order_year + 1, 0L, 0L, quantity, sales_amount
    ) AS (order_year, units, revenue, units_before, revenue_before)"""
    year_over_year = (
        yearly_sales.selectExpr("product", stack_expr)
        .groupBy("product", "order_year")
        .agg(*sum_each("units", "revenue", "units_before", "revenue_before"))
    )
    sold_both_years = (col("units") > 0) & (col("units_before") > 0)
    volume_effect = expr(
        "cast(units - units_before AS decimal(19)) * revenue_before div units_before"
    )
    return (
        enrich(year_over_year, products, "product", "inner")
        .groupBy("category", "order_year")
        .agg(
            total("revenue_before").alias("previous_sales"),
            total(when(col("units_before") == 0, col("revenue"))).alias("new_products"),
            total(when(col("units") == 0, -col("revenue_before"))).alias(
                "dropped_products"
            ),
            total(when(sold_both_years, volume_effect)).alias("volume_effect"),
            total(
                when(
                    sold_both_years,
                    col("revenue") - col("revenue_before") - volume_effect,
                )
            ).alias("price_effect"),
            total("revenue").alias("sales_amount"),
        )
        # This unpartitioned window covers only one row per category and year.
        .withColumn(
            "last_year", expr("max(if(sales_amount > 0, order_year, NULL)) OVER ()")
        )
        .filter("order_year <= last_year")
        .drop("last_year")
    )


def customer_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained and returning customers per month, and those who churned since the previous month.

    Retained customers also bought in the previous month; returning customers last bought before that.
    A month without buyers gets a row if it has churned customers and started before the load date.
    """
    layers = open_layers(spark, source)
    active_months = (
        drop_null_keys(layers.silver(SALES), ["sls_cust_id"])
        .select("sls_cust_id", month_start("sls_order_dt").alias("order_month"))
        .filter("order_month IS NOT NULL")
        .distinct()
        .withColumn(
            "last_active",
            lag("order_month").over(
                Window.partitionBy("sls_cust_id").orderBy("order_month")
            ),
        )
    )
    previous_month = add_months("order_month", -1)
    monthly_counts = active_months.groupBy("order_month").agg(
        count("*").alias("active_customers"),
        count_if(isnull("last_active")).alias("new_customers"),
        count_if(col("last_active") == previous_month).alias("retained_customers"),
        count_if(col("last_active") < previous_month).alias("returning_customers"),
    )
    # Emit each row twice: as current counts for its own month and as the prior active count for the next.
    count_cols = monthly_counts.columns[1:]
    stack_expr = f"""stack(2,
        order_month, 0L, {", ".join(count_cols)},
        add_months(order_month, 1), active_customers, {", ".join("0L" for _ in count_cols)}
    ) AS (order_month, active_before, {", ".join(count_cols)})"""
    return (
        monthly_counts.selectExpr(stack_expr)
        .groupBy("order_month")
        .agg(
            *sum_each(*count_cols),
            (total("active_before") - total("retained_customers")).alias(
                "lost_customers"
            ),
        )
        .filter(
            (col("active_customers") > 0) | (col("order_month") < layers.as_of.date())
        )
    )

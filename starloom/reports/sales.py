"""Sales reports by period, category and market."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lag,
    try_divide,
    unix_date,
    when,
    year,
)

from starloom.functions.dates import month_start
from starloom.functions.measures import total, sum_if, sum_each
from starloom.operators.cubes import cube
from starloom.operators.joins import enrich, weighted_lookup
from starloom.operators.quantiles import distribution, quantile
from starloom.operators.rows import prepend_labels, project
from starloom.plans.gold import ADDITIVE_MEASURES, CUSTOMER, PRODUCT, SALES_LINEAGE
from starloom.plans.layers import Source, open_layers
from starloom.plans.silver import SALES_DATES
from starloom.reports.members import weighted_fact_with_buyers
from starloom.schemas import SALES

# The backlog report has one balance column per combination of state and unit.
BACKLOG_STATES = ("open", "overdue")
BACKLOG_UNITS = ("lines", "amount")


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines, orders, units, revenue and share of total revenue per product category."""
    layers = open_layers(spark, source)
    products = layers.members(PRODUCT, "product_number", "category").drop("product")
    add_category = weighted_lookup(products, "product_number", ADDITIVE_MEASURES)
    lines = prepend_labels(
        project(
            layers.silver(SALES), {**SALES_LINEAGE, "product_number": "sls_prd_key"}
        ),
        lines=1,
    )
    category_totals = (
        lines.transform(add_category)
        .groupBy("category")
        .agg(
            *sum_each("lines"),
            count_distinct("order_number").alias("orders"),
            *sum_each("quantity", "sales_amount"),
        )
    )
    # This unpartitioned window covers only one row per category.
    return category_totals.withColumn(
        "sales_share", expr("try_divide(sales_amount, sum(sales_amount) OVER ())")
    )


def sales_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, units, orders and customers, with a running total and month-over-month change.

    Lines are pre-aggregated by customer and month before the join to the customer dimension.
    """
    lines, customers = open_layers(spark, source).fact_apart_from(
        CUSTOMER, "customer_id"
    )
    with_month = lines.withColumn("order_month", month_start("order_date"))
    measures = sum_each("sales_amount", "quantity")
    per_customer = enrich(
        with_month.groupBy("order_month", "customer").agg(*measures),
        customers,
        "customer",
    )
    sales = per_customer.groupBy("order_month").agg(
        *measures, count("customer_id").alias("customers")
    )
    orders = with_month.groupBy("order_month").agg(
        count_distinct("order_number").alias("orders")
    )
    monthly = sales.join(orders, "order_month").select(
        "order_month", "sales_amount", "quantity", "orders", "customers"
    )

    month_window = Window.orderBy("order_month")
    is_consecutive = lag("order_month").over(month_window) == add_months(
        "order_month", -1
    )
    previous_sales = when(is_consecutive, lag("sales_amount").over(month_window))
    change = col("sales_amount") - previous_sales
    return monthly.withColumns(
        {
            "running_sales": F.sum("sales_amount").over(month_window),
            "sales_change": change,
            "change_ratio": try_divide(change, previous_sales),
        }
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals for every combination of year, country and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for country and 1 for category.
    """
    fact = weighted_fact_with_buyers(open_layers(spark, source), "country", "category")
    attributes = ["order_year", "country", "category"]
    return cube(
        fact.withColumn("order_year", year("order_date")),
        attributes,
        sums=ADDITIVE_MEASURES,
        distinct={"orders": "order_number", "customers": "buyers"},
    ).select(
        "level", *attributes, "lines", "orders", "customers", "quantity", "sales_amount"
    )


def daily_sales_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue per product line with 7- and 28-day moving averages. Days without sales count as 0."""
    daily = (
        open_layers(spark, source)
        .weighted_fact("product_line")
        .filter("order_date IS NOT NULL")
        .groupBy("product_line", "order_date")
        .agg(*sum_each("sales_amount"))
        .withColumn("day", unix_date("order_date"))
    )
    revenue = F.sum("sales_amount")
    day_window = Window.partitionBy("product_line").orderBy("day")
    averages = {
        f"average_{days}_days": revenue.over(day_window.rangeBetween(1 - days, 0))
        / days
        for days in (7, 28)
    }
    ytd_window = Window.partitionBy("product_line", year("order_date")).orderBy("day")
    return daily.withColumns(
        {**averages, "year_to_date": revenue.over(ytd_window)}
    ).drop("day")


def shipping_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days from order to shipment and the share of lines shipped late, per country and year."""
    # Lead time is null if a date is missing or the shipping date precedes the order date.
    lead_days = datediff("shipping_date", "order_date")
    shipments = (
        open_layers(spark, source)
        .weighted_fact("country")
        .withColumns(
            {"order_year": year("order_date"), "days": when(lead_days >= 0, lead_days)}
        )
    )
    group_cols = ["country", "order_year"]
    late_lines = sum_if(col("shipping_date") > col("due_date"), "lines").alias("late")
    lines_with_due_date = sum_if(isnotnull("due_date"), "lines").alias("due")
    return (
        distribution(
            shipments,
            group_cols,
            "days",
            late_lines,
            lines_with_due_date,
            weight="lines",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("lines"),
            expr("sum(days * rows) / sum(rows)").alias("mean_days"),
            quantile("days", Fraction(50, 100)).alias("median_days"),
            quantile("days", Fraction(95, 100)).alias("p95_days"),
            F.sum("late").alias("late_lines"),
            try_divide(F.sum("late"), F.sum("due")).alias("late_share"),
        )
    )


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the open and overdue backlog at the end of each day, in lines and revenue.

    A line is open from its order date until it ships, and overdue from the end of its due date. Lines
    missing an order or shipping date, or shipped before they were ordered, are excluded. Balances are
    running sums of deltas at each state transition, so the cost is independent of how long lines stay
    open. Days without events have no row; the previous row's balances still apply.
    """
    intervals = (
        open_layers(spark, source)
        .silver(SALES)
        .groupBy(*SALES_DATES)
        .agg(count("*"), total("sls_sales"))
        .toDF("ordered", "shipped", "due", "lines", "amount")
        .filter("ordered <= shipped")
        .withColumn(
            "overdue_from", expr("if(due < shipped, greatest(due, ordered), NULL)")
        )
    )
    events_expr = """stack(4,
        ordered, 1, 0,
        shipped, -1, 0,
        overdue_from, 0, 1,
        nvl2(overdue_from, shipped, NULL), 0, -1
    ) AS (date, open, overdue)"""
    deltas = {
        f"{state}_{unit}": col(state) * col(unit)
        for state in BACKLOG_STATES
        for unit in BACKLOG_UNITS
    }
    daily_deltas = (
        intervals.selectExpr(*BACKLOG_UNITS, events_expr)
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(
            total(expr("if(open > 0, lines, 0)")).alias("lines_ordered"),
            total(expr("if(open < 0, lines, 0)")).alias("lines_shipped"),
            *(F.sum(delta).alias(name) for name, delta in deltas.items()),
        )
    )
    # This unpartitioned window covers only one row per calendar day.
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("date")) for name in deltas}
    )

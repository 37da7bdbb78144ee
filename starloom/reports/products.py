"""Product sales and profitability reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from starloom.functions.amounts import extended
from starloom.functions.columns import is_distinct_from, fill_default
from starloom.functions.dates import month_start
from starloom.functions.measures import total, sum_if, sum_each
from starloom.functions.predicates import out_of_order
from starloom.operators.intervals import as_of_join, track_changes
from starloom.operators.joins import enrich
from starloom.operators.ordering import rank_descending, running_totals
from starloom.plans.gold import PRODUCT
from starloom.plans.layers import Source, open_layers
from starloom.plans.silver import clean_products
from starloom.reports.members import compute_member_totals
from starloom.schemas import NEXT_PRODUCTS, PRODUCTS, SALES

# A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, units, orders, buyers and rank within category for every product, including unsold ones."""
    product_cols = ["product_key", "product_number", "product_name", "category"]
    product_totals = compute_member_totals(
        open_layers(spark, source), PRODUCT, *product_cols
    ).select(
        *product_cols,
        "sales_amount",
        "quantity",
        "orders",
        col("partners").alias("buyers"),
        "last_order_date",
    )
    return rank_descending(
        product_totals, ["category"], "sales_amount", "category_rank"
    )


def top_products_by_country(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each country's best-selling products with their share of its revenue."""
    product_cols = ["product_key", "product_number", "product_name"]
    lines, products = open_layers(spark, source).fact_apart_from(
        PRODUCT, *product_cols, "country"
    )
    measures = sum_each("sales_amount", "quantity")
    sales = enrich(
        lines.groupBy("country", "product").agg(*measures), products, "product", "inner"
    )
    # Each country's total is a subtotal row with a null product that sorts first. Only the top rows
    # of each input partition are then shuffled, and no task processes all of a country's products.
    with_totals = sales.groupingSets(
        [["country", *product_cols], ["country"]], "country", *product_cols
    ).agg(*measures)
    rank_window = Window.partitionBy("country").orderBy(
        isnotnull("product_key"), desc("sales_amount"), "product_key"
    )
    top_rows = with_totals.withColumn("row", row_number().over(rank_window)).filter(
        col("row") <= top + 1
    )
    country_sales = first("sales_amount").over(
        Window.partitionBy("country").orderBy("row")
    )
    return top_rows.select(
        "country",
        (col("row") - 1).alias("position"),
        *product_cols,
        "sales_amount",
        "quantity",
        try_divide("sales_amount", country_sales).alias("country_share"),
    ).filter("position > 0")


def product_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's yearly revenue with the previous calendar year and with its own average."""
    lines, products = open_layers(spark, source).fact_apart_from(
        PRODUCT, "product_key", "product_number"
    )
    sales = lines.groupBy("product", year("order_date").alias("order_year")).agg(
        *sum_each("sales_amount")
    )
    yearly_sales = enrich(
        sales.filter("order_year IS NOT NULL"), products, "product", "inner"
    ).select("product_key", "order_year", "product_number", "sales_amount")
    product_window = Window.partitionBy("product_key").orderBy("order_year")
    all_years_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current = col("sales_amount")
    previous = col("previous_sales")
    trend = (
        when(current > previous, "up")
        .when(current < previous, "down")
        .when(current == previous, "flat")
    )
    return yearly_sales.withColumn(
        "previous_sales", F.sum(current).over(product_window.rangeBetween(-1, -1))
    ).withColumns(
        {
            "growth": when(previous > 0, (current - previous) / previous),
            "average_sales": avg(current).over(all_years_window),
            "trend": trend,
        }
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign ABC classes by cumulative revenue share."""
    lines, products = open_layers(spark, source).fact_apart_from(
        PRODUCT, "product_key", "product_number"
    )
    sales = (
        lines.groupBy("product")
        .agg(*sum_each("sales_amount"))
        .filter("sales_amount > 0")
    )
    product_sales = enrich(products, sales, "product", "inner").drop("product")
    ranked = running_totals(
        product_sales,
        by=[],
        order=[desc("sales_amount"), "product_key"],
        so_far={"position": lit(1), "sales_so_far": "sales_amount"},
        overall={"all_sales": "sales_amount"},
    )
    # Compare thresholds using integer arithmetic to avoid rounding errors at a share of exactly 80%.
    preceding_sales = expr("sales_so_far - sales_amount").cast("decimal(25, 0)")
    total_sales = col("all_sales").cast("decimal(25, 0)")
    classes = [
        when(preceding_sales * 100 < total_sales * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        *product_sales.columns,
        "position",
        (col("sales_so_far") / col("all_sales")).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def margin_by_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gross margin at current cost per subcategory and product line.

    Lines without a positive cost, an amount or a quantity are counted but excluded from the sums.
    """
    group_cols = ["category", "subcategory", "product_line"]
    has_cost_and_amount = (col("cost") > 0) & isnotnull("sales_amount")
    # Cleaning assigns every product a product line, so it is null only for rows with no matching product.
    lines = (
        open_layers(spark, source)
        .weighted_fact("cost", *group_cols)
        .filter("product_line IS NOT NULL")
        .withColumn(
            "line_cost", when(has_cost_and_amount, extended("quantity", "cost"))
        )
    )
    revenue = sum_if(isnotnull("line_cost"), "sales_amount")
    cost = total("line_cost")
    return lines.groupBy(*group_cols).agg(
        sum_if(isnotnull("line_cost"), "lines").alias("costed_lines"),
        sum_if(isnull("line_cost"), "lines").alias("uncosted_lines"),
        revenue.alias("sales_amount"),
        cost.alias("cost_amount"),
        (revenue - cost).alias("margin"),
        try_divide(revenue - cost, revenue).alias("margin_ratio"),
        sum_if(expr("quantity > 0 AND sales_amount < line_cost"), "lines").alias(
            "loss_lines"
        ),
    )


def _join_effective_product_version(lines: DataFrame, products: DataFrame) -> DataFrame:
    # Rebuilt validity periods have no gaps, so among versions valid for at least a day, the latest
    # one to start on or before the order date is the one in effect.
    valid_versions = products.filter(
        ~fill_default(out_of_order("prd_start_dt", ["prd_end_dt"]), False)
    )
    versions = valid_versions.withColumnRenamed("prd_key", "sls_prd_key")
    return as_of_join(
        lines,
        versions,
        "sls_prd_key",
        "sls_order_dt",
        "prd_start_dt",
        prefer=["prd_id", "prd_cost"],
    )


def sales_at_product_version(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sales line with the product version, cost and margin as of its order date."""
    layers = open_layers(spark, source)
    lines = layers.silver(SALES).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    joined = _join_effective_product_version(lines, layers.silver(PRODUCTS))
    margin = col("sls_sales") - extended("sls_quantity", "prd_cost")
    return joined.select(
        *lines.columns, "prd_id", "prd_start_dt", "prd_cost", margin.alias("margin")
    )


def cost_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how the next product extract would change the cost and margin of booked sales, per product and month.

    Only lines whose unit cost is added, removed or changed are included. Lines are pre-aggregated by
    product and day, since all lines in such a group join to the same old and new product versions.
    """
    layers = open_layers(spark, source)
    daily = layers.silver(SALES).groupBy("sls_prd_key", "sls_order_dt")
    daily = daily.agg(count("*").alias("lines"), total("sls_quantity").alias("units"))
    for cost_col, products in {
        "old": layers.silver(PRODUCTS),
        "new": clean_products(layers.bronze(NEXT_PRODUCTS)),
    }.items():
        daily = _join_effective_product_version(daily, products).select(
            *daily.columns, col("prd_cost").cast("long").alias(cost_col)
        )
    old_cost = col("old")
    new_cost = col("new")
    units = col("units")
    return (
        daily.filter(is_distinct_from(old_cost, new_cost))
        .groupBy(
            col("sls_prd_key").alias("product_number"),
            month_start("sls_order_dt").alias("order_month"),
        )
        .agg(
            sum_if(old_cost.isNull(), "lines").alias("lines_gained"),
            sum_if(new_cost.isNull(), "lines").alias("lines_lost"),
            sum_if(old_cost != new_cost, "lines").alias("lines_changed"),
            total(units * old_cost).alias("old_cost_amount"),
            total(units * new_cost).alias("new_cost_amount"),
            total(units * (old_cost - new_cost)).alias("margin_change"),
        )
    )


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each product's selling prices and their validity periods from sales, as no source provides a price list.

    A month's price is the mode across its sales lines, with ties going to the lowest price. It stays valid
    until a month has a different mode. ``change_ratio`` is the relative change from the previous price.
    """
    modal_prices = (
        open_layers(spark, source)
        .silver(SALES)
        .filter(
            "sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0"
        )
        .groupBy(
            col("sls_prd_key").alias("product_number"),
            month_start("sls_order_dt").alias("month"),
            "sls_price",
        )
        .count()
        .groupBy("product_number", "month")
        .agg(max_by("sls_price", struct("count", -col("sls_price"))).alias("price"))
    )
    previous_price = lag("price").over(
        Window.partitionBy("product_number").orderBy("valid_from")
    )
    periods = track_changes(modal_prices, "product_number", "month").drop(
        "changed_columns"
    )
    return periods.withColumn(
        "change_ratio", (col("price") - previous_price) / previous_price
    )

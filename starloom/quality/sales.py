"""Data quality checks, cleaning audit and quarantine for sales lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    nullifzero,
    when,
)

from starloom.functions.columns import any_of
from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.functions.predicates import amounts_inconsistent, out_of_order
from starloom.functions.text import normalize_key
from starloom.operators.checks import (
    check_amounts,
    check_int_date,
    check_order,
    distinct_values,
    find_duplicate_keys,
)
from starloom.operators.joins import enrich
from starloom.operators.membership import build_membership_lookup
from starloom.operators.ordering import running_totals
from starloom.operators.quantiles import distribution, median
from starloom.operators.rows import (
    drop_null_keys,
    prepend_labels,
    sort_report,
    union_all,
)
from starloom.plans.layers import Source, open_layers, get_output_warehouse
from starloom.plans.silver import (
    SALES_DATES,
    SALES_MEASURES,
    clean_sales,
    build_sales_cleaning_exprs,
)
from starloom.quality.rules import SALES_DATE_RANGE
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES, SILVER_SCHEMAS
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize

TRUSTED_SALES = "silver.trusted_sales"
QUARANTINED_SALES = "audit.quarantined_sales"


def check_raw_sales_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw dates that are out of range or not valid calendar dates. The placeholder 0 is reported as null."""
    dates = (
        open_layers(spark, source)
        .bronze(SALES)
        .unpivot([], SALES_DATES, "column_name", "raw_value")
    )
    invalid_dates = check_int_date(
        distinct_values(dates, dates.columns), "raw_value", *SALES_DATE_RANGE
    )
    return invalid_dates.select(
        "column_name", nullifzero("raw_value").alias("raw_value"), "reason", "row_count"
    )


def check_ship_before_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find silver sales lines whose ship date is before their order date."""
    return check_order(
        open_layers(spark, source).silver(SALES), "sls_order_dt", ["sls_ship_dt"]
    )


def check_sales_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """List invalid combinations of amount, quantity and price in bronze and silver, in sorted order."""
    layers = open_layers(spark, source)
    violations = union_all(
        prepend_labels(check_amounts(sales, *SALES_MEASURES), layer=layer)
        for layer, sales in {
            "bronze": layers.bronze(SALES),
            "silver": layers.silver(SALES),
        }.items()
    )
    ranked = running_totals(violations, ["layer"], SALES_MEASURES, {"position": lit(1)})
    return sort_report(
        ranked.select("layer", "position", *SALES_MEASURES, "row_count"),
        ["layer", "position"],
    )


def sales_repair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count values filled, changed or nulled by cleaning per order month, with revenue before and after."""
    raw_and_cleaned = (
        open_layers(spark, source)
        .bronze(SALES)
        .withColumns(
            {
                f"clean_{column}": expr
                for column, expr in build_sales_cleaning_exprs().items()
            }
        )
    )

    def count_nulled(column: str) -> Column:
        return F.expr(f"count_if({column} IS NOT NULL AND clean_{column} IS NULL)")

    return raw_and_cleaned.groupBy(
        month_start("clean_sls_order_dt").alias("order_month")
    ).agg(
        count("*").alias("lines"),
        sum(count_nulled(column) for column in SALES_DATES).alias("dates_nulled"),
        F.expr("count_if(sls_sales IS NULL AND clean_sls_sales IS NOT NULL)").alias(
            "amounts_filled"
        ),
        F.expr("count_if(sls_sales != clean_sls_sales)").alias("amounts_changed"),
        count_nulled("sls_sales").alias("amounts_lost"),
        F.expr("count_if(sls_price != clean_sls_price)").alias("prices_changed"),
        count_nulled("sls_price").alias("prices_lost"),
        total("sls_sales").alias("raw_amount"),
        total("clean_sls_sales").alias("clean_amount"),
    )


def with_quarantine_reasons(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the checks each cleaned line fails (empty if all pass)."""
    failure_conditions = {
        "no_order_number": isnull("sls_ord_num"),
        "no_order_date": isnull("sls_order_dt"),
        "shipped_early": out_of_order("sls_order_dt", ["sls_ship_dt"]),
        "bad_amount": amounts_inconsistent(*SALES_MEASURES),
        "unknown_customer": ~col("customer_known"),
        "unknown_product": ~col("product_known"),
    }
    flag_customer, flag_product = run_in_parallel(
        sales.sparkSession,
        lambda: build_membership_lookup(
            sales, customers, {"sls_cust_id": "cst_id"}, "customer_known"
        ),
        lambda: build_membership_lookup(
            sales, products, {"sls_prd_key": "prd_key"}, "product_known"
        ),
    )
    flagged = sales.transform(flag_customer).transform(flag_product)
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return flagged.select(*sales.columns, reasons.alias("reasons"))


def quarantine_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Split sales into trusted and quarantine tables, and return their union with a ``destination`` column.

    Missing prices are derived first so that repairable lines are not quarantined.
    """
    layers = open_layers(spark, source)
    warehouse = get_output_warehouse(spark, source)
    sales = clean_sales(layers.bronze(SALES), fill_missing_prices=True)
    checked = with_quarantine_reasons(
        sales, layers.bronze(CUSTOMERS), layers.silver(PRODUCTS)
    )
    destination = when(col("reasons") == "", TRUSTED_SALES).otherwise(QUARANTINED_SALES)
    columns_by_table = {
        TRUSTED_SALES: SILVER_SCHEMAS[SALES].names,
        QUARANTINED_SALES: checked.columns,
    }
    routed = checked.withColumn("destination", destination)
    # The checks need no shuffle, so one scan per table is cheaper than sorting all rows by destination.
    for staged_files in warehouse.stage_split(
        routed, "destination", columns_by_table, rescan=True
    ):
        warehouse.publish(staged_files)
    return union_all(
        [
            warehouse.scan(TRUSTED_SALES).selectExpr(
                "*", "'' AS reasons", "'trusted' AS destination"
            ),
            warehouse.scan(QUARANTINED_SALES).selectExpr(
                "*", "'quarantine' AS destination"
            ),
        ]
    )


def unmatched_sales_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer ids and product numbers that appear in sales but not in the master data.

    A correction is suggested for product numbers that differ only in padding or case.
    Sales are aggregated per key before any join.
    """
    layers = open_layers(spark, source)
    sales = layers.silver(SALES)
    product_keys = layers.silver(PRODUCTS).select("prd_key").distinct()

    def find_unmatched_keys(column: str, master_keys: DataFrame) -> DataFrame:
        sales_by_key = sales.groupBy(col(column).alias("natural_key")).agg(
            count("*").alias("lines"),
            total("sls_sales").alias("sales_amount"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        unmatched = sales_by_key.join(
            master_keys.toDF("natural_key"), "natural_key", "anti"
        )
        return unmatched.withColumn("natural_key", col("natural_key").cast("string"))

    suggestions = product_keys.groupBy(normalize_key("prd_key").alias("loose")).agg(
        F.min("prd_key").alias("suggested_key")
    )
    unmatched_products = find_unmatched_keys("sls_prd_key", product_keys).withColumn(
        "loose", normalize_key("natural_key")
    )
    unmatched_customers = find_unmatched_keys(
        "sls_cust_id", layers.silver(CUSTOMERS).select("cst_id")
    )
    return union_all(
        [
            prepend_labels(
                enrich(unmatched_products, suggestions, "loose").drop("loose"),
                dimension="product",
            ),
            prepend_labels(unmatched_customers, dimension="customer"),
        ]
    )


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with multiple customers, multiple order dates or duplicate lines.

    Most orders are consistent, which comparing the min and max customer id and date confirms in
    one cheap pass. Distinct counts are computed only for the flagged orders.
    """
    sales = drop_null_keys(open_layers(spark, source).silver(SALES), ["sls_ord_num"])
    extra_copies = col("row_count") - 1
    duplicates = (
        find_duplicate_keys(sales, sales.columns)
        .groupBy("sls_ord_num")
        .agg(
            F.sum(extra_copies).alias("surplus_lines"),
            total(extra_copies * col("sls_sales")).alias("surplus_amount"),
        )
    )
    has_conflict = any_of(
        F.min(column) < F.max(column) for column in ("sls_cust_id", "sls_order_dt")
    )
    conflicts = (
        sales.groupBy("sls_ord_num")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
        .drop("disagrees")
    )
    flagged_orders = materialize(
        conflicts.join(duplicates, "sls_ord_num", "full").fillna(
            0, ["surplus_lines", "surplus_amount"]
        )
    )
    return (
        enrich(sales, flagged_orders, "sls_ord_num", "inner")
        .groupBy(
            col("sls_ord_num").alias("order_number"), "surplus_lines", "surplus_amount"
        )
        .agg(
            count("*").alias("lines"),
            count_distinct("sls_cust_id").alias("customers"),
            count_distinct("sls_order_dt").alias("order_dates"),
        )
        .select(
            "order_number",
            "lines",
            "customers",
            "order_dates",
            "surplus_lines",
            "surplus_amount",
        )
    )


def check_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median price.

    These lines can be internally consistent and so pass the amount check. Products with fewer
    than ``min_lines`` priced lines are skipped. Outliers are identified from row counts per
    price, and only that small set is joined back to the sales lines.
    """
    priced_sales = (
        open_layers(spark, source)
        .silver(SALES)
        .filter("sls_prd_key IS NOT NULL AND sls_price > 0")
        .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price")
    )
    price_counts = distribution(priced_sales, ["sls_prd_key"], "sls_price").filter(
        col("group_rows") >= min_lines
    )
    product_medians = price_counts.groupBy("sls_prd_key").agg(
        F.sum("rows").alias("product_lines"), median("sls_price").alias("median_price")
    )
    price = col("sls_price")
    median_price = col("median_price")
    direction = when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    outliers = (
        enrich(
            price_counts.select("sls_prd_key", "sls_price"),
            product_medians,
            "sls_prd_key",
            "inner",
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )
    return enrich(
        priced_sales, materialize(outliers), ["sls_prd_key", "sls_price"], "inner"
    )

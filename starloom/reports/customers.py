"""Customer reports: purchase activity, RFM scores, cohort retention, order history and demographics."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    datediff,
    first,
    isnotnull,
    lit,
    months_between,
    try_divide,
    when,
)

from starloom.functions.columns import fill_default, sum_of
from starloom.functions.dates import completed_years, month_start
from starloom.functions.measures import total, sum_if, sum_each
from starloom.functions.text import UNKNOWN
from starloom.operators.ordering import running_totals
from starloom.operators.quantiles import distribution, quantile
from starloom.operators.rows import drop_null_keys
from starloom.plans.gold import CUSTOMER
from starloom.plans.layers import Source, open_layers
from starloom.reports.members import weighted_fact_with_buyers, compute_member_totals
from starloom.schemas import SALES
from starloom.sources.staging import materialize

# Age band -> minimum age, ordered oldest first.
AGE_BANDS = {"60+": 60, "45-59": 45, "30-44": 30, "under 30": 0}

# Product line -> output column for its revenue.
PRODUCT_LINE_COLUMNS = {
    "Mountain": "mountain_sales",
    "Road": "road_sales",
    "Touring": "touring_sales",
    "Other Sales": "other_sales",
    UNKNOWN: "unknown_sales",
}


def customer_behavior(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise orders, products, spend and first and last order dates per customer, including non-buyers."""
    customer_cols = ["customer_key", "customer_id", "country"]
    return compute_member_totals(
        open_layers(spark, source), CUSTOMER, *customer_cols
    ).select(
        *customer_cols,
        "orders",
        col("partners").alias("products"),
        "sales_amount",
        "quantity",
        "first_order_date",
        "last_order_date",
        try_divide("sales_amount", "orders").alias("average_order_value"),
    )


def compute_rfm(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``sales_amount`` per customer from cleaned sales before ``cutoff_date``."""
    return (
        sales.filter(isnotnull("sls_cust_id") & (col("sls_order_dt") < cutoff_date))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(cutoff_date), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("orders"),
            total("sls_sales").alias("sales_amount"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to ``levels``; ties get the same score.

    A score is 1 plus the number of exact quantile boundaries (quintiles by default) that the buyer
    strictly outperforms. Only the boundary values are needed, which avoids sorting the buyers.
    """
    layers = open_layers(spark, source)
    rfm = materialize(compute_rfm(layers.silver(SALES), layers.as_of.date()))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("sales_amount"),
    }
    values = rfm.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    boundaries = array(
        *(quantile("merit", Fraction(level, levels)) for level in range(1, levels))
    )
    thresholds = dict(
        distribution(values, ["score"], "merit")
        .groupBy("score")
        .agg(boundaries)
        .collect()
    )
    exceeded_counts = {
        name: sum_of(
            (metrics[name] > threshold).cast("int")
            for threshold in thresholds.get(name, [])
        )
        for name in metrics
    }
    return rfm.withColumns({name: count + 1 for name, count in exceeded_counts.items()})


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    active_months = (
        drop_null_keys(
            open_layers(spark, source).silver(SALES), ["sls_cust_id", "sls_order_dt"]
        )
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .agg(F.sum("sls_sales").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), *sum_each("sales_amount")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "sales_amount",
        (F.sum("sales_amount").over(cohort_window) / cohort_size).alias(
            "cumulative_sales_per_customer"
        ),
    )


def customer_order_history(
    spark: SparkSession, source: Source, dormant_days: int = 365
) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and cumulative spend.

    ``kind`` is ``first``, ``repeat``, or ``reactivated`` when the gap exceeds ``dormant_days``.
    """
    orders = (
        drop_null_keys(
            open_layers(spark, source).silver(SALES),
            ["sls_cust_id", "sls_ord_num", "sls_order_dt"],
        )
        .groupBy(
            col("sls_cust_id").alias("customer_id"),
            col("sls_ord_num").alias("order_number"),
        )
        .agg(
            F.min("sls_order_dt").alias("order_date"),
            total("sls_sales").alias("order_amount"),
        )
    )
    history = running_totals(
        orders,
        by=["customer_id"],
        order=["order_date", "order_number"],
        so_far={"order_index": lit(1), "sales_so_far": "order_amount"},
        previous={"previous_date": "order_date"},
    )
    gap_days = datediff("order_date", "previous_date")
    order_type = (
        when(gap_days.isNull(), "first")
        .when(gap_days > dormant_days, "reactivated")
        .otherwise("repeat")
    )
    return history.select(
        *orders.columns,
        "order_index",
        gap_days.alias("days_since_previous"),
        "sales_so_far",
        order_type.alias("kind"),
    )


def sales_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by customer age band at purchase, gender and marital status, pivoted by product line."""
    sales = (
        weighted_fact_with_buyers(
            open_layers(spark, source),
            "birthdate",
            "gender",
            "marital_status",
            "product_line",
        )
        .filter("buyers IS NOT NULL")
        .withColumn("age", completed_years("birthdate", "order_date"))
    )
    band_exprs = [
        when(col("age") >= min_age, band) for band, min_age in AGE_BANDS.items()
    ]
    age_band = coalesce(*band_exprs, lit(UNKNOWN)).alias("age_band")
    product_line_aggs = [
        sum_if(
            fill_default("product_line", UNKNOWN) == product_line, "sales_amount"
        ).alias(name)
        for product_line, name in PRODUCT_LINE_COLUMNS.items()
    ]
    return (
        sales.groupBy(age_band, "gender", "marital_status", "buyers")
        .agg(*sum_each("sales_amount"), *product_line_aggs)
        .groupBy("age_band", "gender", "marital_status")
        .agg(
            total("buyers.copies").alias("customers"),
            *sum_each("sales_amount", *PRODUCT_LINE_COLUMNS.values()),
        )
    )

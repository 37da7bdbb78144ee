"""Sales feed monitoring: daily spikes in rule violations and distribution drift in incoming batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    ln,
    max_by,
    regexp_replace,
    signum,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from starloom.functions.columns import ColumnOrName, as_column
from starloom.functions.dates import parse_int_date
from starloom.functions.predicates import (
    amounts_inconsistent,
    out_of_order,
    out_of_range,
)
from starloom.functions.text import text_pattern
from starloom.operators.checks import distinct_values
from starloom.operators.joins import enrich
from starloom.operators.membership import build_membership_lookup
from starloom.operators.rows import prepend_labels, union_all
from starloom.plans.layers import Source, open_layers
from starloom.plans.silver import SALES_DATES, SALES_MEASURES
from starloom.quality.rules import SALES_DATE_RANGE
from starloom.schemas import CUSTOMERS, NEXT_SALES, SALES
from starloom.sources.staging import materialize

# Length of the trailing baseline window, and the minimum sales lines it needs for a day to be evaluated.
BASELINE_DAYS = 56
MIN_BASELINE_LINES = 100
# An incident requires both this many violations and this multiple of the baseline violation rate.
MIN_INCIDENT_VIOLATIONS = 10
MIN_INCIDENT_FACTOR = 4

# By convention, a population stability index (PSI) of 0.2 or more indicates significant drift.
DRIFT_THRESHOLD = 0.2
# Floor on bucket shares, which keeps the PSI finite when a bucket is missing from one distribution.
MIN_SHARE = 0.0001


def count_violations(
    raw_sales: DataFrame, customer_ids: DataFrame, period: ColumnOrName
) -> DataFrame:
    """Count ``lines`` and ``violations`` per ``period`` and ``check_name`` for batch or streaming input.

    ``period`` may reference ``ordered``, the parsed order date. ``customer_ids`` must have one row
    per known ``cst_id``.
    """
    join_keys = {"sls_cust_id": "cst_id"}
    if raw_sales.isStreaming:
        sales = enrich(
            raw_sales, prepend_labels(customer_ids, known=True), join_keys
        ).fillna(False, ["known"])
    else:
        sales = raw_sales.transform(
            build_membership_lookup(raw_sales, customer_ids, join_keys, "known")
        )
    rules = {
        "order_date": out_of_range("sls_order_dt", *SALES_DATE_RANGE),
        "ship_date": out_of_order("ordered", [parse_int_date("sls_ship_dt")]),
        "amounts": amounts_inconsistent(*SALES_MEASURES),
        "customer": ~col("known"),
    }
    return (
        sales.withColumn("ordered", parse_int_date("sls_order_dt"))
        .groupBy(as_column(period).alias("period"))
        .agg(
            count("*").alias("lines"),
            *(count_if(rule).alias(name) for name, rule in rules.items()),
        )
        .unpivot(["period", "lines"], list(rules), "check_name", "violations")
        .select("period", "check_name", "lines", "violations")
    )


def sales_quality_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Find order dates on which a rule's violation rate far exceeds its trailing eight-week baseline.

    A fixed threshold would either miss outages or raise false alerts on routine source errors. Lines
    with a missing or implausible order date fall back to the ship date, then the due date.
    """
    valid_dates = (
        when(~out_of_range(column, *SALES_DATE_RANGE), parse_int_date(column))
        for column in SALES_DATES
    )
    event_date = coalesce(*valid_dates)
    layers = open_layers(spark, source)
    customer_ids = materialize(layers.bronze(CUSTOMERS).select("cst_id").distinct())
    daily_counts = count_violations(
        layers.bronze(SALES), customer_ids, event_date
    ).withColumnRenamed("period", "order_date")
    baseline_window = (
        Window.partitionBy("check_name")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "usual_lines": F.sum("lines").over(baseline_window),
            "usual_violations": F.sum("violations").over(baseline_window),
        }
    )
    violation_rate = expr("violations / lines")
    baseline_rate = expr("usual_violations / usual_lines")
    return with_baseline.filter(
        isnotnull("order_date")
        & (col("usual_lines") >= MIN_BASELINE_LINES)
        & (col("violations") >= MIN_INCIDENT_VIOLATIONS)
        & (violation_rate >= baseline_rate * MIN_INCIDENT_FACTOR)
    ).select(
        *daily_counts.columns,
        violation_rate.alias("share"),
        baseline_rate.alias("usual_share"),
    )


def _format_pattern(column: str) -> Column:
    """Collapse runs of ``A``, ``a`` or ``9`` in a ``text_pattern`` result, e.g. ``AA9999`` becomes ``A9``."""
    return regexp_replace(column, r"([Aa9])\1++", "$1")


def _magnitude_bucket(column: ColumnOrName) -> Column:
    """Bucket a number by rounding its magnitude down to a power of two, preserving the sign."""
    value = as_column(column).cast("bigint")
    power = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(F.abs(value))) - 1
    )
    return (signum(value).cast("bigint") * power).cast("string")


def _count_feature_buckets(raw_sales: DataFrame) -> DataFrame:
    """Count ``lines`` per feature (``trait``) and bucket (``class``), with a separate bucket for nulls.

    Values are pre-aggregated so that each distinct value is bucketed only once.
    """
    text_features = {
        "order_number_shape": text_pattern("sls_ord_num"),
        "product_number_shape": text_pattern("sls_prd_key"),
        "buyer_given": isnotnull("sls_cust_id").cast("string"),
    }
    numeric_features = {
        "days_to_ship": datediff(
            parse_int_date("sls_ship_dt"), parse_int_date("sls_order_dt")
        ),
        **dict(
            zip(("amount", "quantity", "price"), map(col, SALES_MEASURES), strict=True)
        ),
    }
    stack_rows = [
        *(f"'{name}', {name}, NULL" for name in text_features),
        *(f"'{name}', NULL, {name}" for name in numeric_features),
    ]
    values = raw_sales.withColumns({**text_features, **numeric_features}).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (trait, text, number)"
    )
    return (
        distinct_values(values, values.columns)
        .groupBy(
            "trait",
            coalesce(
                _format_pattern("text"), _magnitude_bucket("number"), lit("null")
            ).alias("class"),
        )
        .agg(F.sum("row_count").alias("lines"))
    )


def delivery_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift between the next sales batch and the data already loaded, for review before merging.

    Prices in cents or renumbered products pass every row-level rule but shift whole distributions.
    For each feature, report the population stability index and the bucket whose share changed most.
    """
    layers = open_layers(spark, source)

    def compute_bucket_shares(table: str, name: str) -> DataFrame:
        sales = layers.bronze(table)
        share = col("lines") / sales.select(count("*")).scalar()
        return _count_feature_buckets(sales).select("trait", "class", share.alias(name))

    all_shares = union_all(
        [
            compute_bucket_shares(SALES, "usual_share"),
            compute_bucket_shares(NEXT_SALES, "delivered_share"),
        ]
    )
    bucket_shares = all_shares.groupBy("trait", "class").agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in ("usual_share", "delivered_share")
        )
    )
    baseline, incoming = (
        greatest(name, lit(MIN_SHARE)) for name in ("usual_share", "delivered_share")
    )
    share_change = struct(F.abs(col("delivered_share") - col("usual_share")), "class")
    return (
        bucket_shares.groupBy("trait")
        .agg(
            F.sum((incoming - baseline) * ln(incoming / baseline)).alias(
                "stability_index"
            ),
            max_by(
                struct("class", "usual_share", "delivered_share"), share_change
            ).alias("most_moved"),
        )
        .select(
            "trait",
            "stability_index",
            (col("stability_index") >= DRIFT_THRESHOLD).alias("drifted"),
            "most_moved.*",
        )
    )

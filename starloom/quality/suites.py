"""Post-load data quality suites and their audit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from starloom.functions.columns import any_of
from starloom.functions.measures import total, sum_if
from starloom.functions.predicates import (
    amounts_inconsistent,
    has_outer_spaces,
    out_of_order,
    out_of_range,
)
from starloom.operators.checks import Rule, distinct_values, rule_report
from starloom.operators.rows import prepend_labels, union_all
from starloom.plans.gold import DIMENSIONS, Dimension
from starloom.plans.layers import Layers, Source, open_layers, get_output_warehouse
from starloom.plans.silver import SALES_MEASURES
from starloom.quality.rules import (
    CODED_COLUMNS,
    EARLIEST_BIRTHDATE,
    SALES_DATE_RANGE,
    TRIMMED_COLUMNS,
)
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES, SILVER_SCHEMAS

SILVER_REPORT = "audit.silver_quality_report"
GOLD_REPORT = "audit.gold_quality_report"


def silver_suite(layers: Layers) -> DataFrame:
    """Run eleven checks and five value profiles, and return the number of findings for each.

    Order dates and amounts are checked in bronze because cleaning masks the original errors.
    """
    invalid_birthdate = out_of_range("bdate", EARLIEST_BIRTHDATE, layers.as_of.date())
    rules = {table: {} for table in SILVER_SCHEMAS} | {
        CUSTOMERS: {"customer_id": Rule(distinct=["cst_id"], as_key=True)},
        PRODUCTS: {
            "product_id": Rule(distinct=["prd_id"], as_key=True),
            "product_cost": Rule(out_of_range("prd_cost", low=0, flag_null=True)),
            "product_period": Rule(out_of_order("prd_start_dt", ["prd_end_dt"])),
        },
        SALES: {"ship_date": Rule(out_of_order("sls_order_dt", ["sls_ship_dt"]))},
        DEMOGRAPHICS: {"birthdate": Rule(invalid_birthdate, ["bdate"])},
    }
    for name, (table, columns) in TRIMMED_COLUMNS.items():
        rules[table][name] = Rule(any_of(map(has_outer_spaces, columns)))
    for name, (table, columns) in CODED_COLUMNS.items():
        rules[table][name] = Rule(distinct=columns, profile=True)
    raw_sales_rules = {
        "order_date": Rule(out_of_range("sls_order_dt", *SALES_DATE_RANGE)),
        "amounts": Rule(amounts_inconsistent(*SALES_MEASURES), SALES_MEASURES),
    }
    silver_checks = [
        (layers.silver(table), table_rules) for table, table_rules in rules.items()
    ]
    return rule_report([*silver_checks, (layers.bronze(SALES), raw_sales_rules)])


def _find_duplicate_values(
    layers: Layers, dimension: Dimension, column: str
) -> DataFrame:
    counts = distinct_values(layers.dimension(dimension), [column]).agg(
        total("row_count").alias("rows_checked"),
        count_if((col("row_count") > 1) & isnotnull(column)).alias("violations"),
    )
    return prepend_labels(counts, check_name=column, table_name=dimension.table)


def gold_suite(layers: Layers) -> DataFrame:
    """Run eight star schema checks covering key uniqueness, referential integrity and join fan-out.

    The four fact table checks share a single pass, weighting each sales line by the fact rows it produces.
    """
    sales_line_count = layers.silver(SALES).select(count("*")).scalar()
    no_customer = ~col("has_customer_key")
    no_product = ~col("has_product_key")
    fact_checks = (
        layers.link_counts()
        .agg(
            total("lines").alias("rows_checked"),
            sum_if(no_customer, "lines").alias("no_customer"),
            sum_if(no_product, "lines").alias("no_product"),
            sum_if(no_customer | no_product, "lines").alias("orphans"),
        )
        .withColumn("extra_rows", col("rows_checked") - sales_line_count)
        .unpivot("rows_checked", None, "check_name", "violations")
    )
    key_checks = [
        _find_duplicate_values(layers, dimension, column)
        for dimension in DIMENSIONS
        for column in (dimension.surrogate_key, dimension.natural_key)
    ]
    checks = union_all(
        [*key_checks, prepend_labels(fact_checks, table_name="fact_sales")]
    )
    return checks.withColumn("passed", col("violations") == 0)


def silver_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the silver suite, store its report and return the stored rows."""
    return get_output_warehouse(spark, source).full_refresh(
        silver_suite(open_layers(spark, source)), SILVER_REPORT
    )


def gold_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the gold suite, store its report and return the stored rows."""
    return get_output_warehouse(spark, source).full_refresh(
        gold_suite(open_layers(spark, source)), GOLD_REPORT
    )

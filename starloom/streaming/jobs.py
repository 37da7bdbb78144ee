"""Streaming jobs that each watch a directory of Parquet files. See ``sinks`` for the ``every`` trigger interval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.loads.full import lookup_stored_dimension_keys
from starloom.operators.dedupe import surviving_record
from starloom.operators.joins import lookup_key
from starloom.operators.rows import drop_null_keys
from starloom.plans.silver import clean_sales, standardize_customers
from starloom.quality.monitoring import count_violations
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    EXTRACT_LINES,
    INPUT_SCHEMAS,
    SALES,
)
from starloom.session import run_in_parallel
from starloom.sources.csv_files import REJECTION_COLUMNS, parse_lines
from starloom.sources.files import HadoopFileSystem
from starloom.sources.tables import select_data_lines
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import (
    append_rows,
    append_updates,
    read_inbox,
    overwrite_aggregates,
    upsert_rows,
)

# Streams write to dedicated tables so that a full refresh never replaces a table they are using.
LIVE_RAW_SALES = "bronze.live_sales"
LIVE_SALES = "silver.live_sales"
LIVE_REJECTED_LINES = "audit.live_rejected_sales"
LIVE_DISTINCT_SALES = "silver.live_distinct_sales"
LIVE_CUSTOMERS = "silver.live_customers"
LIVE_FACT = "gold.live_fact_sales"
LIVE_DAILY_SALES = "gold.live_daily_sales"
LIVE_QUALITY_COUNTS = "audit.live_quality_counts"


def start_sales_ingestion_streams(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Parse incoming sales lines into bronze, quarantine invalid lines and clean bronze into silver."""
    spark = warehouse.spark
    lineage_cols = ["file_id", "line_no"]
    parsed_df = parse_lines(
        select_data_lines(
            read_inbox(spark, input_dir, INPUT_SCHEMAS[EXTRACT_LINES]), SALES
        ),
        BRONZE_SCHEMAS[SALES],
    )
    valid_df = parsed_df.filter("reason IS NULL").select(
        *lineage_cols, *BRONZE_SCHEMAS[SALES].names
    )
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        *lineage_cols, *REJECTION_COLUMNS
    )
    ingestion_queries = run_in_parallel(
        spark,
        lambda: append_rows(valid_df, warehouse, LIVE_RAW_SALES, every),
        lambda: append_rows(rejected_df, warehouse, LIVE_REJECTED_LINES, every),
    )
    bronze_df = read_inbox(
        spark, warehouse.published(LIVE_RAW_SALES).folder, valid_df.schema
    )
    return [
        *ingestion_queries,
        append_rows(clean_sales(bronze_df), warehouse, LIVE_SALES, every),
    ]


def start_fact_sales_stream(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Clean raw sales lines, look up their keys in the stored dimensions and append them to the fact table.

    Hot keys are detected from the last entry in ``input_dir``. Their rows skip the shuffle at any dimension size.
    """
    spark = warehouse.spark
    sales_df = clean_sales(read_inbox(spark, input_dir, BRONZE_SCHEMAS[SALES]))
    sample_paths = [
        f"{input_dir}/{name}"
        for name in HadoopFileSystem(spark, input_dir).names_in(input_dir)[-1:]
    ]
    sample_df = (
        spark.read.schema(BRONZE_SCHEMAS[SALES]).parquet(
            *sample_paths, recursiveFileLookup=True
        )
        if sample_paths
        else None
    )
    return append_rows(
        lookup_stored_dimension_keys(warehouse, sales_df, sample_df),
        warehouse,
        LIVE_FACT,
        every,
    )


def start_customers_stream(
    warehouse: Warehouse,
    input_dir: str,
    every: str | None = None,
    max_batches: int = 32,
) -> StreamingQuery:
    """Maintain one cleaned row per customer ID, regardless of the order in which raw records arrive.

    The state stores each ID's surviving record uncleaned, because later records are compared on raw values.
    """
    raw_df = drop_null_keys(
        read_inbox(warehouse.spark, input_dir, BRONZE_SCHEMAS[CUSTOMERS]), ["cst_id"]
    )
    value_cols = [column for column in raw_df.columns if column != "cst_id"]
    deduplicated_df = (
        raw_df.groupBy("cst_id")
        .agg(
            surviving_record(value_cols, "cst_create_date").alias("winner"),
            count("*").alias("records"),
        )
        .select("cst_id", "winner.*", "records")
    )
    return upsert_rows(
        standardize_customers(deduplicated_df),
        warehouse,
        LIVE_CUSTOMERS,
        "cst_id",
        every,
        max_batches,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and
    is stable across replays, so a row is new if it has been seen with only one timestamp.
    """
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_distinct_sales_stream(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate, clean and append raw sales lines. Duplicates are dropped no matter how late they arrive."""
    deduplicated_df = deduplicate_stream(
        read_inbox(warehouse.spark, input_dir, BRONZE_SCHEMAS[SALES])
    )
    return append_updates(
        clean_sales(deduplicated_df), warehouse, LIVE_DISTINCT_SALES, every
    )


def start_daily_sales_stream(
    warehouse: Warehouse,
    input_dir: str,
    products_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain line count, quantity and revenue by order date and product category.

    ``products_df`` is re-read for every micro-batch, so it should be materialized.
    """
    sales_df = drop_null_keys(
        clean_sales(read_inbox(warehouse.spark, input_dir, BRONZE_SCHEMAS[SALES])),
        ["sls_order_dt"],
    )
    daily_sales_df = (
        lookup_key(sales_df, products_df, {"sls_prd_key": "product_number"}, "category")
        .groupBy(col("sls_order_dt").alias("order_date"), "category")
        .agg(
            count("*").alias("lines"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )
    return overwrite_aggregates(daily_sales_df, warehouse, LIVE_DAILY_SALES, every)


def start_quality_counts_stream(
    warehouse: Warehouse,
    input_dir: str,
    customer_ids_df: DataFrame,
    every: str | None = None,
    alert_percent: int = 2,
) -> StreamingQuery:
    """Maintain raw sales violation counts by order month and rule, flagging rates above ``alert_percent``.

    ``customer_ids_df`` has one row per known ``cst_id``. It is re-read for every micro-batch, so it
    should be materialized.
    """
    raw_df = read_inbox(warehouse.spark, input_dir, BRONZE_SCHEMAS[SALES])
    counts_df = count_violations(
        raw_df, customer_ids_df, month_start("ordered")
    ).withColumnRenamed("period", "order_month")
    exceeds_threshold = col("violations") * 100 > col("lines") * alert_percent
    return overwrite_aggregates(
        counts_df.withColumn("alert", exceeds_threshold),
        warehouse,
        LIVE_QUALITY_COUNTS,
        every,
    )

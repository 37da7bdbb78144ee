"""Replay a stored table through a streaming job in several batches.

The job is stopped after each batch and restarted for the next. This backfills a streaming table
from historical data and demonstrates that neither batching nor restarts affect the result.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom.loads.audit import run_load
from starloom.loads.full import dimension_steps
from starloom.plans.gold import PRODUCT
from starloom.plans.layers import Layers
from starloom.schemas import CUSTOMERS, EXTRACT_LINES, SALES
from starloom.sources.files import HadoopFileSystem
from starloom.sources.staging import materialize, new_staging_path
from starloom.sources.tables import read_input
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs


def _split_into_deliveries(
    df: DataFrame, num_batches: int, seed: int
) -> list[DataFrame]:
    """Split ``df`` by a hash of file name and row index, which is stable across scans and spreads out duplicates."""
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        df = materialize(df)
        file_metadata = df.metadataColumn("_metadata")
    bucket = pmod(
        xxhash64(lit(seed), file_metadata["file_name"], file_metadata["row_index"]),
        lit(num_batches),
    )
    return [df.filter(bucket == batch_index) for batch_index in range(num_batches)]


def replay(
    df: DataFrame, run_job: Callable[[str], object], num_batches: int = 3, seed: int = 0
) -> None:
    """Split ``df`` into random batches and call ``run_job(input_dir)`` after each lands in the input directory."""
    replay_dir = new_staging_path(df.sparkSession, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    fs = HadoopFileSystem(df.sparkSession, replay_dir)
    fs.make_folder(input_dir)
    # Write each batch separately, since a single partitioned write would sort all rows by batch.
    for batch_index, batch_df in enumerate(
        _split_into_deliveries(df, num_batches, seed)
    ):
        batch_df.write.parquet(f"{staging_dir}/{batch_index}")
        fs.move(f"{staging_dir}/{batch_index}", f"{input_dir}/{batch_index}")
        run_job(input_dir)


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV extract lines and return the cleaned sales with their file ID and line number."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_input(spark, data_dir, EXTRACT_LINES),
        lambda input_dir: jobs.start_sales_ingestion_streams(warehouse, input_dir),
    )
    return warehouse.scan(jobs.LIVE_SALES)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both dimensions, join the replayed sales to them and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    layers = Layers.from_folder(spark, data_dir)
    run_load(warehouse, [dimension_steps(warehouse, layers)])
    replay(
        layers.bronze(SALES),
        lambda input_dir: jobs.start_fact_sales_stream(warehouse, input_dir),
    )
    return warehouse.scan(jobs.LIVE_FACT)


def stream_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw customer records and return the cleaned customers with their record counts."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_input(spark, data_dir, CUSTOMERS),
        lambda input_dir: jobs.start_customers_stream(warehouse, input_dir),
    )
    return warehouse.scan(jobs.LIVE_CUSTOMERS)


def stream_distinct_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw sales and return the deduplicated, cleaned lines."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_input(spark, data_dir, SALES),
        lambda input_dir: jobs.start_distinct_sales_stream(warehouse, input_dir),
    )
    return warehouse.scan(jobs.LIVE_DISTINCT_SALES).drop("batch")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw sales and return the totals by order date and category."""
    warehouse = Warehouse.scratch(spark)
    layers = Layers.from_folder(spark, data_dir)
    products_df = materialize(
        layers.members(PRODUCT, "product_number", "category").drop("product")
    )
    replay(
        layers.bronze(SALES),
        lambda input_dir: jobs.start_daily_sales_stream(
            warehouse, input_dir, products_df
        ),
    )
    return warehouse.scan(jobs.LIVE_DAILY_SALES)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw sales and return the violation counts and alerts by order month and rule."""
    warehouse = Warehouse.scratch(spark)
    layers = Layers.from_folder(spark, data_dir)
    customer_ids_df = materialize(layers.bronze(CUSTOMERS).select("cst_id").distinct())
    replay(
        layers.bronze(SALES),
        lambda input_dir: jobs.start_quality_counts_stream(
            warehouse, input_dir, customer_ids_df
        ),
    )
    return warehouse.scan(jobs.LIVE_QUALITY_COUNTS)

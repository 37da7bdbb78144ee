"""Profiling and validation of raw data from the source systems."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import profile_columns
from starloom.operators.rows import prepend_labels, union_all
from starloom.plans.layers import Source, open_layers
from starloom.quality.rules import DECLARED_TEXT_WIDTH
from starloom.schemas import BRONZE_SCHEMAS, EXTRACT_LINES
from starloom.sources.csv_files import REJECTION_COLUMNS, parse_lines
from starloom.sources.tables import select_data_lines, read_input
from starloom.sources.warehouse import Warehouse

REJECTED_LINES = "audit.rejected_csv_lines"


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact statistics for every bronze column, including text values that exceed the declared width."""
    layers = open_layers(spark, source)
    return union_all(
        prepend_labels(
            profile_columns(layers.bronze(table), DECLARED_TEXT_WIDTH), table_name=table
        )
        for table in BRONZE_SCHEMAS
    ).drop("total_length")


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the CSV lines that a bronze load would reject and return them with their location and reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extract_lines = read_input(spark, data_dir, EXTRACT_LINES)
    rejected_df = union_all(
        parse_lines(select_data_lines(extract_lines, table), schema)
        .filter("reason IS NOT NULL")
        .select("file_id", "line_no", "extract_name", *REJECTION_COLUMNS)
        for table, schema in BRONZE_SCHEMAS.items()
    )
    return warehouse.full_refresh(rejected_df, REJECTED_LINES)

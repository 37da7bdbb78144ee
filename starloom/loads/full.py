"""Full refreshes of each layer, and of the whole warehouse from CSV files to a quality-checked star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when, year

from starloom.functions.dates import month_start
from starloom.loads.audit import Step, sequential_phases, run_load, table_step
from starloom.operators.joins import broadcast_rows
from starloom.operators.rows import (
    rebalance_by,
    get_shuffle_partitions,
    with_concurrent_writers,
)
from starloom.plans.gold import CUSTOMER, PRODUCT, build_fact_sales
from starloom.plans.gold_views import SLICES_PER_TASK, build_star_view_queries
from starloom.plans.layers import Layers, StoredBronze, StoredGold, StoredSilver
from starloom.plans.summaries import summarize_months, with_order_month
from starloom.quality.suites import GOLD_REPORT, SILVER_REPORT, gold_suite, silver_suite
from starloom.schemas import (
    BRONZE_SCHEMAS,
    DEFAULT_LOAD_TIME,
    EXTRACTS,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.session import run_in_parallel
from starloom.sources.csv_files import REJECTION_COLUMNS, parse_lines, read_lines
from starloom.sources.files import HadoopFileSystem
from starloom.sources.warehouse import TableFiles, Warehouse

FACT_TABLE = "gold.fact_sales"
MONTHLY_SUMMARY = "gold.monthly_product_summary"
# The fact table is partitioned by year, and also by month if it receives incremental merges.
FACT_PARTITION_COLUMNS = ("order_year", "order_month")


def create_warehouse(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the layers and the empty bronze and silver tables, keeping existing ones unless ``reset`` is set."""
    warehouse.create_layers(reset)
    schemas = {f"bronze.{table}": schema for table, schema in BRONZE_SCHEMAS.items()}
    schemas |= {f"silver.{table}": schema for table, schema in SILVER_SCHEMAS.items()}
    run_in_parallel(
        warehouse.spark,
        *(partial(warehouse.ensure_table, *table) for table in schemas.items()),
    )


def find_extracts(spark: SparkSession, folders: Sequence[str]) -> dict[str, str]:
    """Each bronze table's extract, such as ``cust_info.csv``, or a folder ``cust_info`` or ``extract=cust_info``."""
    entries = [
        (folder, name)
        for folder in folders
        for name in HadoopFileSystem(spark, folder).names_in(folder)
    ]
    paths = {}
    for table, extract in EXTRACTS.items():
        expected_names = (extract, f"extract={extract}")
        matches = [
            f"{folder}/{name}"
            for folder, name in entries
            if name.lower().split(".")[0] in expected_names
        ]
        if len(matches) != 1:
            raise FileNotFoundError(
                f"Expected one {extract} extract in {', '.join(folders)}, but found {len(matches)}"
            )
        paths[table] = matches[0]
    return paths


def rejected_lines_table(table: str) -> str:
    """Return the name of the audit table holding the lines rejected by a bronze table's latest load."""
    return f"audit.rejected_{table}"


def stage_extract(warehouse: Warehouse, table: str, path: str) -> list[TableFiles]:
    """Parse the CSV files at ``path`` once, staging the bronze table and its rejected lines."""
    bronze_table = f"bronze.{table}"
    rejected_table = rejected_lines_table(table)
    rejection_cols = ["source_file", *REJECTION_COLUMNS]
    is_rejected = isnotnull("reason")
    routed_df = parse_lines(
        read_lines(warehouse.spark, path), BRONZE_SCHEMAS[table]
    ).select(
        when(is_rejected, rejected_table).otherwise(bronze_table).alias("destination"),
        *BRONZE_SCHEMAS[table].names,
        *(when(is_rejected, col(column)).alias(column) for column in rejection_cols),
    )
    return warehouse.stage_split(
        routed_df,
        "destination",
        {bronze_table: BRONZE_SCHEMAS[table].names, rejected_table: rejection_cols},
    )


def bronze_steps(
    warehouse: Warehouse, paths: Mapping[str, str], max_rejected_percent: float = 100
) -> list[Step]:
    return [
        Step(
            f"bronze.{table}",
            partial(stage_extract, warehouse, table, path),
            max_rejected_percent,
        )
        for table, path in paths.items()
    ]


def silver_steps(warehouse: Warehouse, layers: Layers) -> list[Step]:
    return [
        table_step(warehouse, f"silver.{table}", partial(layers.silver, table))
        for table in SILVER_SCHEMAS
    ]


def lookup_stored_dimension_keys(
    warehouse: Warehouse, sales_df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Build fact rows from cleaned sales lines (batch or streaming), using the stored dimensions' surrogate keys."""
    gold = StoredGold(warehouse)
    return build_fact_sales(
        sales_df, gold.dimension(PRODUCT), gold.dimension(CUSTOMER), reference_df
    )


def with_order_periods(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumns(
        {"order_year": year("order_date"), "order_month": month_start("order_date")}
    )


def dimension_steps(warehouse: Warehouse, layers: Layers) -> list[Step]:
    return [
        table_step(
            warehouse, f"gold.{dimension.table}", partial(layers.dimension, dimension)
        )
        for dimension in (CUSTOMER, PRODUCT)
    ]


def gold_steps(
    warehouse: Warehouse, layers: Layers, by_month: bool = False
) -> list[Step]:
    """Create steps that load both dimensions and the fact table with consistent keys and publish them together.

    Surrogate keys change between loads, so joining an old fact table to new dimensions would silently
    attribute sales to the wrong customers and products.
    """

    def stage_fact() -> list[TableFiles]:
        fact_df = with_order_periods(layers.fact_sales())
        if by_month:
            return [
                warehouse.stage(
                    rebalance_by(fact_df, "order_month"),
                    FACT_TABLE,
                    *FACT_PARTITION_COLUMNS,
                )
            ]
        return [
            warehouse.stage(
                with_concurrent_writers(fact_df.drop("order_month")),
                FACT_TABLE,
                "order_year",
            )
        ]

    return [
        replace(step, joint=True)
        for step in (*dimension_steps(warehouse, layers), Step(FACT_TABLE, stage_fact))
    ]


def summary_step(warehouse: Warehouse, layers: Layers) -> Step:
    def build_summary() -> DataFrame:
        return rebalance_by(
            summarize_months(with_order_month(layers.silver(SALES))), "order_month"
        )

    return table_step(warehouse, MONTHLY_SUMMARY, build_summary, "order_month")


def refresh_bronze(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    max_rejected_percent: float | None = None,
) -> str:
    """Overwrite each bronze table in ``paths`` from its CSV files and return the batch id.

    Malformed lines are quarantined. If ``max_rejected_percent`` is set, the extracts are loaded
    sequentially, and the first to exceed it fails the batch.
    """
    if max_rejected_percent is None:
        return run_load(warehouse, [bronze_steps(warehouse, paths)])
    return run_load(
        warehouse,
        sequential_phases(bronze_steps(warehouse, paths, max_rejected_percent)),
    )


def import_bronze(warehouse: Warehouse, layers: Layers) -> str:
    """Overwrite the bronze tables with raw tables that are already typed, and return the batch id."""
    steps = [
        table_step(warehouse, f"bronze.{table}", partial(layers.bronze, table))
        for table in BRONZE_SCHEMAS
    ]
    return run_load(warehouse, [steps])


def refresh_silver(warehouse: Warehouse, layers: Layers | None = None) -> str:
    """Rebuild the silver tables from the stored bronze layer or from ``layers``, and return the batch id."""
    layers = layers or StoredBronze(warehouse)
    batch_id = run_load(warehouse, [silver_steps(warehouse, layers)])
    warehouse.record_load_time(layers.as_of)
    return batch_id


def refresh_gold(
    warehouse: Warehouse, layers: Layers | None = None, by_month: bool = False
) -> str:
    """Materialize the star schema from the stored silver layer or from ``layers``, and return the batch id.

    ``by_month`` partitions the fact table by month up front, which the first merge would otherwise have to do.
    """
    return run_load(
        warehouse, [gold_steps(warehouse, layers or StoredSilver(warehouse), by_month)]
    )


def publish_star_views(warehouse: Warehouse, slices: int | None = None) -> None:
    """Publish the star schema as views over the silver tables, sorting each dimension in ``slices`` parts.

    Views are never stale, but every query recomputes the surrogate keys. Prefer ``refresh_gold`` if
    the star schema is read more often than it is loaded. Slices vary in size, so by default there are
    several per shuffle partition. The session's broadcast threshold determines how many of each
    dimension's most frequent keys the fact view looks up without a shuffle.
    """
    slices = slices or SLICES_PER_TASK * get_shuffle_partitions(warehouse.spark)
    for view, query in build_star_view_queries(
        warehouse.qualify, slices, broadcast_rows(warehouse.spark, columns=2)
    ).items():
        warehouse.publish_view(query, f"gold.{view}")


def refresh_warehouse(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    as_of: datetime = DEFAULT_LOAD_TIME,
    max_rejected_percent: float = 100,
    batch_id: str | None = None,
    gold_as_views: bool = False,
) -> str:
    """Load all layers from CSV files, write both quality reports and return the batch id.

    Failed quality checks do not stop the run. Passing the id of an unfinished batch resumes it with
    its original load time. The monthly summary is rebuilt if the warehouse has one, since later
    merges only update the rows they affect.
    """
    create_warehouse(warehouse)
    if batch_id is None:
        batch_id = uuid4().hex
        warehouse.record_load_time(as_of, batch_id)
    elif (as_of := warehouse.load_time(batch_id)) is None:
        raise ValueError(
            f"The warehouse at {warehouse.root} has no batch {batch_id} to resume"
        )

    silver = StoredSilver(warehouse, as_of)
    gold = StoredGold(warehouse, as_of)
    downstream_steps = [] if gold_as_views else gold_steps(warehouse, silver)
    downstream_steps.append(
        table_step(warehouse, SILVER_REPORT, partial(silver_suite, silver))
    )
    if warehouse.published(MONTHLY_SUMMARY):
        downstream_steps.append(summary_step(warehouse, silver))
    if gold_as_views:
        publish_star_views(warehouse)
    phases = [
        bronze_steps(warehouse, paths, max_rejected_percent),
        silver_steps(warehouse, StoredBronze(warehouse, as_of)),
        downstream_steps,
        [table_step(warehouse, GOLD_REPORT, partial(gold_suite, gold))],
    ]
    run_load(warehouse, phases, batch_id)
    warehouse.record_load_time(as_of)
    return batch_id

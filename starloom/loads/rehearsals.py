"""Dry-run jobs: each runs one type of load on an input directory and reports what was stored.

They let a team test a delivery or a recovery at full scale without touching the production warehouse.
Each job uses a new scratch warehouse in the cluster's shared directory unless a warehouse is provided.
"""

from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    isnull,
    lit,
    pmod,
    to_date,
    year,
)

from starloom.functions.measures import total, sum_each
from starloom.loads import full, incremental
from starloom.loads.audit import LoadFailed, Step, load_audit, run_load, table_step
from starloom.loads.compaction import compact, count_small_files
from starloom.loads.deliveries import load_delivery
from starloom.operators.joins import enrich
from starloom.operators.profiling import count_missing_cells, profile_columns
from starloom.operators.rows import prepend_labels, rebalance_by, union_all
from starloom.plans.layers import Layers, StoredGold, StoredSilver
from starloom.plans.silver import clean_customers, clean_sales
from starloom.plans.summaries import with_order_month
from starloom.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    EXTRACT_LINES,
    EXTRACTS,
    GOLD_SCHEMAS,
    INT,
    LATE_CUSTOMERS,
    NEXT_CUSTOMERS,
    NEXT_PRODUCTS,
    NEXT_SALES,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    TEXT,
    schema_of,
)
from starloom.session import run_in_parallel
from starloom.sources.csv_files import write_extracts
from starloom.sources.staging import materialize, new_staging_path
from starloom.sources.tables import create_local_df, read_input
from starloom.sources.warehouse import LAYERS, TableFiles, Warehouse

# Name of the query written by each step of a silver and gold batch, in step order.
_JOB_NAMES = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
    *GOLD_SCHEMAS,
]


def land_delivery(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(BRONZE_SCHEMAS)
) -> dict[str, str]:
    """Write the delivered lines to the landing directory as CSV and return the path for each bronze table."""
    lines = read_input(spark, data_dir, EXTRACT_LINES).filter("line_no != 1")
    landing_dir = new_staging_path(spark, "landing")
    paths = write_extracts(
        lines, {EXTRACTS[table]: BRONZE_SCHEMAS[table] for table in tables}, landing_dir
    )
    return {table: paths[EXTRACTS[table]] for table in tables}


def count_stored_cells(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Return ``count_missing_cells`` by ``layer`` and ``table_name``, excluding partition columns."""
    counts = []
    for table in tables:
        layer, name = table.split(".")
        cell_counts = count_missing_cells(
            warehouse.scan(table).drop(*full.FACT_PARTITION_COLUMNS)
        )
        counts.append(prepend_labels(cell_counts, layer=layer, table_name=name))
    return union_all(counts)


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each catalog table in the three layers, with the table's row count."""
    tables = [table for layer in LAYERS for table in warehouse.tables(layer)]
    schema = schema_of(
        layer=TEXT, table_name=TEXT, column_name=TEXT, position=INT, data_type=TEXT
    )
    columns = [
        dict(
            zip(
                schema.names,
                (*table.split("."), name, position, data_type),
                strict=True,
            )
        )
        for table in tables
        for position, (name, data_type) in enumerate(warehouse.scan(table).dtypes, 1)
    ]
    column_metadata = create_local_df(warehouse.spark, columns, schema)
    return column_metadata.join(
        count_stored_cells(warehouse, tables), ["layer", "table_name"]
    ).select(*schema.names, "row_count")


def init_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a warehouse, load bronze and reset it; return metadata for the remaining empty tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.create_warehouse(warehouse)
    full.import_bronze(warehouse, Layers.from_folder(spark, data_dir))
    full.create_warehouse(warehouse, reset=True)
    return describe_warehouse(warehouse)


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the delivered sales files into bronze; return the stored rows, typed but not cleaned."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.refresh_bronze(warehouse, land_delivery(spark, data_dir, [SALES]))
    return warehouse.scan(f"bronze.{SALES}")


def load_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all six delivered extracts; return the load's row counts and a profile of each stored column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batch_id = full.refresh_bronze(warehouse, land_delivery(spark, data_dir))
    profiles = union_all(
        prepend_labels(
            profile_columns(warehouse.scan(f"bronze.{table}")), table_name=table
        )
        for table in BRONZE_SCHEMAS
    )
    return profiles.join(load_audit(warehouse, batch_id), "table_name").selectExpr(
        "table_name",
        "column_name",
        "row_count AS rows_loaded",
        "rows_rejected AS lines_rejected",
        "null_count",
        "distinct_count",
        "total_length",
    )


def load_bronze_stop_on_error(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_rejected_percent: float = 1,
) -> DataFrame:
    """Reload a populated bronze layer with a rejected-line threshold; return each table's load status.

    A table whose step failed keeps its previous rows, which are unrelated to this load and are not counted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    _, paths = run_in_parallel(
        spark,
        lambda: full.import_bronze(warehouse, Layers.from_folder(spark, data_dir)),
        lambda: land_delivery(spark, data_dir),
    )
    try:
        batch_id = full.refresh_bronze(warehouse, paths, max_rejected_percent)
    except LoadFailed as error:
        batch_id = error.batch_id
    table_stats = count_stored_cells(warehouse, warehouse.tables("bronze"))
    return (
        load_audit(warehouse, batch_id)
        .join(table_stats, ["layer", "table_name"])
        .selectExpr(
            "step",
            "table_name",
            "status",
            "rows_written + rows_rejected AS data_lines",
            "rows_rejected AS lines_rejected",
            "if(status = 'failed', NULL, row_count) AS rows_stored",
            "error_message",
        )
    )


def silver_categories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the silver categories table; return the stored rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.full_refresh(
        Layers.from_folder(spark, data_dir).silver(CATEGORIES), f"silver.{CATEGORIES}"
    )


def load_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and then reload silver; return the reload's audit records with each table's missing-value counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers.from_folder(spark, data_dir)
    full.refresh_silver(warehouse, layers)
    audit = load_audit(warehouse, full.refresh_silver(warehouse, layers))
    source_counts = union_all(
        prepend_labels(
            layers.bronze(table).selectExpr("count(*) AS rows_read"), table_name=table
        )
        for table in BRONZE_SCHEMAS
    )
    table_stats = count_stored_cells(
        warehouse, warehouse.tables("silver")
    ).withColumnRenamed("row_count", "rows_written")
    return (
        audit.select("step", "table_name", "status", "seconds")
        .join(source_counts, "table_name")
        .join(table_stats, "table_name")
        .select(
            "step",
            "table_name",
            "rows_read",
            "rows_written",
            "null_cells",
            "na_cells",
            "status",
            "seconds",
        )
    )


def publish_gold_views(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema as views; return their profiles before and after reloading customers."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def profile_views(stage: str) -> DataFrame:
        profiles = union_all(
            prepend_labels(
                profile_columns(warehouse.scan(f"gold.{view}")),
                stage=stage,
                view_name=view,
            )
            for view in GOLD_SCHEMAS
        )
        return profiles.select(
            "stage",
            "view_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
        )

    full.refresh_silver(warehouse, Layers.from_folder(spark, data_dir))
    full.publish_star_views(warehouse)
    profiles_before = materialize(profile_views("before"))
    warehouse.full_refresh(
        clean_customers(read_input(spark, data_dir, NEXT_CUSTOMERS)),
        f"silver.{CUSTOMERS}",
    )
    return union_all([profiles_before, profile_views("after")])


def store_gold_star(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema; return fact totals and referential integrity metrics per order year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.refresh_gold(warehouse, Layers.from_folder(spark, data_dir))
    # Surrogate keys are only assigned when the natural key matched, so a null here means an orphaned fact row.
    enriched_fact = StoredGold(warehouse).fact_with("customer_id", "product_number")
    return enriched_fact.groupBy(year("order_date").alias("order_year")).agg(
        count("*").alias("fact_rows"),
        *sum_each("sales_amount", "quantity"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("product_number").alias("products"),
        count_if(isnull("customer_id")).alias("rows_without_customer"),
        count_if(isnull("product_number")).alias("rows_without_product"),
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and validate the whole warehouse from the delivery; return the fact table with key attributes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.refresh_warehouse(warehouse, land_delivery(spark, data_dir))
    attributes = [
        "customer_key",
        "product_key",
        "customer_id",
        "country",
        "gender",
        "product_number",
        "category",
    ]
    return (
        StoredGold(warehouse).fact_with(*attributes).drop("shipping_date", "due_date")
    )


class _SimulatedCrash(BaseException):
    """Simulates a process crash: the run ends without any handler logging the failure."""


def _crash_after_write(step: Step) -> Step:
    def stage_and_crash() -> Sequence[TableFiles]:
        step.stage()
        raise _SimulatedCrash

    return replace(step, stage=stage_and_crash)


def warehouse_resume_after_stop(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Crash a load after silver sales are written, then rerun it twice; return each step's history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batch_id = uuid4().hex

    def build_phases(target: Warehouse) -> list[list[Step]]:
        return [
            full.silver_steps(target, Layers.from_folder(spark, data_dir)),
            full.gold_steps(target, StoredSilver(target)),
        ]

    silver_steps, gold_steps = build_phases(warehouse)
    crashing_steps = [
        _crash_after_write(step) if step.table == f"silver.{SALES}" else step
        for step in silver_steps
    ]
    with suppress(_SimulatedCrash):
        run_load(warehouse, [crashing_steps, gold_steps], batch_id)
    for _ in range(2):
        reopened = warehouse.reopen()
        run_load(reopened, build_phases(reopened), batch_id)
    table_stats = count_stored_cells(
        warehouse, [*warehouse.tables("silver"), *warehouse.tables("gold")]
    )
    return (
        load_audit(warehouse, batch_id)
        .join(table_stats, ["layer", "table_name"])
        .select(
            "step",
            element_at(lit(_JOB_NAMES), col("step")).alias("job_name"),
            col("run").alias("finished_in_run"),
            "attempts",
            "row_count",
            "null_cells",
        )
    )


def replace_after_failure(
    warehouse: Warehouse,
    table: str,
    initial_df: DataFrame,
    failing_df: DataFrame,
    valid_df: DataFrame,
) -> DataFrame:
    """Load ``initial_df``, attempt an overwrite with ``failing_df``, then overwrite with ``valid_df``.

    ``failing_df`` must fail during the write; the error is recorded in the load log.
    Returns the table contents at each ``stage``: ``after_failure`` and ``after_refresh``.
    """

    def refresh(df: DataFrame) -> None:
        run_load(warehouse, [[table_step(warehouse, table, lambda: df)]])

    warehouse.full_refresh(initial_df, table)
    try:
        refresh(failing_df)
    except LoadFailed:
        after_failure = prepend_labels(warehouse.scan(table), stage="after_failure")
    else:
        raise ValueError("The faulty rows were loaded without an error")
    refresh(valid_df)
    return union_all(
        [after_failure, prepend_labels(warehouse.scan(table), stage="after_refresh")]
    )


def upsert_customers_stable_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write customers with surrogate keys, then upsert the next extract twice; return the stored rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _, extract = run_in_parallel(
        spark,
        lambda: incremental.store_keyed_customers(
            warehouse, clean_customers(read_input(spark, data_dir, CUSTOMERS))
        ),
        lambda: materialize(
            clean_customers(read_input(spark, data_dir, NEXT_CUSTOMERS))
        ),
    )
    incremental.upsert_customers(warehouse, extract)
    incremental.upsert_customers(warehouse, extract)
    return warehouse.scan(incremental.KEYED_CUSTOMERS).drop("first_load")


def merge_sales_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write sales partitioned by month, then merge the next delivery twice; return the stored order lines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    incremental.store_sales_by_month(
        warehouse, clean_sales(read_input(spark, data_dir, SALES))
    )
    delivery = clean_sales(read_input(spark, data_dir, NEXT_SALES))
    incremental.merge_orders(warehouse, delivery)
    incremental.merge_orders(warehouse, delivery)
    return warehouse.scan(incremental.STORED_SALES).select(*SILVER_SCHEMAS[SALES].names)


def merge_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, incrementally merge the next delivery into the fact table and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.refresh_gold(warehouse, Layers.from_folder(spark, data_dir), by_month=True)
    incremental.merge_orders_into_fact(
        warehouse, clean_sales(read_input(spark, data_dir, NEXT_SALES))
    )
    return StoredGold(warehouse).fact_sales()


def relink_orphan_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, add late-arriving customers and relink their sales; return the fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    late_records = read_input(spark, data_dir, LATE_CUSTOMERS)
    full.refresh_silver(warehouse, Layers.from_folder(spark, data_dir))
    full.refresh_gold(warehouse, by_month=True)
    incremental.add_late_customers(warehouse, late_records)
    incremental.relink_orphans(warehouse, late_records)
    return StoredGold(warehouse).fact_sales()


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the monthly product summary and update it with the next delivery; return the stored rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales = with_order_month(clean_sales(read_input(spark, data_dir, SALES)))
    incremental.store_monthly_summary(warehouse, sales)
    incremental.update_monthly_summary(
        warehouse, sales, clean_sales(read_input(spark, data_dir, NEXT_SALES))
    )
    return warehouse.scan(incremental.MONTHLY_SUMMARY).select(
        "order_month",
        "product_number",
        "lines",
        "orders",
        "quantity",
        "sales_amount",
        "changed",
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all layers, then load the next delivery twice; return the fact table with key attributes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    full.import_bronze(warehouse, Layers.from_folder(spark, data_dir))
    full.refresh_silver(warehouse)
    full.refresh_gold(warehouse, by_month=True)
    delivery = [
        read_input(spark, data_dir, table)
        for table in (NEXT_CUSTOMERS, NEXT_PRODUCTS, NEXT_SALES)
    ]
    load_delivery(warehouse, *delivery)
    load_delivery(warehouse, *delivery)
    attributes = ["customer_id", "marital_status", "product_number", "cost"]
    fact = StoredGold(warehouse).fact_with("product_key", "customer_key", *attributes)
    return fact.select(*GOLD_SCHEMAS["fact_sales"].names, *attributes)


class _FactPublishFailingWarehouse(Warehouse):
    """Simulates a storage failure mid-publish, after both dimensions are recorded but before the fact table is."""

    def note_files(self, files: TableFiles, publication: str | None = None) -> None:
        if files.table == full.FACT_TABLE:
            raise OSError("Rehearsed failure while the star was being published")
        super().note_files(files, publication)


def publish_star_as_one(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Republish the star schema with new surrogate keys, failing once midway; return totals after each attempt."""
    warehouse, next_extracts = warehouse or Warehouse.scratch(spark), {
        CUSTOMERS: NEXT_CUSTOMERS,
        PRODUCTS: NEXT_PRODUCTS,
    }
    rekeyed_layers = Layers(
        spark,
        lambda table: read_input(spark, data_dir, next_extracts.get(table, table)),
    )

    def read_published_totals(stage: str) -> DataFrame:
        enriched_fact = StoredGold(warehouse.reopen()).fact_with(
            "customer_id", "country", "product_number", "category"
        )
        totals = enriched_fact.groupBy("country", "category").agg(
            count("*").alias("lines"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("product_number").alias("products"),
            *sum_each("sales_amount"),
        )
        return prepend_labels(materialize(totals), stage=stage)

    full.refresh_gold(warehouse, Layers.from_folder(spark, data_dir))
    # The error is recorded in the load log.
    with suppress(LoadFailed):
        full.refresh_gold(
            _FactPublishFailingWarehouse(spark, warehouse.name, warehouse.parent),
            rekeyed_layers,
        )
    after_failure = read_published_totals("after_failure")
    full.refresh_gold(warehouse, rekeyed_layers)
    return union_all([after_failure, read_published_totals("after_publish")])


def warehouse_layer_commands(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the bronze, silver and reset CLI commands on a loaded warehouse; return table sizes after each."""
    # Import lazily to avoid a circular import: the CLI registers this job.
    from starloom.cli import main

    warehouse = warehouse or Warehouse.scratch(spark)
    full.import_bronze(warehouse, Layers.from_folder(spark, data_dir))
    _, paths = run_in_parallel(
        spark,
        lambda: full.refresh_silver(warehouse),
        lambda: land_delivery(spark, data_dir),
    )
    commands = {
        "bronze": ["--extracts", paths[SALES].rpartition("/")[0]],
        "silver": ["--as-of", warehouse.load_time().isoformat()],
        "reset": ["--yes"],
    }
    sizes = []
    for command, arguments in commands.items():
        if status := main(
            [
                command,
                *arguments,
                "--warehouse",
                warehouse.parent,
                "--name",
                warehouse.name,
            ]
        ):
            raise RuntimeError(f"The command {command} ended with status {status}")
        reopened = warehouse.reopen()
        table_stats = count_stored_cells(
            reopened, [*reopened.tables("bronze"), *reopened.tables("silver")]
        ).drop("na_cells")
        sizes.append(prepend_labels(materialize(table_stats), command=command))
    return union_all(sizes)


def compact_stored_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    appends: int = 8,
) -> DataFrame:
    """Append sales in ``appends`` batches, then compact twice; return totals and small-file counts per month."""
    warehouse, table = warehouse or Warehouse.scratch(spark), incremental.STORED_SALES
    sales = with_order_month(clean_sales(read_input(spark, data_dir, SALES)))
    batched_sales = materialize(
        sales.withColumn("append", pmod(F.hash(*sales.columns), lit(appends)))
    )
    warehouse.define_table(table, sales.schema, "order_month")
    for batch_index in range(appends):
        warehouse.append(
            rebalance_by(
                batched_sales.filter(col("append") == batch_index), "order_month"
            ),
            table,
        )

    files_before = warehouse.partition_files(table)
    compact(warehouse, table)
    compact(warehouse, table)
    files_after = warehouse.partition_files(table)
    unused_dirs = tuple(f"{folder}/" for folder in warehouse.unused_folders())
    schema = schema_of(
        month=TEXT,
        small_files_before=BIGINT,
        small_files_after=BIGINT,
        files_to_expire=BIGINT,
    )
    counts = (
        (
            month,
            count_small_files(sizes),
            count_small_files(files_after[month]),
            sum(path.startswith(unused_dirs) for path in sizes),
        )
        for month, sizes in files_before.items()
    )
    file_stats = create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in counts], schema
    )
    monthly_totals = (
        warehouse.scan(table)
        .groupBy("order_month")
        .agg(
            count("*").alias("lines"),
            count_distinct("sls_ord_num").alias("orders"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )
    return enrich(
        monthly_totals,
        file_stats.withColumn("month", to_date("month")),
        {"order_month": "month"},
        match_nulls=True,
    )

"""Load a sales warehouse from CRM and ERP extracts, and run checks, reports and models on it."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import JOBS, JOBS_BY_TOPIC, supports_warehouse, summary
from starloom.loads.audit import LoadFailed, load_audit
from starloom.loads.compaction import compact as compact_table
from starloom.loads.deliveries import load_delivery
from starloom.loads.full import (
    create_warehouse,
    find_extracts,
    refresh_bronze,
    refresh_silver,
    refresh_warehouse,
)
from starloom.loads.incremental import (
    add_late_customers,
    apply_delivery,
    relink_orphans,
)
from starloom.plans.layers import Layers, StoredBronze, StoredGold
from starloom.quality.suites import (
    GOLD_REPORT,
    SILVER_REPORT,
    gold_quality_report,
    silver_quality_report,
)
from starloom.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES
from starloom.session import build_session
from starloom.sources.csv_files import ingest_csv
from starloom.sources.tables import utc_now
from starloom.sources.warehouse import Warehouse


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    """Return the active SparkSession with its config unchanged, or create a new one."""
    return SparkSession.getActiveSession() or build_session(options.master)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse.open(_get_spark_session(options), options.name, options.warehouse)


def list_jobs(_options: argparse.Namespace) -> int:
    """List all jobs with their descriptions."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"\n{topic}")
        for job in jobs:
            print(f"  {job.__name__:30}{summary(job)}")
    return 0


def load(options: argparse.Namespace) -> int:
    """Rebuild bronze, silver and gold from CSV extracts and show the audit log and quality reports."""
    spark = _get_spark_session(options)
    warehouse = Warehouse(spark, options.name, options.warehouse)
    paths = find_extracts(spark, options.extracts)
    as_of = options.as_of or utc_now()
    try:
        batch_id = refresh_warehouse(
            warehouse,
            paths,
            as_of,
            options.max_rejected_percent,
            options.resume,
            options.gold_as_views,
        )
    except LoadFailed as exc:
        print(
            f"{exc}\nOnce the cause is fixed, go on with --resume {exc.batch_id}",
            file=sys.stderr,
        )
        return 1
    load_audit(warehouse, batch_id).orderBy("step").show(100, truncate=False)
    for report in (SILVER_REPORT, GOLD_REPORT):
        warehouse.scan(report).orderBy("check_name").show(100, truncate=False)
    return 0


def _report_batch(load_batch: Callable[[], str]) -> int:
    try:
        print(f"Batch {load_batch()} loaded")
    except (LoadFailed, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def bronze(options: argparse.Namespace) -> int:
    """Reload bronze from CSV extracts, leaving the other layers unchanged."""
    warehouse = Warehouse(_get_spark_session(options), options.name, options.warehouse)
    create_warehouse(warehouse)
    limit = options.max_rejected_percent
    return _report_batch(
        lambda: refresh_bronze(
            warehouse, find_extracts(warehouse.spark, options.extracts), limit
        )
    )


def silver(options: argparse.Namespace) -> int:
    """Rebuild silver from the stored bronze tables, leaving the other layers unchanged."""
    warehouse = _open_warehouse(options)
    return _report_batch(
        lambda: refresh_silver(
            warehouse, StoredBronze(warehouse, options.as_of or utc_now())
        )
    )


def reset(options: argparse.Namespace) -> int:
    """Drop all warehouse layers and create empty bronze and silver tables; no files are deleted."""
    create_warehouse(
        Warehouse(_get_spark_session(options), options.name, options.warehouse),
        reset=True,
    )
    return 0


def update(options: argparse.Namespace) -> int:
    """Load new customer and product extracts and a sales delivery through all layers, preserving surrogate keys."""
    warehouse = _open_warehouse(options)
    paths = {
        CUSTOMERS: options.customers,
        PRODUCTS: options.products,
        SALES: options.delivery,
    }
    extract_dfs = [
        ingest_csv(warehouse.spark, path, BRONZE_SCHEMAS[table])
        for table, path in paths.items()
    ]
    return _report_batch(lambda: load_delivery(warehouse, *extract_dfs))


def compact(options: argparse.Namespace) -> int:
    """Compact the small files of a partitioned table."""
    print(
        f"{options.table}: {len(compact_table(_open_warehouse(options), options.table))} partitions rewritten"
    )
    return 0


def merge(options: argparse.Namespace) -> int:
    """Merge late-arriving customers or new and corrected orders from CSV; one bad line rejects its whole delivery."""
    if not (options.customers or options.delivery):
        print("Nothing to merge: pass --customers, --delivery or both", file=sys.stderr)
        return 2
    spark = _get_spark_session(options)
    warehouse = Warehouse.open(spark, options.name, options.warehouse)
    if options.customers:
        customers_df = ingest_csv(spark, options.customers, BRONZE_SCHEMAS[CUSTOMERS])
        num_added = add_late_customers(warehouse, customers_df)
        print(
            f"{num_added} customer keys added, {len(relink_orphans(warehouse, customers_df))} months of the fact relinked"
        )
    if options.delivery:
        for table, partitions in apply_delivery(
            warehouse, ingest_csv(spark, options.delivery, BRONZE_SCHEMAS[SALES])
        ).items():
            print(f"{table}: {len(partitions)} partitions rewritten")
    return 0


def check(options: argparse.Namespace) -> int:
    """Run the silver and gold quality suites, and exit with status 1 if a required check fails."""
    spark = _get_spark_session(options)
    layers = StoredGold(
        Warehouse.open(spark, options.name, options.warehouse), options.as_of
    )
    check_results = {}
    for suite in (silver_quality_report, gold_quality_report):
        report_df = suite(spark, layers)
        report_df.orderBy("check_name").show(100, truncate=False)
        check_results.update(
            report_df.select("check_name", "passed").dropna().collect()
        )
    if unknown_checks := [
        name for name in options.require if name not in check_results
    ]:
        print(f"No such check: {', '.join(unknown_checks)}", file=sys.stderr)
        return 2
    if failed_checks := [
        name
        for name in options.require or sorted(check_results)
        if not check_results[name]
    ]:
        print(f"Failed checks: {', '.join(failed_checks)}", file=sys.stderr)
        return 1
    return 0


def run(options: argparse.Namespace) -> int:
    """Run a job and either preview its result or write it to Parquet."""
    job = JOBS[options.job]
    if options.warehouse and not supports_warehouse(job):
        print(
            f"{options.job} needs a folder of raw tables: pass --tables",
            file=sys.stderr,
        )
        return 2
    spark = _get_spark_session(options)
    if options.warehouse:
        source = StoredGold(
            Warehouse.open(spark, options.name, options.warehouse), options.as_of
        )
    elif supports_warehouse(job):
        source = Layers.from_folder(spark, options.tables, options.as_of or utc_now())
    else:
        source = options.tables
    return _output_result(job(spark, source), options)


def sql(options: argparse.Namespace) -> int:
    """Run a Spark SQL query on a warehouse, with gold as the default database."""
    spark = _get_spark_session(options)
    gold_db = Warehouse.open(spark, options.name, options.warehouse).database("gold")
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(gold_db)
    try:
        return _output_result(spark.sql(options.query), options)
    finally:
        spark.catalog.setCurrentDatabase(previous_db)


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the launcher's"
    )
    common_parser.add_argument(
        "--name", default="sales", help="name of the warehouse (default: %(default)s)"
    )
    common_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="load time (default: now, or that of a loaded warehouse)",
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    warehouse_parser.add_argument(
        "--warehouse",
        required=True,
        metavar="ROOT",
        help="folder that holds the warehouse",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=list_jobs.__doc__).set_defaults(
        command=list_jobs
    )

    load_parser = subparsers.add_parser(
        "load", parents=[warehouse_parser], help=load.__doc__
    )
    load_parser.add_argument(
        "--extracts",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="where the CSV extracts lie",
    )
    load_parser.add_argument(
        "--max-rejected-percent",
        type=float,
        default=100,
        help="bad lines that fail an extract",
    )
    load_parser.add_argument(
        "--resume",
        metavar="BATCH",
        help="finish this batch instead of starting a new one",
    )
    load_parser.add_argument(
        "--gold-as-views",
        action="store_true",
        help="publish the star as views instead of tables",
    )
    load_parser.set_defaults(command=load)

    bronze_parser = subparsers.add_parser(
        "bronze", parents=[warehouse_parser], help=bronze.__doc__
    )
    bronze_parser.add_argument(
        "--extracts",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="where the CSV extracts lie",
    )
    bronze_parser.add_argument(
        "--max-rejected-percent", type=float, help="bad lines that fail an extract"
    )
    bronze_parser.set_defaults(command=bronze)

    subparsers.add_parser(
        "silver", parents=[warehouse_parser], help=silver.__doc__
    ).set_defaults(command=silver)

    reset_parser = subparsers.add_parser(
        "reset", parents=[warehouse_parser], help=reset.__doc__
    )
    reset_parser.add_argument(
        "--yes",
        action="store_true",
        required=True,
        help="confirm that all tables are to go",
    )
    reset_parser.set_defaults(command=reset)

    update_parser = subparsers.add_parser(
        "update", parents=[warehouse_parser], help=update.__doc__
    )
    update_parser.add_argument(
        "--customers",
        required=True,
        metavar="PATH",
        help="the full customer extract, as CSV",
    )
    update_parser.add_argument(
        "--products",
        required=True,
        metavar="PATH",
        help="the full product extract, as CSV",
    )
    update_parser.add_argument(
        "--delivery",
        required=True,
        metavar="PATH",
        help="new and corrected orders, as CSV",
    )
    update_parser.set_defaults(command=update)

    compact_parser = subparsers.add_parser(
        "compact", parents=[warehouse_parser], help=compact.__doc__
    )
    compact_parser.add_argument("table", help="such as silver.crm_sales_details")
    compact_parser.set_defaults(command=compact)

    merge_parser = subparsers.add_parser(
        "merge", parents=[warehouse_parser], help=merge.__doc__
    )
    merge_parser.add_argument(
        "--delivery", metavar="PATH", help="CSV file or folder of sales lines"
    )
    merge_parser.add_argument(
        "--customers", metavar="PATH", help="CSV file or folder of customer records"
    )
    merge_parser.set_defaults(command=merge)

    check_parser = subparsers.add_parser(
        "check", parents=[warehouse_parser], help=check.__doc__
    )
    check_parser.add_argument(
        "--require",
        nargs="+",
        default=[],
        metavar="CHECK",
        help="must pass (default: all)",
    )
    check_parser.set_defaults(command=check)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser, output_parser], help=run.__doc__
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs that 'list' shows"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="folder of raw Parquet tables"
    )
    source_group.add_argument(
        "--warehouse", metavar="ROOT", help="folder that holds a loaded warehouse"
    )
    run_parser.set_defaults(command=run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parser, output_parser], help=sql.__doc__
    )
    sql_parser.add_argument("query", help="a Spark SQL query")
    sql_parser.set_defaults(command=sql)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return options.command(options)

"""Test streaming jobs with restarts, crashes and late data. ``test_jobs`` compares their full output with SQL."""

from collections import Counter
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.schemas import CUSTOMERS, EXTRACT_LINES, INPUT_SCHEMAS, SALES
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs
from tests.support import (
    create_arrow_table,
    collect_multiset,
    create_df,
    collect_tuples,
)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver_file(inbox: Path, table: str, *rows: tuple) -> None:
    """Atomically add a Parquet file to the inbox by writing it under a hidden name, then renaming it."""
    temp_file = inbox / f"_{uuid4().hex}"
    pq.write_table(create_arrow_table(rows, INPUT_SCHEMAS[table]), temp_file)
    temp_file.rename(inbox / f"{uuid4().hex}.parquet")


def line(
    order_number: str | None, order_date: int | None, amount: int | None = 10
) -> tuple:
    return (order_number, "P", 1, order_date, order_date, order_date, amount, 1, 10)


def crash_once_after(monkeypatch: pytest.MonkeyPatch, method_name: str) -> None:
    """Patch a warehouse method so its next call completes and then raises, before the batch is committed."""
    original = getattr(Warehouse, method_name)

    def call_then_raise(*args: object) -> None:
        monkeypatch.setattr(Warehouse, method_name, original)
        original(*args)
        raise RuntimeError("planted crash")

    monkeypatch.setattr(Warehouse, method_name, call_then_raise)


def test_csv_lines_are_ingested_or_quarantined_exactly_once(warehouse, inbox):
    # These CSV lines are synthetic; the second one has missing fields.
    valid_line = "SO1,P,1,20240101,0,0,,2,5"
    deliver_file(
        inbox,
        EXTRACT_LINES,
        (1, 3, "sales_details", valid_line),
        (1, 2, "sales_details", "SO2,P"),
    )
    jobs.start_sales_ingestion_streams(warehouse, str(inbox))
    deliver_file(
        inbox,
        EXTRACT_LINES,
        (1, 1, "sales_details", valid_line),
        (2, 9, "sales_details", valid_line),
    )
    deliver_file(inbox, EXTRACT_LINES, (3, 2, "loc_a101", "a,b"))
    for _ in range(2):
        jobs.start_sales_ingestion_streams(warehouse.reopen(), str(inbox))

    def read_rows(table: str, column: str) -> list[tuple]:
        return sorted(
            collect_tuples(warehouse.scan(table).select("file_id", "line_no", column))
        )

    assert read_rows(jobs.LIVE_RAW_SALES, "sls_sales") == [(1, 3, None), (2, 9, None)]
    assert read_rows(jobs.LIVE_SALES, "sls_sales") == [(1, 3, 10), (2, 9, 10)]
    assert read_rows(jobs.LIVE_REJECTED_LINES, "reason") == [(1, 2, "field_count")]


def test_deduplicates_on_raw_values_across_crash_recovery(
    warehouse, inbox, monkeypatch
):
    deliver_file(
        inbox, SALES, line("A", 20240101), line("A", 20240101), line(None, None)
    )
    jobs.start_distinct_sales_stream(warehouse, str(inbox))
    deliver_file(
        inbox,
        SALES,
        line(None, None),
        line("A", 20240101, amount=None),
        line("B", 0),
        line("B", 0),
    )
    crash_once_after(monkeypatch, "replace_partitions")
    with pytest.raises(StreamingQueryException, match="planted crash"):
        jobs.start_distinct_sales_stream(warehouse, str(inbox))
    deliver_file(inbox, SALES, line("A", 20240101), line("B", 0))
    jobs.start_distinct_sales_stream(warehouse.reopen(), str(inbox))
    stored_df = warehouse.scan(jobs.LIVE_DISTINCT_SALES).select(
        "sls_ord_num", "sls_sales"
    )
    assert collect_multiset(stored_df) == Counter(
        [("A", 10), ("A", 10), ("B", 10), (None, 10)]
    )


def test_late_arriving_older_record_replaces_stored_customer(
    warehouse, inbox, monkeypatch
):
    def make_customer(
        customer_id: int | None, name: str, create_date: date | None
    ) -> tuple:
        return (customer_id, "K", name, None, "s", None, create_date)

    deliver_file(
        inbox,
        CUSTOMERS,
        make_customer(1, "new", date(2024, 1, 1)),
        make_customer(2, "b", None),
        make_customer(None, "x", None),
    )
    jobs.start_customers_stream(warehouse, str(inbox))
    # Ties are broken on raw values, so the name with leading whitespace sorts first.
    deliver_file(
        inbox,
        CUSTOMERS,
        make_customer(1, "old", date(2020, 1, 1)),
        make_customer(2, " c", None),
    )
    crash_once_after(monkeypatch, "replace_partitions")
    with pytest.raises(StreamingQueryException, match="planted crash"):
        jobs.start_customers_stream(warehouse, str(inbox))
    jobs.start_customers_stream(warehouse.reopen(), str(inbox))
    stored_df = warehouse.scan(jobs.LIVE_CUSTOMERS).select(
        "cst_id", "cst_firstname", "cst_marital_status", "records"
    )
    assert sorted(collect_tuples(stored_df)) == [
        (1, "old", "Single", 2),
        (2, "c", "Single", 2),
    ]


def test_small_batch_writes_incrementally_and_old_batches_are_compacted(
    warehouse, inbox
):
    changes_table = f"{jobs.LIVE_CUSTOMERS}_changes"
    deliver_file(
        inbox, CUSTOMERS, *((customer_id, *[None] * 6) for customer_id in range(100))
    )
    jobs.start_customers_stream(warehouse, str(inbox))
    first_batch_path = warehouse.published(changes_table).partitions["0"]
    for _ in range(3):
        deliver_file(inbox, CUSTOMERS, (7, *[None] * 6))
        jobs.start_customers_stream(warehouse, str(inbox), max_batches=3)
        assert warehouse.published(changes_table).rows_written == 1
    partitions = warehouse.published(changes_table).partitions
    assert sorted(partitions) == ["0", "2", "3"] and partitions["0"] == first_batch_path
    assert collect_multiset(warehouse.scan(jobs.LIVE_CUSTOMERS).select("records")) == {
        (1,): 99,
        (4,): 1,
    }


def test_running_query_counts_late_rows_after_far_future_date(spark, warehouse, inbox):
    products_df = create_df(
        spark, [("P", "Packs")], "product_number string, category string"
    )
    query = jobs.start_daily_sales_stream(
        warehouse, str(inbox), products_df, every="100 milliseconds"
    )
    try:
        for batch in (
            [line("A", 20210101), line("B", 20990101)],
            [line("C", 20210101), line("D", 0)],
        ):
            deliver_file(inbox, SALES, *batch)
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = warehouse.scan(jobs.LIVE_DAILY_SALES)
    assert sorted(collect_tuples(totals_df)) == [
        (date(2021, 1, 1), "Packs", 2, 2, 20),
        (date(2099, 1, 1), "Packs", 1, 1, 10),
    ]

"""Test reports under join fan-out: one synthetic customer's duplicate ERP and sales rows would yield ten billion fact rows."""

from datetime import datetime

import pytest

from starloom.jobs import JOBS
from starloom.schemas import CATEGORIES, CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tests.support import collect_tuples, write_inputs

COPIES = 100_000
FACT_ROWS = COPIES**2

EXPECTED = {
    "product_performance": {
        "sales_amount": 6 * FACT_ROWS,
        "quantity": 2 * FACT_ROWS,
        "orders": 1,
        "buyers": COPIES,
    },
    "top_products_by_country": {"country": "Germany", "sales_amount": 6 * FACT_ROWS},
    "margin_by_subcategory": {
        "costed_lines": FACT_ROWS,
        "margin": -2 * FACT_ROWS,
        "loss_lines": FACT_ROWS,
    },
    "shipping_lead_times": {
        "lines": FACT_ROWS,
        "median_days": 3,
        "late_lines": FACT_ROWS,
    },
    "daily_sales_moving_average": {"year_to_date": 6 * FACT_ROWS},
    "sales_trends": {"sales_amount": 6 * FACT_ROWS, "customers": COPIES},
    "reconcile_layers": {
        "silver_rows": COPIES,
        "gold_rows": FACT_ROWS,
        "balanced": False,
    },
    "sales_by_demographics": {"customers": COPIES, "mountain_sales": 6 * FACT_ROWS},
}


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        CUSTOMERS: [(1, "KN1", "Ana", "Berg", "S", "F", None)],
        LOCATIONS: [("KN-1", "DE")] * COPIES,
        PRODUCTS: [(1, "AA-BB-P", "Tent", 4, "M", datetime(2020, 1, 1), None)],
        CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
        SALES: [("SO1", "P", 1, 20240101, 20240104, 20240102, 6, 2, 3)] * COPIES,
    }
    return write_inputs(tmp_path_factory.mktemp("copied"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_counts_duplicates_without_materializing_fan_out(
    spark, copied_dir, name
):
    expected = EXPECTED[name]
    assert collect_tuples(JOBS[name](spark, copied_dir).select(*expected)) == [
        tuple(expected.values())
    ]


def test_sales_cube_and_gold_checks_count_fan_out_rows(spark, copied_dir):
    assert (
        collect_tuples(
            JOBS["sales_cube"](spark, copied_dir).select("lines", "customers")
        )
        == [(FACT_ROWS, COPIES)] * 8
    )
    failed_checks_df = (
        JOBS["gold_quality_report"](spark, copied_dir)
        .filter("NOT passed")
        .select("check_name", "violations")
    )
    assert dict(collect_tuples(failed_checks_df)) == {
        "customer_id": 1,
        "extra_rows": FACT_ROWS - COPIES,
    }

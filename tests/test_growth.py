"""Test growth reports, incidents and estimates against hand-computed results. All sales lines are synthetic."""

from datetime import date

from starloom.quality.monitoring import sales_quality_incidents
from starloom.reports.estimates import approx_order_value_quantiles
from starloom.reports.growth import customer_lifecycle, revenue_bridge
from starloom.schemas import CATEGORIES, CUSTOMERS, PRODUCTS, SALES
from tests.support import collect_tuples, write_inputs


def line(
    order_date: int,
    product: str = "P",
    buyer: int = 1,
    quantity: int = 1,
    price: int = 10,
    shipped: int = 0,
) -> tuple:
    return (
        "SO1",
        product,
        buyer,
        order_date,
        shipped or order_date,
        0,
        None,
        quantity,
        price,
    )


def test_revenue_bridge_reports_lost_revenue_when_category_stops_selling(
    spark, tmp_path
):
    tables = {
        PRODUCTS: [(1, "AA-BB-P", *[None] * 5), (2, "CC-DD-Q", *[None] * 5)],
        CATEGORIES: [("AA_BB", "Packs", None, None), ("CC_DD", "Tents", None, None)],
        SALES: [
            line(20220101),
            line(20220101, "Q", price=70),
            line(20230101, quantity=3, price=12),
        ],
    }
    assert sorted(
        collect_tuples(revenue_bridge(spark, write_inputs(tmp_path, tables)))
    ) == [
        ("Packs", 2022, 0, 10, 0, 0, 0, 10),
        ("Packs", 2023, 10, 0, 0, 20, 6, 36),
        ("Tents", 2022, 0, 70, 0, 0, 0, 70),
        ("Tents", 2023, 70, 0, -70, 0, 0, 0),
    ]


def test_lifecycle_reports_churn_in_month_without_sales(spark, tmp_path):
    lines = [line(20240105), line(20240106, buyer=2), line(20241105), line(20241205)]
    assert sorted(
        collect_tuples(
            customer_lifecycle(spark, write_inputs(tmp_path, {SALES: lines}))
        )
    ) == [
        (date(2024, 1, 1), 2, 2, 0, 0, 0),
        (date(2024, 2, 1), 0, 0, 0, 0, 2),
        (date(2024, 11, 1), 1, 0, 0, 1, 0),
        (date(2024, 12, 1), 1, 0, 1, 0, 0),
    ]


def test_reports_incident_for_day_with_zero_or_out_of_range_dates(spark, tmp_path):
    baseline_lines = [line(20240101 + day) for day in range(20)] * 10
    invalid_lines = [line(0, shipped=20240125), line(18991231, shipped=20240126)] * 12
    data_dir = write_inputs(
        tmp_path, {SALES: baseline_lines + invalid_lines, CUSTOMERS: [(1, *[None] * 6)]}
    )
    incidents_df = sales_quality_incidents(spark, data_dir).select(
        "order_date", "check_name", "violations"
    )
    assert sorted(collect_tuples(incidents_df)) == [
        (date(2024, 1, day), "order_date", 12) for day in (25, 26)
    ]


def test_quantiles_preserve_order_values_beyond_double_precision(spark, tmp_path):
    max_int32 = 2**31 - 1
    data_dir = write_inputs(
        tmp_path, {SALES: [line(20240101, quantity=max_int32, price=max_int32)]}
    )
    assert set(
        collect_tuples(
            approx_order_value_quantiles(spark, data_dir).select("order_value")
        )
    ) == {(max_int32**2,)}

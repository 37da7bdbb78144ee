"""Compare sketch estimates with exact counts to verify their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starloom.plain_sql import statement
from starloom.reports import estimates
from tests.support import run_sql, collect_tuples


@pytest.fixture(scope="module", params=["dirty", "sf0.1"])
def data_dir(request, samples, dirty_dir) -> str:
    """Return either a small edge-case dataset, where sketches are exact, or one large enough to force approximation."""
    return dirty_dir if request.param == "dirty" else str(samples / request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(
        run_sql(data_dir, f"WITH sales AS ({statement('silver_sales')}) {sql}")
    )


def close(estimate: int, exact_count: int, rel_tol: float = 0.05) -> bool:
    return abs(estimate - exact_count) <= max(2, rel_tol * exact_count)


def test_buyers_and_orders_per_period(spark, data_dir):
    periods = {
        "month": "date_trunc('month', sls_order_dt)",
        "year": "date_trunc('year', sls_order_dt)",
        "all": "NULL",
    }
    exact_counts = {
        (grain, start): metrics
        for grain, period in periods.items()
        for start, *metrics in exact(
            data_dir,
            f"""SELECT {period}::DATE, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
            FROM sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""",
        )
    }
    rows = collect_tuples(estimates.approx_buyers(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for grain, start, lines, buyers, orders in rows:
        exact_lines, exact_buyers, exact_orders = exact_counts[grain, start]
        assert (
            lines == exact_lines
            and close(buyers, exact_buyers)
            and close(orders, exact_orders)
        )


def test_order_value_percentiles(spark, data_dir):
    values_by_year = defaultdict(list)
    orders_query = """SELECT year(min(sls_order_dt)), sum(sls_sales)::BIGINT AS value FROM sales WHERE sls_ord_num IS NOT NULL
        GROUP BY sls_ord_num HAVING value IS NOT NULL ORDER BY value"""
    for year, value in exact(data_dir, orders_query):
        values_by_year[year].append(value)
    rows = collect_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    assert len(rows) == len(values_by_year) * len(estimates.ORDER_VALUE_PERCENTILES)
    for year, percentile, count, value in rows:
        min_rank = bisect_left(values_by_year[year], value) + 1
        max_rank = bisect_right(values_by_year[year], value)
        tolerance = 0.005 * count + 1
        assert count == len(values_by_year[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


@pytest.mark.parametrize("column", ["sls_cust_id", "sls_prd_key"])
def test_heavy_hitters(spark, data_dir, column):
    exact_counts = dict(
        exact(
            data_dir,
            f"SELECT {column}::TEXT, count(*) FROM sales WHERE {column} IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    rows = [
        row[1:]
        for row in collect_tuples(estimates.approx_heavy_sales_keys(spark, data_dir))
        if row[0] == column
    ]
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= {
        key for key, _, _ in rows
    }
    for key, estimate, total_lines in rows:
        assert (
            total_lines == total
            and exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )


def test_key_overlap(spark, data_dir):
    join_sides = {
        "demographics": (("customers", "cst_key"), ("demographics", "cid")),
        "locations": (("customers", "cst_key"), ("locations", "cid")),
        "categories": (("products", "cat_id"), ("categories", "id")),
        "products": (("sales", "sls_prd_key"), ("products", "prd_key")),
        "customers": (("sales", "sls_cust_id"), ("customers", "cst_id")),
    }

    def get_non_null_keys(table: str, column: str) -> list:
        return (
            run_sql(data_dir, f"SELECT {column} FROM ({statement(f'silver_{table}')})")[
                0
            ]
            .drop_null()
            .to_pylist()
        )

    rows = estimates.approx_key_overlap(spark, data_dir).collect()
    assert sorted(row.join_name for row in rows) == sorted(join_sides)
    for row in rows:
        left, right = (get_non_null_keys(*side) for side in join_sides[row.join_name])
        assert (row.left_rows, row.right_rows) == (len(left), len(right))
        left, right = set(left), set(right)
        assert close(row.left_keys, len(left)) and close(row.right_keys, len(right))
        assert abs(row.shared_keys - len(left & right)) <= max(
            2, 0.1 * max(len(left), len(right))
        )
        assert 0 <= row.shared_keys <= min(row.left_keys, row.right_keys)

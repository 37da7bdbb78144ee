"""A synthetic star schema whose dimensions are too large to broadcast under ``LOW_BROADCAST_SETTINGS``."""

import re
from datetime import datetime
from random import Random

from pyspark.sql import DataFrame

from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LATE_CUSTOMERS,
    LOCATIONS,
    NEXT_CUSTOMERS,
    NEXT_PRODUCTS,
    NEXT_SALES,
    PRODUCTS,
    SALES,
)
from tests.support import get_physical_plan

LOW_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    "spark.sql.shuffle.partitions": 8,
}
DIMENSION_SIZE = 6000


def generate_large_star() -> dict[str, list[tuple]]:
    """Generate skewed sales with null and unmatched keys, a duplicate customer and product, and a late-arriving customer."""
    random = Random(3)
    ids = random.sample(range(10**12), DIMENSION_SIZE)
    product_numbers = [f"P{number:x}" for number in ids]
    customers = [
        (customer_id, f"KN{customer_id}", "Ana", "Berg", "S", "F", None)
        for customer_id in ids
    ]
    products = [
        (1, f"AA-BB-{number}", "Tent", 4, "M", datetime(2020, 1, 1), None)
        for number in product_numbers
    ]

    def sample_skewed_key(keys: list) -> object:
        return (
            None
            if random.random() < 0.01
            else keys[int(DIMENSION_SIZE * random.random() ** 4)]
        )

    def generate_sales_line(index: int) -> tuple:
        order_number = f"SO{index // 3}" if index % 50 else None
        day = 20240101 + index % 2 * 100
        return (
            order_number,
            sample_skewed_key(product_numbers),
            sample_skewed_key(ids),
            day,
            day + 1,
            day + 2,
            6,
            2,
            3,
        )

    return {
        CUSTOMERS: customers[1:],
        LATE_CUSTOMERS: customers[:1],
        NEXT_CUSTOMERS: customers[:-5],
        LOCATIONS: [(f"KN{ids[2]}", "DE"), (f"KN{ids[2]}", "US")],
        PRODUCTS: [*products[1:], (2, f"CC-DD-{product_numbers[2]}", *products[2][2:])],
        NEXT_PRODUCTS: products[:-5],
        CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
        SALES: [generate_sales_line(index) for index in range(30_000)],
        NEXT_SALES: [generate_sales_line(index) for index in range(29_990, 30_010)],
    }


def sorts_sales_for_join(df: DataFrame) -> bool:
    """Return whether the physical plan references sales amounts or order dates and contains a sort-merge join."""
    return (
        bool(re.search("sls_order_dt|sales_amount", plan := get_physical_plan(df)))
        and "SortMergeJoin" in plan
    )

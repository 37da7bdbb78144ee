"""Spark SQL views for the star schema. They are not materialized, so they reflect every silver reload.

Unlike ``surrogate_key``, a view cannot materialize sorted partitions, so row numbering uses
deterministic range partitions (slices) that are identical on every evaluation.
"""

from collections.abc import Callable, Mapping, Sequence

from starloom.functions.text import UNKNOWN
from starloom.plans.gold import (
    CUSTOMER,
    CUSTOMER_KEY_ORDER,
    CUSTOMER_LINEAGE,
    FACT_COLUMNS,
    PRODUCT,
    PRODUCT_KEY_ORDER,
    PRODUCT_LINEAGE,
    SALES_LINEAGE,
    Dimension,
)
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Range partitions vary in size, so assign several to each task to balance the load.
SLICES_PER_TASK = 4
# Duplicates of a row are assigned keys in chunks of at most this size, which may go to different tasks.
_COPIES_PER_RUN = 1000
# Broadcasting sends a key to every executor, which is only worthwhile if it avoids shuffling many sales lines.
_HOT_KEY_MIN_LINES = 32
# A single task selects the hot keys, so cap their number regardless of the broadcast limit.
_MAX_HOT_KEYS = 1_000_000

_ROW_NUMBER_SQL = """
WITH entries AS (SELECT {columns}, sum({weight}) AS copies FROM ({rows}) GROUP BY {columns}),
runs AS (
    SELECT {columns}, run_start, least(copies - run_start, {run}) AS copies
    FROM (SELECT *, explode(sequence(0, copies - 1, {run})) AS run_start FROM entries)
),
keyed AS (SELECT *, struct({order}, run_start) AS sort_key FROM runs),
fences AS (
    SELECT sort_array(collect_list(sort_key))
    FROM (
        SELECT sort_key FROM keyed
        ORDER BY shiftrightunsigned(xxhash64(sort_key), 1) / copies, sort_key LIMIT {fence_count}
    )
),
sliced AS (
    SELECT * EXCEPT (sort_key, run_start, fence),
        aggregate(array({steps}), 0, (low, step) -> if(sort_key >= get(fence, low + step - 1), low + step, low))
            AS slice
    FROM (SELECT *, (SELECT * FROM fences) AS fence FROM keyed)
),
offsets AS (
    SELECT slice, sum(sum(copies)) OVER (ORDER BY slice) - sum(copies) AS rows_before FROM sliced GROUP BY slice
),
ranked AS (
    SELECT /*+ BROADCAST(offsets) */ {columns}, copies,
        rows_before + sum(copies) OVER (PARTITION BY slice ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS last_key
    FROM (SELECT /*+ REPARTITION({tasks}, slice) */ * FROM sliced) LEFT JOIN offsets USING (slice)
)
SELECT explode(sequence(last_key - copies + 1, last_key)) AS {key}, {columns} FROM ranked
"""

_KEY_LOOKUP_SQL = """
{name}_members AS (SELECT {natural}, {surrogate} FROM {view} WHERE {natural} IS NOT NULL),
{name}_usage AS (
    SELECT {natural}, min({surrogate}) AS {surrogate}, max({surrogate}) AS highest_key, sum(lines) AS lines
    FROM (SELECT *, 0 AS lines FROM {name}_members UNION ALL SELECT {sold}, NULL, 1 FROM {sales})
    GROUP BY {natural}
),
common_{name}_keys AS (
    SELECT {natural}, {surrogate}, true AS {name}_is_common FROM {name}_usage
    WHERE {surrogate} <=> highest_key AND lines >= {min_lines} ORDER BY lines DESC, {natural} LIMIT {limit}
),
all_{name}_keys AS (
    SELECT * FROM {name}_members
    UNION ALL
    SELECT {natural}, {surrogate} FROM {name}_usage WHERE highest_key IS NULL AND lines > 0
)
"""

_FACT_SQL = """
WITH {product_keys}, {customer_keys},
tried_product AS (
    SELECT /*+ BROADCAST(common_product_keys) */ *
    FROM {sales} LEFT JOIN common_product_keys ON product_number <=> sls_prd_key
),
tried_customer AS (
    SELECT /*+ BROADCAST(common_customer_keys) */ *
    FROM tried_product LEFT JOIN common_customer_keys ON customer_id <=> sls_cust_id
    WHERE product_is_common
),
without_customer AS (
    SELECT {measures}, sls_cust_id, product_key FROM tried_customer WHERE customer_is_common IS NULL
    UNION ALL
    SELECT {measures}, sls_cust_id, product_key
    FROM (SELECT {measures}, sls_cust_id, sls_prd_key FROM tried_product WHERE product_is_common IS NULL)
    JOIN all_product_keys ON product_number <=> sls_prd_key
)
{select} FROM tried_customer WHERE customer_is_common
UNION ALL
{select} FROM without_customer JOIN all_customer_keys ON customer_id <=> sls_cust_id
"""


def build_row_number_sql(
    source_sql: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    key_column: str,
    slices: int,
    weight: str = "1",
) -> str:
    """Build a query that numbers the rows of ``source_sql`` 1 to N, using at least ``slices`` range partitions.

    ``weight`` is a SQL expression for the number of output rows that each input row represents.

    The sort keys with the lowest hash-to-row-count ratio form a deterministic weighted sample and serve
    as partition boundaries. Rows are assigned to partitions by binary search, and only one boundary and
    one count per partition are collected in a single task. Duplicate rows are aggregated into counts
    before the sort and exploded afterwards. Boundaries, offsets and output rows all use those counts,
    so Spark evaluates ``source_sql`` once and reuses its shuffle.
    """
    search_steps = [
        1 << bit for bit in reversed(range(max(slices - 1, 1).bit_length()))
    ]
    return _ROW_NUMBER_SQL.format(
        rows=source_sql,
        weight=weight,
        order=", ".join(order_by),
        fence_count=sum(search_steps),
        steps=", ".join(map(str, search_steps)),
        tasks=max(slices // SLICES_PER_TASK, 1),
        run=_COPIES_PER_RUN,
        key=key_column,
        columns=", ".join(columns),
    )


def _build_select_sql(expressions: Mapping[str, str]) -> str:
    return "SELECT " + ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _build_key_lookup_sql(
    dimension: Dimension, qualify: Callable[[str], str], max_hot_keys: int
) -> str:
    """Build the CTEs for two lookups from the dimension's natural key to its surrogate key.

    ``common_<name>_keys`` has one row for each of the ``max_hot_keys`` most frequent natural keys in sales. It is
    broadcast, so matching lines avoid a shuffle. Keys that are duplicated in the dimension are excluded.

    ``all_<name>_keys`` covers the remaining lines. Natural keys found only in sales get a null surrogate key.
    This allows an inner join, where adaptive query execution (AQE) can split skewed partitions on either side.

    Both use every column of ``<name>_usage``, so Spark computes that aggregation once and reuses its shuffle.
    """
    return _KEY_LOOKUP_SQL.format(
        name=dimension.name,
        natural=dimension.natural_key,
        surrogate=dimension.surrogate_key,
        sold=dimension.sales_column,
        view=qualify(f"gold.{dimension.table}"),
        sales=qualify(f"silver.{SALES}"),
        min_lines=_HOT_KEY_MIN_LINES,
        limit=min(max_hot_keys, _MAX_HOT_KEYS),
    )


def build_star_view_queries(
    qualify: Callable[[str], str], slices: int, max_hot_keys: int = 0
) -> dict[str, str]:
    """Return the query for each view, dimensions first. ``qualify`` maps ``layer.table`` to a catalog name.

    The fact view broadcasts up to ``max_hot_keys`` keys per dimension. This limit does not affect its results.
    """

    def qualify_silver(table: str) -> str:
        return qualify(f"silver.{table}")

    gender_sql = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"
    # Pre-aggregate the ERP rows so a placeholder id is joined only once per distinct value. The second
    # join wraps its key in a no-op expression to force a separate exchange, which AQE can split on skew.
    customers_sql = f"""
        {_build_select_sql({**CUSTOMER_LINEAGE, "gender": gender_sql, "matches": "coalesce(births, 1) * coalesce(places, 1)"})}
        FROM {qualify_silver(CUSTOMERS)}
        LEFT JOIN (SELECT cid, bdate, gen, count(*) AS births FROM {qualify_silver(DEMOGRAPHICS)} GROUP BY ALL) AS demographics
            ON demographics.cid = cst_key
        LEFT JOIN (SELECT cid, cntry, count(*) AS places FROM {qualify_silver(LOCATIONS)} GROUP BY ALL) AS locations
            ON locations.cid = least(cst_key, cst_key)
    """
    products_sql = f"""
        {_build_select_sql(PRODUCT_LINEAGE)}
        FROM (SELECT * FROM {qualify_silver(PRODUCTS)} WHERE prd_end_dt IS NULL)
        LEFT JOIN {qualify_silver(CATEGORIES)} ON id = cat_id
    """
    fact_sql = _FACT_SQL.format(
        product_keys=_build_key_lookup_sql(PRODUCT, qualify, max_hot_keys),
        customer_keys=_build_key_lookup_sql(CUSTOMER, qualify, max_hot_keys),
        sales=qualify_silver(SALES),
        measures=", ".join(SALES_LINEAGE.values()),
        select=_build_select_sql(FACT_COLUMNS),
    )
    return {
        "dim_customers": build_row_number_sql(
            customers_sql,
            list(CUSTOMER_LINEAGE),
            CUSTOMER_KEY_ORDER,
            "customer_key",
            slices,
            weight="matches",
        ),
        "dim_products": build_row_number_sql(
            products_sql,
            list(PRODUCT_LINEAGE),
            PRODUCT_KEY_ORDER,
            "product_key",
            slices,
        ),
        "fact_sales": fact_sql,
    }

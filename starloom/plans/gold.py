"""Gold layer: a star schema with a sales fact table and customer and product dimensions.

The mappings below define the column lineage. Both the DataFrame plans in this module and the SQL
views in ``gold_views`` are built from them.

Lookups are left joins: unmatched rows are kept, and duplicate keys in a lookup table cause fan-out.
The star schema therefore reflects the source data, and the quality checks report duplicate or missing matches.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.text import prefer_source
from starloom.operators.intervals import current_versions
from starloom.operators.joins import (
    Lookup,
    broadcast_rows,
    enrich,
    lookup_key,
    salted_lookup,
)
from starloom.operators.ordering import surrogate_key
from starloom.operators.rows import project
from starloom.schemas import GOLD_SCHEMAS
from starloom.session import run_in_parallel

# Maps each gold column to its silver source column.
CUSTOMER_LINEAGE = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_LINEAGE = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
SALES_LINEAGE = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
FACT_COLUMNS = {
    column: SALES_LINEAGE.get(column, column)
    for column in GOLD_SCHEMAS["fact_sales"].names
}
# Measures that reports sum over fact rows; ``lines`` is the row count.
ADDITIVE_MEASURES = ("lines", "quantity", "sales_amount")

# Sort orders for assigning surrogate keys. Each breaks all ties between distinct rows.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = tuple(
    dict.fromkeys(["start_date", "product_number", *PRODUCT_LINEAGE])
)


@dataclass(frozen=True)
class Dimension:
    """Metadata for a dimension table, including the silver sales column that references its natural key."""

    name: str
    table: str
    surrogate_key: str
    natural_key: str
    sales_column: str


PRODUCT = Dimension(
    "product", "dim_products", "product_key", "product_number", "sls_prd_key"
)
CUSTOMER = Dimension(
    "customer", "dim_customers", "customer_key", "customer_id", "sls_cust_id"
)
DIMENSIONS = (PRODUCT, CUSTOMER)


def get_other_dimension(dimension: Dimension) -> Dimension:
    return CUSTOMER if dimension == PRODUCT else PRODUCT


def _build_erp_lookup(erp: DataFrame) -> Lookup:
    """Build an ERP lookup. ERP tables scale with the customer table, so only small ones are broadcast."""
    return salted_lookup(
        erp,
        {"cst_key": "cid"},
        max_broadcast_rows=broadcast_rows(erp.sparkSession, len(erp.columns)),
    )


def customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the customer dimension without surrogate keys. Gender comes from the CRM, falling back to the ERP."""
    add_demographics, add_location = run_in_parallel(
        customers.sparkSession,
        *(partial(_build_erp_lookup, erp) for erp in (demographics, locations))
    )
    enriched_df = customers.transform(add_demographics).transform(add_location)
    return project(
        enriched_df.withColumn("cst_gndr", prefer_source("cst_gndr", "gen")),
        CUSTOMER_LINEAGE,
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the product dimension without surrogate keys: current versions joined to their category."""
    return project(
        enrich(current_versions(products, "prd_end_dt"), categories, {"cat_id": "id"}),
        PRODUCT_LINEAGE,
    )


def build_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    return surrogate_key(
        customer_rows(customers, demographics, locations),
        CUSTOMER_KEY_ORDER,
        "customer_key",
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    return surrogate_key(
        product_rows(products, categories), PRODUCT_KEY_ORDER, "product_key"
    )


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from batch or streaming sales, adding the current product key and the customer key.

    Key frequencies cannot be counted on a stream, so ``sample_df`` can supply a representative batch
    for detecting hot keys.
    """
    sample_df = sales if sample_df is None else sample_df
    fact_df = lookup_key(
        sales,
        dim_products,
        {"sls_prd_key": "product_number"},
        "product_key",
        like=sample_df,
    )
    fact_df = lookup_key(
        fact_df,
        dim_customers,
        {"sls_cust_id": "customer_id"},
        "customer_key",
        like=sample_df,
    )
    return project(fact_df, FACT_COLUMNS)

"""Warehouse table names and schemas.

All columns are nullable and no key constraints are enforced, because the sources guarantee neither
non-null values nor unique keys. Uniqueness is measured by the data quality checks instead.
"""

from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Load time used unless the caller provides one. Job results never depend on the system clock.
DEFAULT_LOAD_TIME = datetime(2025, 1, 1)

# Bronze and silver use the same six table names.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# Incoming batches that have not been loaded yet.
NEXT_CUSTOMERS = "crm_cust_info_next"
NEXT_PRODUCTS = "crm_prd_info_next"
NEXT_SALES = "crm_sales_details_next"
LATE_CUSTOMERS = "crm_cust_info_late"
EXTRACT_LINES = "extract_lines"

# The CSV extract that feeds each bronze table, in load order.
EXTRACTS = {
    CUSTOMERS: "cust_info",
    PRODUCTS: "prd_info",
    SALES: "sales_details",
    DEMOGRAPHICS: "cust_az12",
    LOCATIONS: "loc_a101",
    CATEGORIES: "px_cat_g1v2",
}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE_SCHEMAS = {
    CUSTOMERS: schema_of(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: schema_of(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: schema_of(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: schema_of(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: schema_of(cid=TEXT, cntry=TEXT),
    CATEGORIES: schema_of(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SILVER_SCHEMAS = {
    CUSTOMERS: BRONZE_SCHEMAS[CUSTOMERS],
    PRODUCTS: schema_of(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: schema_of(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
    DEMOGRAPHICS: BRONZE_SCHEMAS[DEMOGRAPHICS],
    LOCATIONS: schema_of(cid=TEXT, cntry=TEXT, dwh_create_date=TIMESTAMP),
    CATEGORIES: BRONZE_SCHEMAS[CATEGORIES],
}

GOLD_SCHEMAS = {
    "dim_customers": schema_of(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    "dim_products": schema_of(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    "fact_sales": schema_of(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
}

INPUT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    NEXT_CUSTOMERS: BRONZE_SCHEMAS[CUSTOMERS],
    NEXT_PRODUCTS: BRONZE_SCHEMAS[PRODUCTS],
    NEXT_SALES: BRONZE_SCHEMAS[SALES],
    LATE_CUSTOMERS: BRONZE_SCHEMAS[CUSTOMERS],
    EXTRACT_LINES: schema_of(
        file_id=BIGINT, line_no=BIGINT, extract_name=TEXT, line_text=TEXT
    ),
}

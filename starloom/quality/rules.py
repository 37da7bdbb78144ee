"""Columns and thresholds for data quality checks, shared by the suites, detail reports and streaming jobs."""

from datetime import date

from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Valid sales date range (yyyyMMdd) and earliest valid birth date. Bounds are inclusive.
SALES_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)

# The width that the source systems declare for every text column.
DECLARED_TEXT_WIDTH = 50

# The column that should uniquely identify a row in each master data table.
BUSINESS_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}

# The string join key of each table.
JOIN_KEYS = {
    CUSTOMERS: "cst_key",
    PRODUCTS: "prd_key",
    SALES: "sls_prd_key",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}

# Functional dependencies that the star schema assumes in silver: (table, determinant, dependent column).
FUNCTIONAL_DEPENDENCIES = [
    (CUSTOMERS, "cst_key", "cst_id"),
    (PRODUCTS, "prd_id", "prd_key"),
    (PRODUCTS, "prd_key", "cat_id"),
    (SALES, "sls_ord_num", "sls_cust_id"),
    (SALES, "sls_ord_num", "sls_order_dt"),
    (DEMOGRAPHICS, "cid", "bdate"),
    (DEMOGRAPHICS, "cid", "gen"),
    (LOCATIONS, "cid", "cntry"),
    (CATEGORIES, "id", "subcat"),
    (CATEGORIES, "subcat", "cat"),
]

# Check name -> (table, columns that should have no leading or trailing spaces).
TRIMMED_COLUMNS = {
    "first_name_spaces": (CUSTOMERS, ["cst_firstname"]),
    "product_name_spaces": (PRODUCTS, ["prd_nm"]),
    "category_spaces": (CATEGORIES, ["cat", "subcat", "maintenance"]),
}

# Profile name -> (table, coded columns that are profiled together).
CODED_COLUMNS = {
    "gender_status": (CUSTOMERS, ["cst_gndr", "cst_marital_status"]),
    "product_line": (PRODUCTS, ["prd_line"]),
    "erp_gender": (DEMOGRAPHICS, ["gen"]),
    "country": (LOCATIONS, ["cntry"]),
    "maintenance": (CATEGORIES, ["maintenance"]),
}

"""Unit tests for the column-level cleansing rules."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from starloom.functions.amounts import repair_amount, repair_price
from starloom.functions.columns import fill_default
from starloom.functions.dates import (
    completed_years,
    null_future_dates,
    parse_int_date,
    truncate_to_date,
    timestamp_ntz_literal,
)
from starloom.functions.predicates import (
    amounts_inconsistent,
    has_outer_spaces,
    out_of_order,
    out_of_range,
)
from starloom.functions.text import (
    decode_codes,
    prefer_source,
    split_composite_key,
    standardize_values,
    strip_prefix,
    strip_separator,
    trim_text,
)
from starloom.plans.silver import (
    COUNTRY_ALIASES,
    CRM_GENDERS,
    ERP_GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
)
from tests.support import create_df, collect_tuples

NOON = datetime(2025, 1, 1, 12)

# Rule name -> (function applied to the ``value`` column, column type, {input: expected output}).
RULE_CASES = {
    "trim": (
        trim_text,
        "string",
        {" a b ": "a b", "\ta\r": "\ta\r", "\xa0a": "\xa0a", "  ": "", None: None},
    ),
    "marital_status": (
        lambda value: decode_codes(value, MARITAL_STATUSES),
        "string",
        {
            " s ": "Single",
            "m": "Married",
            "Single": "n/a",
            "S\t": "n/a",
            "": "n/a",
            None: "n/a",
        },
    ),
    "crm_gender": (
        lambda value: decode_codes(value, CRM_GENDERS),
        "string",
        {" f": "Female", "Female": "n/a"},
    ),
    "erp_gender": (
        lambda value: decode_codes(value, ERP_GENDERS),
        "string",
        {" male ": "Male", "Female": "Female", "F": "Female", "U": "n/a", "  ": "n/a"},
    ),
    "product_line": (
        lambda value: decode_codes(value, PRODUCT_LINES),
        "string",
        {"R ": "Road", "s": "Other Sales", "M": "Mountain", "T": "Touring", "Z": "n/a"},
    ),
    "country": (
        lambda value: standardize_values(value, COUNTRY_ALIASES),
        "string",
        {
            " DE ": "Germany",
            "usa": "United States",
            " canada": "canada",
            "DE\t": "DE\t",
            "  ": "n/a",
            None: "n/a",
        },
    ),
    "category_id": (
        lambda value: split_composite_key(value)[0],
        "string",
        {"AA-BB-X-1": "AA_BB", "A-": "A_", "": "", None: None},
    ),
    "product_number": (
        lambda value: split_composite_key(value)[1],
        "string",
        {"AA-BB-X-1": "X-1", "AA-BB/X ": "X ", "AB": "", None: None},
    ),
    "prefix": (
        lambda value: strip_prefix(value, "NAS"),
        "string",
        {
            "NASK1": "K1",
            "nasK1": "K1",
            "NASNAS1": "NAS1",
            " NAS1": " NAS1",
            "KNAS": "KNAS",
            "NAS": "",
            None: None,
        },
    ),
    "separator": (
        lambda value: strip_separator(value, "-"),
        "string",
        {"K-00-1 ": "K001 ", "-": "", None: None},
    ),
    "cost": (lambda value: fill_default(value, 0), "int", {None: 0, -1: -1, 7: 7}),
    "future_date": (
        lambda value: null_future_dates(value, NOON),
        "date",
        {
            date(2025, 1, 1): date(2025, 1, 1),
            date(2025, 1, 2): None,
            date(1910, 1, 1): date(1910, 1, 1),
            None: None,
        },
    ),
    "day": (
        truncate_to_date,
        "timestamp_ntz",
        {datetime(2020, 2, 29, 23, 59, 59): date(2020, 2, 29), None: None},
    ),
    "outer_spaces": (
        has_outer_spaces,
        "string",
        {" a": True, "a ": True, " ": True, "a b\t": False, None: None},
    ),
    "range": (
        lambda value: out_of_range(value, 0, 9),
        "int",
        {-1: True, 0: False, 9: False, 10: True, None: None},
    ),
    "range_with_null": (
        lambda value: out_of_range(value, low=0, flag_null=True),
        "int",
        {None: True, 99: False},
    ),
}

# Each case is (amount, quantity, price, repaired amount, repaired price, repaired price with fill_null=True).
REPAIR_CASES = [
    (20, 2, 10, 20, 10, 10),
    (None, 2, 10, 20, 10, 10),
    (-20, 2, 10, 20, 10, 10),
    (25, 2, 10, 20, 10, 10),
    (20, 2, -10, 20, 10, 10),
    (25, 2, -10, 20, 12, 12),
    (None, 2, -10, 20, None, None),
    (-7, 2, -10, 20, -3, -3),
    (20, 2, 0, 0, 10, 10),
    (20, 2, None, 20, None, 10),
    (None, 2, None, None, None, None),
    (-20, 2, None, None, None, -10),
    (20, None, 10, 20, None, 10),
    (20, 0, 10, 0, 10, 10),
    (20, 0, -10, 0, None, None),
    (-(2**31), -1, -(2**31), -(2**31), 2**31, 2**31),
    (1, 2**31 - 1, 2**31 - 1, (2**31 - 1) ** 2, 2**31 - 1, 2**31 - 1),
]


@pytest.mark.parametrize("name", RULE_CASES)
def test_cleansing_rule_returns_expected_values(spark, name):
    rule, data_type, expected = RULE_CASES[name]
    df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(collect_tuples(df.select("value", rule("value")))) == expected


def test_amount_and_price_are_repaired_from_raw_values(spark):
    columns = ["amount", "quantity", "price"]
    df = create_df(
        spark, [row[:3] for row in REPAIR_CASES], "amount int, quantity int, price int"
    )
    repair_exprs = [
        repair_amount(*columns),
        repair_price(*columns),
        repair_price(*columns, fill_null=True),
    ]
    assert collect_tuples(df.select(*columns, *repair_exprs)) == REPAIR_CASES


def test_parse_int_date_matches_python_reference(spark):
    def parse_reference_date(value: int | None) -> date | None:
        try:
            return (
                date(value // 10000, value // 100 % 100, value % 100)
                if len(str(value)) == 8
                else None
            )
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    months = (*range(14), 99)
    days = (*range(33), 99)
    values = [
        year * 10000 + month * 100 + day
        for year in years
        for month in months
        for day in days
    ]
    values += [
        None,
        0,
        5489,
        9991231,
        100000101,
        -1230101,
        -20230101,
        2**31 - 1,
        -(2**31),
    ]
    parsed_df = create_df(spark, [(value,) for value in values], "value int").select(
        "value", parse_int_date("value")
    )
    assert dict(collect_tuples(parsed_df)) == {
        value: parse_reference_date(value) for value in values
    }


def test_leap_day_age_increments_on_march_first_in_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    expected_ages = {
        birth_date - timedelta(1): -1,
        birth_date: 0,
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
    }
    df = create_df(spark, [(day,) for day in expected_ages], "day date")
    assert (
        dict(collect_tuples(df.select("day", completed_years(lit(birth_date), "day"))))
        == expected_ages
    )


def test_prefer_source_uses_primary_value_unless_missing(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    df = create_df(spark, [case[:2] for case in cases], "crm string, erp string")
    assert collect_tuples(df.select("*", prefer_source("crm", "erp"))) == cases


def test_amounts_inconsistent_flags_null_non_positive_or_mismatched_values(spark):
    invalid_rows = [(7, 2, 3), (6, -2, -3), (0, 0, 3), (None, 2, 3), (6, None, 3)]
    cases = [(6, 2, 3, False), *((*row, True) for row in invalid_rows)]
    df = create_df(
        spark, [case[:3] for case in cases], "amount int, quantity int, price int"
    )
    assert (
        collect_tuples(
            df.select("*", amounts_inconsistent("amount", "quantity", "price"))
        )
        == cases
    )


def test_out_of_order_flags_value_greater_than_any_later_column(spark):
    cases = [(1, 1, 2, False), (2, 1, 3, True), (2, None, 1, True), (2, None, 3, None)]
    df = create_df(
        spark, [case[:3] for case in cases], "first int, second int, third int"
    )
    assert (
        collect_tuples(df.select("*", out_of_order("first", ["second", "third"])))
        == cases
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    assert collect_tuples(spark.range(1).select(timestamp_ntz_literal(NOON))) == [
        (NOON,)
    ]

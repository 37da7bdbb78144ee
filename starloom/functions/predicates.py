"""Data quality predicates that are true for rows that violate a rule.

Comparisons with null evaluate to null, which is not a violation unless the rule says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, try_multiply

from starloom.functions.columns import ColumnOrName, any_of, as_column, fill_default


def has_outer_spaces(column: ColumnOrName) -> Column:
    text = as_column(column)
    return text.startswith(" ") | text.endswith(" ")


def out_of_range(
    column: ColumnOrName,
    low: object = None,
    high: object = None,
    flag_null: bool = False,
) -> Column:
    """Flag values outside the inclusive range from ``low`` to ``high``; either bound may be omitted."""
    value = as_column(column)
    is_violation = value.isNull() if flag_null else lit(False)
    if low is not None:
        is_violation |= value < low
    if high is not None:
        is_violation |= value > high
    return is_violation


def out_of_order(
    first_column: ColumnOrName, later_columns: Sequence[ColumnOrName]
) -> Column:
    """Flag rows where ``first_column`` is greater than any of ``later_columns``."""
    return any_of(
        as_column(first_column) > as_column(column) for column in later_columns
    )


def amounts_inconsistent(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Flag rows where ``amount != quantity * price`` or any of the three is null or non-positive."""
    expected_amount = try_multiply(as_column(quantity).cast("bigint"), price)
    is_valid = (least(quantity, price) > 0) & (as_column(amount) == expected_amount)
    return ~fill_default(is_valid, False)

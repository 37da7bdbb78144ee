"""Repair rules for sales lines with inconsistent amount, quantity and price.

Monetary values are whole units, computed as 64-bit integers. Both repairs expect the raw values, so
apply them in the same ``select``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnull, nullifzero, when

from starloom.functions.columns import ColumnOrName, as_column


def extended(quantity: ColumnOrName, unit_value: ColumnOrName) -> Column:
    """Multiply quantity by a unit price or cost, avoiding 32-bit overflow."""
    return as_column(quantity).cast("bigint") * as_column(unit_value)


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``quantity * abs(price)`` if both are non-null, else the raw amount if positive, else null."""
    raw_amount = as_column(amount)
    return coalesce(
        extended(quantity, F.abs(as_column(price).cast("bigint"))),
        when(raw_amount > 0, raw_amount),
    )


def repair_price(
    amount: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    fill_null: bool = False,
) -> Column:
    """Recompute a non-positive price as ``amount / quantity``, truncated toward zero.

    By default, a null price stays null and a null quantity sets the price to null. With
    ``fill_null``, null prices are recomputed too and positive prices are always kept.
    """
    raw_price = as_column(price)
    derived_price = call_function(
        "div", as_column(amount).cast("bigint"), nullifzero(quantity)
    )
    needs_repair = (raw_price <= 0) | isnull(price if fill_null else quantity)
    return when(needs_repair, derived_price).otherwise(raw_price)

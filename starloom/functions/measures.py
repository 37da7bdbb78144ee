"""Aggregate expressions with consistent null handling, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull

from starloom.functions.columns import ColumnOrName, as_column


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zeroifnull(F.sum(column))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum ``column`` over the rows where ``condition`` is true."""
    return total(when(condition, as_column(column)))


def sum_each(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(column).alias(column) for column in columns]

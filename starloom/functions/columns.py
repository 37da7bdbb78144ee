"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    monotonically_increasing_id,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or 0 if there are none."""
    return reduce(operator.add, terms, lit(0))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition (the low 33 bits of ``monotonically_increasing_id``)."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def fill_default(column: ColumnOrName, value: object) -> Column:
    """Replace nulls with ``value``."""
    return coalesce(column, lit(value))

"""Cleansing rules for names, codes and identifiers.

Trimming removes U+0020 only. Code and prefix matching is case-insensitive for ASCII letters only,
so results do not depend on the locale or Unicode version.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    replace,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    when,
)

from starloom.functions.columns import ColumnOrName, as_column

UNKNOWN = "n/a"


def trim_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, preserving tabs and nulls."""
    return trim(column)


def upper_ascii(column: ColumnOrName) -> Column:
    return translate(column, ascii_lowercase, ascii_uppercase)


def normalize_key(column: ColumnOrName) -> Column:
    """Trim and uppercase a code or key so that comparisons ignore padding and case."""
    return upper_ascii(trim(column))


def text_pattern(column: ColumnOrName) -> Column:
    """Build a format mask: A for each ASCII uppercase letter, a for each lowercase letter and 9 for each digit."""
    return translate(
        column,
        ascii_uppercase + ascii_lowercase + digits,
        "A" * 26 + "a" * 26 + "9" * 10,
    )


def _lookup_label(column: ColumnOrName, labels: Mapping[str, str]) -> Column:
    entries = [
        lit(text) for code, label in labels.items() for text in (code.upper(), label)
    ]
    return try_element_at(create_map(*entries), normalize_key(column))


def decode_codes(
    column: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map codes to their labels, using ``default`` for nulls and unmapped codes."""
    return coalesce(_lookup_label(column, labels), lit(default))


def standardize_values(
    column: ColumnOrName, aliases: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map known aliases to their canonical values.

    Blank or null values become ``default``; all other values are trimmed and passed through.
    """
    return coalesce(
        _lookup_label(column, aliases),
        null_if_placeholder(trim(column), ""),
        lit(default),
    )


def null_if_placeholder(column: ColumnOrName, placeholder: str = UNKNOWN) -> Column:
    """Replace values equal to ``placeholder`` with null."""
    return nullif(column, lit(placeholder))


def prefer_source(
    primary: ColumnOrName, fallback: ColumnOrName, placeholder: str = UNKNOWN
) -> Column:
    """Return ``primary`` unless it is null or ``placeholder``, else ``fallback``, else ``placeholder``."""
    return coalesce(
        null_if_placeholder(primary, placeholder), fallback, lit(placeholder)
    )


def split_composite_key(
    column: ColumnOrName, prefix_length: int = 5
) -> tuple[Column, Column]:
    """Split ``SH-BV-BX-1099`` into the group id ``SH_BV`` and the item number ``BX-1099``.

    The character after the prefix is the separator and is dropped. A short key yields an empty item number.
    """
    group_id = replace(substring(column, 1, prefix_length), lit("-"), lit("_"))
    return group_id, substr(column, lit(prefix_length + 2))


def strip_prefix(column: ColumnOrName, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, if present."""
    has_prefix = upper_ascii(substring(column, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(column, lit(len(prefix) + 1))).otherwise(
        as_column(column)
    )


def strip_separator(column: ColumnOrName, separator: str) -> Column:
    """Remove all occurrences of ``separator``."""
    return replace(column, lit(separator))

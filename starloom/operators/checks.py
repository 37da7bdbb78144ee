"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from starloom.functions.columns import any_of
from starloom.functions.dates import parse_int_date
from starloom.functions.predicates import (
    amounts_inconsistent,
    has_outer_spaces,
    out_of_order,
    out_of_range,
)
from starloom.operators.rows import prepend_labels, union_all


def find_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is true; a null result is not a violation."""
    return df.filter(condition)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns``, including nulls, with its ``row_count``."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], flag_null: bool = False
) -> DataFrame:
    """Return duplicate keys and, with ``flag_null``, keys that contain a null."""
    conditions = [col("row_count") > 1, *(isnull(key) for key in keys if flag_null)]
    return find_violations(distinct_values(df, keys), any_of(conditions))


def check_key(df: DataFrame, key: str, flag_null: bool = True) -> DataFrame:
    """Return the values of ``key`` that violate a primary key constraint, with their ``row_count``."""
    return find_duplicate_keys(df, [key], flag_null)


def check_trimmed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a leading or trailing space in any of ``columns``."""
    return find_violations(df, any_of(has_outer_spaces(column) for column in columns))


def check_range(
    df: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    flag_null: bool = False,
) -> DataFrame:
    """Return the rows where ``column`` is out of range or, with ``flag_null``, is null."""
    return find_violations(df, out_of_range(column, low, high, flag_null))


def check_order(
    df: DataFrame, first_column: str, later_columns: Sequence[str]
) -> DataFrame:
    """Return the rows where ``first_column`` is later than any of ``later_columns``."""
    return find_violations(df, out_of_order(first_column, later_columns))


def check_int_date(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Return rows with an invalid yyyyMMdd integer, with ``reason`` ``out_of_range`` or ``not_a_date``; nulls pass."""
    is_invalid_date = isnotnull(column) & parse_int_date(column).isNull()
    reason = when(out_of_range(column, low, high), "out_of_range").when(
        is_invalid_date, "not_a_date"
    )
    return find_violations(df.withColumn("reason", reason), isnotnull("reason"))


def check_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return combinations that are inconsistent or contain a null or non-positive value, with their ``row_count``."""
    return distinct_values(
        find_violations(df, amounts_inconsistent(amount, quantity, price)),
        [amount, quantity, price],
    )


def measure_dependency(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Return a one-row summary of how well the functional dependency ``determinant`` -> ``dependent`` holds.

    ``conflicting_keys`` counts the ``keys`` that map to multiple values. ``rows_to_fix`` is the minimum number
    of rows that must change to resolve all conflicts. Rows with a null in either column are excluded.
    """
    key_counts = (
        distinct_values(
            df.dropna(subset=[determinant, dependent]), [determinant, dependent]
        )
        .groupBy(determinant)
        .agg(F.sum("row_count").alias("rows"), F.max("row_count").alias("agreeing"))
    )
    return key_counts.selectExpr(
        "zeroifnull(sum(rows)) AS rows_checked",
        "count(*) AS keys",
        "count_if(agreeing < rows) AS conflicting_keys",
        "zeroifnull(sum(rows - agreeing)) AS rows_to_fix",
    )


def quality_report(
    checks: Mapping[str, DataFrame], profiles: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run a suite as one job, reporting each ``check_name``, its number of ``findings`` and whether it ``passed``.

    Profiles list values for manual review, so they neither pass nor fail. Each DataFrame is
    evaluated separately; ``rule_report`` is cheaper when several checks read the same table.
    """

    def summarize_check(name: str, findings: DataFrame, passed_expr: str) -> DataFrame:
        return prepend_labels(
            findings.selectExpr("count(*) AS findings", f"{passed_expr} AS passed"),
            check_name=name,
        )

    return union_all(
        [
            *(
                summarize_check(name, findings, "count(*) = 0")
                for name, findings in checks.items()
            ),
            *(
                summarize_check(name, values, "boolean(NULL)")
                for name, values in (profiles or {}).items()
            ),
        ]
    )


@dataclass(frozen=True)
class Rule:
    """A data quality rule that counts the rows matching ``where``, or their unique values in the ``distinct`` columns.

    With ``as_key``, only values that are duplicated or contain a null count. A ``profile`` neither passes nor fails.
    """

    where: Column | None = None
    distinct: Sequence[str] = ()
    as_key: bool = False
    profile: bool = False


def rule_report(tables: Sequence[tuple[DataFrame, Mapping[str, Rule]]]) -> DataFrame:
    """Build a ``quality_report`` from each table's named rules, with one scan per table and two shuffles in total."""
    rules = {
        name: rule for _, table_rules in tables for name, rule in table_rules.items()
    }

    def build_match(name: str, rule: Rule) -> Column:
        value = array(*(col(column).cast("string") for column in rule.distinct)).cast(
            "array<string>"
        )
        match_struct = struct(
            lit(list(rules).index(name)).alias("rule"), value.alias("value")
        )
        return match_struct if rule.where is None else when(rule.where, match_struct)

    def lookup_by_rule(values: list) -> Column:
        return lit(values)[col("rule")]

    matches = union_all(
        df.select(inline(array(*starmap(build_match, table_rules.items()))))
        for df, table_rules in tables
    )
    row_count = col("count")
    is_key = lookup_by_rule([rule.as_key for rule in rules.values()])
    is_invalid_key = (row_count > 1) | (size(array_compact("value")) < size("value"))
    findings = when(size("value") == 0, row_count).otherwise(
        (~is_key | is_invalid_key).cast("long")
    )
    value_counts = matches.filter("rule IS NOT NULL").groupBy("rule", "value").count()
    finding_counts = value_counts.select("rule", findings.alias("findings"))
    zero_counts = finding_counts.sparkSession.range(0, len(rules), 1, 1).selectExpr(
        "int(id) AS rule", "0L AS findings"
    )
    passed = when(
        ~lookup_by_rule([rule.profile for rule in rules.values()]), col("findings") == 0
    )
    return (
        union_all([finding_counts, zero_counts])
        .groupBy("rule")
        .agg(F.sum("findings").alias("findings"))
        .select(
            lookup_by_rule(list(rules)).alias("check_name"),
            "findings",
            passed.alias("passed"),
        )
    )

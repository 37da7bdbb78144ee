"""Key existence checks for large tables against a reference table that contains most of their keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit

from starloom.operators.joins import Lookup, enrich
from starloom.sources.staging import materialize


def build_membership_lookup(
    fact_df: DataFrame, reference_df: DataFrame, on: Mapping[str, str], flag_col: str
) -> Lookup:
    """Build a ``flag_key_exists`` equivalent for rows of ``fact_df``, using the keys missing from ``reference_df``.

    The missing keys are materialized eagerly. They are usually few enough to broadcast even when the
    reference table is too large, so only distinct keys are shuffled, not the fact rows.
    """
    ((fact_key, reference_key),) = on.items()
    # Avoid an anti join: Spark would push it below the aggregation and shuffle one key per row.
    all_keys_df = fact_df.select(fact_key, lit(False).alias(flag_col)).union(
        reference_df.select(reference_key, lit(True))
    )
    missing_keys_df = materialize(
        all_keys_df.groupBy(fact_key)
        .agg(bool_or(flag_col).alias(flag_col))
        .filter(~col(flag_col))
    )
    key_exists = isnotnull(fact_key) & isnull(flag_col)
    return lambda df: enrich(df, missing_keys_df, fact_key).withColumn(
        flag_col, key_exists
    )

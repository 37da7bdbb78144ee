"""Slowly changing dimension (SCD) validity intervals. End dates are inclusive; null means open-ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    percent_rank,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.columns import ColumnOrName, is_distinct_from
from starloom.functions.dates import truncate_to_date
from starloom.operators.joins import enrich
from starloom.operators.rows import union_all
from starloom.operators.sketches import HOT_KEY_MIN_ROWS, find_hot_keys
from starloom.sources.staging import materialize

# Number of chunks used to spread a hot key's same-day versions across tasks.
_CHUNKS_PER_DAY = 256
# Average number of versions each row is compared with in an as-of join.
_VERSIONS_PER_BUCKET = 16


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions whose end date is null."""
    return df.filter(isnull(end_col))


def close_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null if there is no next start date.

    Versions are ordered by ``start_col`` and then by the remaining columns, nulls first. Null keys form
    one group. Each row is shuffled once, unless a sketch finds that its key has at least ``hot_rows``
    versions. These hot keys are first processed in chunks, so that a task holds at most
    ``_CHUNKS_PER_DAY`` of a key's unresolved versions per calendar day.
    """
    order_cols = [
        start_col,
        *(column for column in df.columns if column not in (*keys, start_col, end_col)),
    ]
    versions_df = df.withColumns(
        {
            "_key": xxhash64(*keys),
            "_day": truncate_to_date(start_col),
            "_settled_in": lit(None).cast("bigint"),
        }
    )
    if hot_keys := find_hot_keys(versions_df, "_key", hot_rows):
        is_hot_key = col("_key").isin(hot_keys)
        versions_df = union_all(
            [
                versions_df.filter(~is_hot_key),
                _split_same_day_versions(
                    versions_df.filter(is_hot_key), keys, order_cols
                ),
            ]
        )

    next_unresolved_date = lead("_day").over(
        Window.partitionBy(*keys, "_settled_in").orderBy(*order_cols)
    )
    next_start_date = when(isnull("_settled_in"), next_unresolved_date).otherwise(
        col("_day")
    )
    return versions_df.withColumn(end_col, date_sub(next_start_date, 1)).drop(
        "_key", "_day", "_settled_in"
    )


def _split_same_day_versions(
    versions_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Chunk same-day versions by input partition and set ``_settled_in`` to a chunk ID on superseded rows.

    Every row but the last in a chunk has a same-day successor. Only the last needs to be compared
    with the key's other versions.
    """
    chunked_df = versions_df.withColumn(
        "_piece", spark_partition_id() % _CHUNKS_PER_DAY
    )
    has_successor = (
        lead("_piece")
        .over(Window.partitionBy(*keys, "_day", "_piece").orderBy(*order_cols))
        .isNotNull()
    )
    return chunked_df.withColumn(
        "_settled_in", when(has_successor, xxhash64("_day", "_piece"))
    ).drop("_piece")


def track_changes(snapshots_df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Build an SCD Type 2 history from snapshots, with one row per period in which a key is unchanged.

    ``snapshots_df`` must have at most one row per key and date, so the number of dates bounds the
    per-key sort. Null dates sort first. Renames ``date_col`` to ``valid_from`` and adds ``version``,
    ``valid_to`` and ``changed_columns`` (relative to the previous version).
    """
    tracked_cols = [
        column for column in snapshots_df.columns if column not in (key, date_col)
    ]
    key_window = Window.partitionBy(key).orderBy(date_col)
    changed_cols = concat_ws(
        ",",
        *(
            when(is_distinct_from(column, col("_before")[column]), column)
            for column in tracked_cols
        ),
    )
    return (
        snapshots_df.withColumn("_before", lag(struct(*tracked_cols)).over(key_window))
        .filter(is_distinct_from(struct(*tracked_cols), "_before"))
        .select(
            key,
            row_number().over(key_window).alias("version"),
            *tracked_cols,
            col(date_col).alias("valid_from"),
            date_sub(lead(date_col).over(key_window), 1).alias("valid_to"),
            when(isnotnull("_before"), changed_cols).alias("changed_columns"),
        )
    )


def _time_bucket(date_col: ColumnOrName) -> Column:
    """Return the time bucket index of ``date_col`` within a key's history, or 0 if it is not bucketed."""
    bucket = floor(datediff(date_col, "_first_day") / col("_bucket_days"))
    return greatest(least(bucket, "_last_bucket"), lit(0))


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    prefer: Sequence[str],
) -> DataFrame:
    """Add ``start_col`` and the ``prefer`` columns from the key's version effective on ``date_col``.

    The effective version has the latest start on or before that date; null starts sort first.
    Ties are broken by the greatest ``prefer`` values. Rows are never duplicated or dropped.

    Versions are first deduplicated into non-overlapping intervals. Long histories are then split into
    time buckets that become part of the join key, so each row is compared only with nearby versions.
    """
    deduplicated_df = materialize(
        versions_df.filter(isnotnull(key))
        .groupBy(key, start_col)
        .agg(F.max(struct(*prefer)).alias("_winner"))
    )
    key_window = Window.partitionBy(key).orderBy(start_col)
    intervals_df = deduplicated_df.select(
        key, start_col, "_winner.*", lead(start_col).over(key_window).alias("_until")
    )

    # Size buckets from the 5th to 95th percentile of starts, so an outlier such as 1899 does not widen them all.
    inlier_start = when(
        percent_rank().over(key_window).between(0.05, 0.95), col(start_col)
    )
    num_buckets = ceil(count("_usual") / _VERSIONS_PER_BUCKET)
    bucket_specs_df = materialize(
        deduplicated_df.select(key, inlier_start.alias("_usual"))
        .groupBy(key)
        .agg(
            F.min("_usual").alias("_first_day"),
            ceil(
                try_divide(datediff(F.max("_usual"), F.min("_usual")) + 1, num_buckets)
            ).alias("_bucket_days"),
            (num_buckets - 1).alias("_last_bucket"),
        )
        .filter("_last_bucket > 0")
    )

    first_bucket = when(isnotnull(start_col), _time_bucket(start_col)).otherwise(0)
    last_bucket = when(isnotnull("_until"), _time_bucket("_until")).otherwise(
        zeroifnull("_last_bucket")
    )
    bucketed_intervals_df = materialize(
        enrich(intervals_df, bucket_specs_df, key)
        .withColumn("_bucket", explode(sequence(first_bucket, last_bucket)))
        .select(*intervals_df.columns, "_bucket")
    )
    bucketed_rows_df = enrich(df, bucket_specs_df, key).select(
        *df.columns, when(isnotnull(date_col), _time_bucket(date_col)).alias("_bucket")
    )
    has_started = isnull(start_col) | (col(start_col) <= col(date_col))
    has_not_ended = isnull("_until") | (col(date_col) < col("_until"))
    joined_df = enrich(
        bucketed_rows_df,
        bucketed_intervals_df,
        [key, "_bucket"],
        condition=has_started & has_not_ended,
    )
    return joined_df.drop("_bucket", "_until")

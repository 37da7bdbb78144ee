"""Lookup joins that handle key skew on either side.

None of these joins forces a broadcast, since dimensions grow over time. Spark broadcasts a side
whose size is below its threshold and shuffles otherwise. For a stored table it uses the compressed
size, which is a small fraction of the in-memory hash table. The lookup builders therefore also
limit the row count of a broadcast.

* Hot keys in ``rows``, such as a shared walk-in account or null, are split by adaptive query
  execution (AQE). ``enrich`` structures the join so that this optimization applies.
* When a dimension is too large to broadcast, ``tiered_lookup`` joins the most frequent fact keys
  against a small subset of it, so those rows are not shuffled.
* Hot keys in ``lookup``, such as a placeholder ID, cannot be split by AQE in a left join.
  ``salted_lookup`` detects and salts these keys first.
* Keys that are hot on *both* sides produce a Cartesian product. When the result is only summed,
  ``weighted_lookup`` scales the measures instead of duplicating rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from starloom.functions.columns import all_of, fill_default
from starloom.operators.rows import get_shuffle_partitions
from starloom.operators.sketches import HOT_KEY_MIN_ROWS, sketch_hot_keys
from starloom.session import broadcast_limit, estimate_size_bytes, fits_broadcast
from starloom.sources.staging import materialize

JoinKeys = str | Sequence[str] | Mapping[str, str]
# A prepared left join, to be applied with ``DataFrame.transform``.
Lookup = Callable[[DataFrame], DataFrame]
# Conservative size of one stored value, used to convert the broadcast threshold to a key count.
_BYTES_PER_VALUE = 16
# A full dimension may exceed that key count by this factor, since broadcasting it avoids shuffling the fact table.
_DIMENSION_HEADROOM = 4


def _key_pairs(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {on: on} if isinstance(on, str) else {key: key for key in on}


def _mask_key_partitioning(keys: Sequence[str], side: str) -> dict[str, Column]:
    """Return copies of the join keys that hide their partitioning from the optimizer.

    AQE splits a skewed join only if both inputs come directly from an exchange and nothing
    downstream relies on the join's partitioning. A lookup that was just grouped by the key, or
    a second join on the same key, would share an exchange and leave the hot key in one task.
    """
    return {f"_{side}_key_{index}": least(key, key) for index, key in enumerate(keys)}


def enrich(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, adding the non-key columns of each match.

    ``on`` names the join keys, or maps keys in ``rows`` to keys in ``lookup``. Keys must match
    exactly, and nulls never match unless ``match_nulls`` is set. Duplicate lookup keys fan out
    rows. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``, and ``condition`` is an
    additional join predicate.
    """
    key_pairs = _key_pairs(on)
    left_keys = _mask_key_partitioning(list(key_pairs), "left")
    right_keys = _mask_key_partitioning(list(key_pairs.values()), "right")
    predicates = [
        equal_null(left, right) if match_nulls else col(left) == col(right)
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = rows.withColumns(left_keys).join(
        lookup.withColumns(right_keys).drop(*key_pairs.values()),
        all_of(predicates),
        how,
    )
    return joined_df.drop(*left_keys, *right_keys)


def broadcast_rows(spark: SparkSession, columns: int) -> int:
    """Estimate how many rows with the given column count fit within the session's broadcast threshold."""
    return max(broadcast_limit(spark), 0) // (_BYTES_PER_VALUE * columns)


def _can_broadcast(lookup: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the full lookup can be broadcast. Triggers a count if it passes the size check."""
    if max_rows is None:
        max_rows = _DIMENSION_HEADROOM * broadcast_rows(lookup.sparkSession, columns=2)
    return fits_broadcast(lookup) and lookup.count() <= max_rows


def _most_frequent_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys, including null. Collects only a histogram of counts."""
    counts_df = materialize(rows.groupBy(key).agg(count("*").alias("_rows")))
    for frequency, num_keys in sorted(
        counts_df.groupBy("_rows").count().collect(), reverse=True
    ):
        limit -= num_keys
        if limit < 0:
            return counts_df.filter(col("_rows") > frequency).select(key)
    return counts_df.select(key)


def tiered_lookup(
    lookup: DataFrame, on: str | Mapping[str, str], facts: DataFrame
) -> Lookup:
    """Build a single-key left join for rows distributed like ``facts`` and a materialized lookup without hot keys.

    If the lookup is too large to broadcast, the subset for the most frequent keys in ``facts`` is materialized
    eagerly, and rows with those keys join without a shuffle. The remaining rows have no hot keys. They are
    shuffled, using a shuffle hash join to avoid a sort if the lookup partitions are small enough.
    ``facts`` affects only the join strategy, not the result.
    """
    ((left_key, right_key),) = _key_pairs(on).items()
    threshold = broadcast_limit(lookup.sparkSession)
    lookup_bytes = estimate_size_bytes(lookup)
    if threshold <= 0 or _can_broadcast(lookup):
        return partial(enrich, lookup=lookup, on=on)
    hinted_df = (
        lookup.hint("shuffle_hash")
        if lookup_bytes <= threshold * get_shuffle_partitions(lookup.sparkSession)
        else lookup
    )
    shuffle_join = partial(enrich, lookup=hinted_df, on=on)
    if facts.isStreaming or estimate_size_bytes(facts) <= lookup_bytes:
        return shuffle_join

    frequent_keys_df = materialize(
        _most_frequent_keys(
            facts, left_key, broadcast_rows(lookup.sparkSession, len(lookup.columns))
        )
    )
    matches_df = enrich(lookup, frequent_keys_df, {right_key: left_key}, "semi")
    frequent_lookup_df = materialize(
        enrich(frequent_keys_df, matches_df, on).withColumn("_common", lit(True))
    )
    if not fits_broadcast(frequent_lookup_df):
        return shuffle_join

    def apply_lookup(rows: DataFrame) -> DataFrame:
        joined_df = enrich(rows, frequent_lookup_df, left_key, match_nulls=True)
        unmatched_df = joined_df.filter(isnull("_common")).select(*rows.columns)
        return (
            joined_df.filter("_common")
            .drop("_common")
            .unionByName(shuffle_join(unmatched_df))
        )

    return apply_lookup


def salted_lookup(
    lookup: DataFrame,
    on: str | Mapping[str, str],
    hot_rows: int = HOT_KEY_MIN_ROWS,
    facts: DataFrame | None = None,
    max_broadcast_rows: int | None = None,
) -> Lookup:
    """Build a single-key left join for a lookup that may contain any number of rows per key.

    Unless the lookup is small enough to broadcast, its hot keys are detected eagerly with a sketch. Their
    lookup rows are salted across all shuffle partitions, and matching input rows are replicated per salt.
    Delegates to ``tiered_lookup`` if there are no hot keys and ``facts`` is given. For non-fact
    inputs, ``max_broadcast_rows`` can override the default row limit, which is tuned for dimensions.
    """
    ((left_key, right_key),) = _key_pairs(on).items()
    if _can_broadcast(lookup, max_broadcast_rows):
        return partial(enrich, lookup=lookup, on=on)
    hot_keys = sketch_hot_keys(lookup, right_key, hot_rows)
    if not hot_keys and facts is not None:
        return tiered_lookup(lookup, on, facts)
    if fits_broadcast(lookup):
        # Force a sort-merge join, since Spark would still broadcast based on byte size alone.
        lookup = lookup.hint("merge")
    if not hot_keys:
        return partial(enrich, lookup=lookup, on=on)

    num_salts = get_shuffle_partitions(lookup.sparkSession)
    # The input partition ID separates duplicate rows and, unlike a random salt, is stable across task retries.
    salt = pmod(F.hash(*lookup.columns, spark_partition_id()), lit(num_salts))
    salted_df = lookup.withColumns(
        {
            "_salt": when(col(right_key).isin(hot_keys), salt).otherwise(0),
            "_found": lit(True),
        }
    )
    max_salt = when(col(left_key).isin(hot_keys), num_salts - 1).otherwise(0)

    def apply_lookup(rows: DataFrame) -> DataFrame:
        replicated_df = rows.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        joined_df = enrich(
            replicated_df, salted_df, {left_key: right_key, "_salt": "_salt"}
        )
        # Hot keys always have a match, so drop replicas that landed on an empty salt bucket.
        return joined_df.filter(isnotnull("_found") | (max_salt == 0)).drop(
            "_salt", "_found"
        )

    return apply_lookup


def weighted_lookup(lookup: DataFrame, key: str, measures: Sequence[str]) -> Lookup:
    """Build a left join for rows that will be summed: duplicate matches scale ``measures`` instead of adding rows.

    Duplicate counts are materialized eagerly, which also gives Spark accurate size statistics. If the lookup
    has only its key column, just the duplicated keys are needed, and they are usually few enough to broadcast.
    """
    counts_df = (
        lookup.filter(isnotnull(key))
        .groupBy(*lookup.columns)
        .agg(count("*").alias("_copies"))
    )
    add_weights = salted_lookup(
        materialize(
            counts_df.filter("_copies > 1") if lookup.columns == [key] else counts_df
        ),
        key,
    )
    weighted_measures = {
        name: col(name) * fill_default("_copies", 1) for name in measures
    }
    return (
        lambda rows: rows.transform(add_weights)
        .withColumns(weighted_measures)
        .drop("_copies")
    )


def lookup_key(
    facts: DataFrame,
    dimension_df: DataFrame,
    on: Mapping[str, str],
    *columns: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replace a fact table's natural key with ``columns`` from the dimension, usually its surrogate key.

    ``on`` maps the fact column to the dimension column. Unmatched fact rows are kept with nulls.
    The dimension is pruned to the named columns before the join. If ``facts`` is the result of another
    join, pass that join's input as ``like`` so keys can be counted without executing it.
    """
    ((fact_key, dimension_key),) = on.items()
    lookup = dimension_df.select(col(dimension_key).alias(fact_key), *columns)
    return facts.transform(
        salted_lookup(lookup, fact_key, facts=facts if like is None else like)
    ).drop(fact_key)


def flag_key_exists(
    rows: DataFrame, reference_df: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` indicating whether each row's key exists in ``reference_df``. Never duplicates rows."""
    keys_df = (
        reference_df.select(*_key_pairs(on).values())
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return enrich(rows, keys_df, on).withColumn(flag_col, isnotnull(flag_col))


def flag_dimension_matches(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``has_<key>`` flag for each foreign key, indicating whether it exists in its dimension."""
    for key, dimension_df in dimensions.items():
        fact_df = flag_key_exists(fact_df, dimension_df, key, f"has_{key}")
    return fact_df


def find_orphans(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact rows unmatched in at least one dimension, once each, with the ``flag_dimension_matches`` flags."""
    return flag_dimension_matches(fact_df, dimensions).filter(
        ~all_of(col(f"has_{key}") for key in dimensions)
    )

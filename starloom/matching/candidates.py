"""Generate candidate record pairs by blocking, avoiding an all-pairs join on skewed customer numbers or names.

Records that agree on every compared field are deduplicated to the one with the lowest id. Whether two deduplicated
records are paired never depends on a third record's id. Records that share a high-frequency (``crowded``) number,
and large groups that share a rare name, are also assigned to *large blocks* (the ``circle`` column), whose members
are compared through representatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import enrich
from starloom.operators.rows import union_all
from starloom.operators.similarity import find_similar_pairs
from starloom.sources.staging import materialize

MAX_NAME_EDITS = 2
# Above this many names per number, or deduplicated records per rare name, use representatives instead of all pairs.
LARGE_BLOCK_THRESHOLD = 12

_MATCH_COLUMNS = ["customer_number", "name", "gender", "birthdate", "country"]


def deletion_keys(column: str) -> Column:
    """Return hashes of the value and each single-character deletion of it. Values one typo apart share a hash."""
    deletion_hash = f"at -> xxhash64(overlay({column} PLACING '' FROM at FOR 1))"
    return expr(
        f"array_distinct(transform(sequence(1, length({column}) + 1), {deletion_hash}))"
    )


def one_typo_apart(left: str, right: str) -> Column:
    """Return whether two customer numbers differ but share one of their ``deletion_keys``."""
    return when(
        levenshtein(left, right, 2) > 0,
        arrays_overlap(deletion_keys(left), deletion_keys(right)),
    ).otherwise(False)


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Return candidate id pairs with ``a < b``.

    ``records`` must include ``namesakes`` (expected name frequency) and ``crowded`` (high-frequency number flag).

    Deduplicated records are paired if they share a number or a rare name; share a name and have similar numbers; or
    have similar names and share a birth date or a high-frequency number. The remaining pairs in large blocks are
    handled through ``assign_large_blocks``.
    """
    grouped = records.groupBy(*_MATCH_COLUMNS, "crowded")
    min_exprs = (F.min(column).alias(column) for column in ("id", "namesakes"))
    deduped = materialize(grouped.agg(*min_exprs, (count("*") > 1).alias("copied")))
    representatives = materialize(
        deduped.filter("copied").select(*_MATCH_COLUMNS, col("id").alias("a"))
    )
    # Prefilter on hashes, which can be broadcast when full records cannot, so most records skip the exact join.
    digest = xxhash64(*_MATCH_COLUMNS).alias("digest")
    hash_matches = enrich(
        records.select("*", digest),
        materialize(representatives.select(digest)),
        "digest",
        "semi",
    )
    duplicate_pairs = (
        enrich(hash_matches, representatives, _MATCH_COLUMNS, match_nulls=True)
        .filter("a < id")
        .selectExpr("a", "id AS b")
    )

    by_number, by_name = (
        materialize(_with_shared_value_counts(deduped, column))
        for column in ("customer_number", "name")
    )
    is_small_block = col("bearers") <= LARGE_BLOCK_THRESHOLD
    is_frequent_number = isnotnull("crowded")
    by_deletion_key = by_name.filter("customer_number IS NOT NULL").withColumn(
        "slip", explode(deletion_keys("customer_number"))
    )
    blocks = [
        deduped.withColumn("block", concat(lit("born "), "birthdate")),
        by_number.filter(is_frequent_number).withColumn(
            "block", concat(lit("number "), "customer_number")
        ),
    ]
    return union_all(
        [
            duplicate_pairs,
            all_pairs_within(
                by_number.filter(~is_frequent_number), ["customer_number"]
            ),
            all_pairs_within(
                by_name.filter(is_small_block & (col("namesakes") < 1)), ["name"]
            ),
            all_pairs_within(by_deletion_key, ["name", "slip"]),
            _similar_name_pairs(union_all(blocks).dropna(subset=["block", "name"])),
        ]
    ).distinct()


def assign_large_blocks(records: DataFrame) -> DataFrame:
    """Return one row per record ``id`` and large block (``circle``) it belongs to, with its subgroup (``kind``).

    A block is keyed on a high-frequency ``number``, alone or with a first or last name, or on a rare name. Its
    ``level`` is the minimum name agreement within it. Records in one subgroup score the same against any block
    member, unless they agree with that member on more than the block and subgroup imply.
    """

    def build_block_key(number: Column, level: str, field: str) -> Column:
        shared_value = concat(lit(f"{field} "), lower(field)).alias("shared")
        return struct(number.alias("number"), lit(level).alias("level"), shared_value)

    number = col("customer_number")
    is_frequent_number = col("crowded")
    has_name = isnotnull("name")
    block_keys = array(
        when(
            is_frequent_number, build_block_key(number, "different", "customer_number")
        ),
        *(
            when(is_frequent_number & has_name, build_block_key(number, "partly", part))
            for part in ("first_name", "last_name")
        ),
        when(
            isnotnull("bearers") & (col("namesakes") < 1),
            build_block_key(lit(None).cast("string"), "same", "name"),
        ),
    )
    subgroup_key = struct(
        "gender",
        "country",
        *(
            isnull(field).alias(f"no_{field}")
            for field in ("customer_number", "name", "birthdate")
        ),
        when(col("circle.level") == "same", col("namesakes")).alias("namesakes"),
    )
    frequent_names = materialize(
        records.groupBy("name")
        .agg(count("*").alias("bearers"))
        .filter(col("bearers") > LARGE_BLOCK_THRESHOLD)
    )
    members = enrich(records, frequent_names, "name").withColumn(
        "circle", explode(array_compact(block_keys))
    )
    return members.select("id", "circle", subgroup_key.alias("kind"))


def representative_pairs(block_members: DataFrame) -> DataFrame:
    """Pair each block member with the lowest id of every subgroup; return ids ``a < b`` and their ``circle``."""
    representatives = (
        block_members.groupBy("circle", "kind")
        .agg(F.min("id").alias("first"))
        .drop("kind")
    )
    pairs = enrich(block_members, representatives, "circle", "inner").filter(
        "id != first"
    )
    return pairs.selectExpr(
        "least(id, first) AS a", "greatest(id, first) AS b", "circle"
    )


def _with_shared_value_counts(records: DataFrame, column: str) -> DataFrame:
    """Return records whose ``column`` value occurs more than once, with the count in ``bearers``."""
    counts = materialize(
        records.groupBy(column).agg(count("*").alias("bearers")).filter("bearers > 1")
    )
    return enrich(records, counts, column, "inner")


def all_pairs_within(records: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return all id pairs ``a < b`` within each group. The output is quadratic in the group size."""
    left, right = (
        records.select(*group_keys, col("id").alias(id_alias))
        for id_alias in ("a", "b")
    )
    return enrich(left, right, group_keys, "inner", condition=expr("a < b")).select(
        "a", "b"
    )


def _similar_name_pairs(blocked_records: DataFrame) -> DataFrame:
    """Return pairs with equal or similar names within each ``block``.

    Records that differ only in customer number are paired through the one with the lowest id.
    """
    group_keys = ["block", "name", "gender", "country"]
    has_multiple = (count("*") > 1).alias("several")
    groups = materialize(
        blocked_records.groupBy(*group_keys).agg(
            F.min("id").alias("first"), has_multiple
        )
    )
    multi_record_groups = materialize(groups.filter("several").drop("several"))
    within_pairs = enrich(
        blocked_records, multi_record_groups, group_keys, "inner", match_nulls=True
    ).selectExpr("first AS a", "id AS b")

    names = materialize(
        groups.groupBy("block", col("name").alias("text")).agg(
            F.min("first").alias("id"), has_multiple
        )
    )
    # A name with a single group already has that group's id, so only multi-group names need a lookup.
    shared_names = materialize(names.filter("several").drop("several"))
    group_lookup = materialize(
        enrich(
            groups, shared_names, {"block": "block", "name": "text"}, "inner"
        ).select("id", "first")
    )
    name_pairs = (
        find_similar_pairs(names.drop("several"), MAX_NAME_EDITS)
        .select("a", "b")
        .union(shared_names.select("id", "id"))
    )
    cross_pairs = enrich(
        enrich(name_pairs, group_lookup.toDF("a", "one"), "a"),
        group_lookup.toDF("b", "other"),
        "b",
    )
    cross_pairs = cross_pairs.selectExpr(
        "coalesce(one, a) AS one", "coalesce(other, b) AS other"
    )
    return within_pairs.union(
        cross_pairs.selectExpr("least(one, other)", "greatest(one, other)")
    ).filter("a < b")

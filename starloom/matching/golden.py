"""Golden records: one merged record per person, built from all CRM and ERP records.

1. Normalize customer numbers. ERP rows have no name, so the number is the join key to CRM records. Numbers
   found in only one system are linked if they are one typo apart and a match is more likely than chance.
2. Generate candidate pairs by blocking on number, rare name or birth date; see ``candidates``.
3. Compare candidates field by field and score them with weights learned from the data.
   A shared name carries more weight the rarer it is, and a high-frequency number carries less.
   Large blocks are scored through representatives after training, since their pairs would dominate the weights.
4. Cluster likely matches and records with the same customer id into connected components, one per person.
5. Take each attribute of a person from the latest record where it is not null.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    levenshtein,
    lit,
    log,
    lower,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.functions.columns import any_of
from starloom.functions.text import null_if_placeholder
from starloom.matching.candidates import (
    LARGE_BLOCK_THRESHOLD,
    MAX_NAME_EDITS,
    all_pairs_within,
    candidate_pairs,
    assign_large_blocks,
    one_typo_apart,
    representative_pairs,
)
from starloom.matching.erp import (
    erp_profiles,
    normalize_customer_number,
    align_to_crm_numbers,
)
from starloom.matching.weights import (
    MIN_MATCH_PROBABILITY,
    MatchWeights,
    count_patterns,
    exact_match_level,
    learn_weights,
)
from starloom.operators.checks import find_duplicate_keys
from starloom.operators.components import connected_components, links_within
from starloom.operators.joins import enrich
from starloom.operators.ordering import surrogate_key
from starloom.operators.rows import union_all
from starloom.plans.layers import Layers, Source, open_layers
from starloom.plans.silver import standardize_customers
from starloom.schemas import CUSTOMERS
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize, materialize_with_metrics

AGREEMENT_LEVELS = {
    "customer_number": ("same", "crowded", "near", "different"),
    "name": ("same", "close", "partly", "different"),
    "birthdate": ("same", "different"),
    "gender": ("same", "different"),
    "country": ("same", "different"),
}


@dataclass(frozen=True)
class Linkage:
    """Record linkage result: the ``records`` with their cluster's ``person_id``, and the match ``weights`` used."""

    records: DataFrame
    weights: MatchWeights


def person_records(layers: Layers) -> DataFrame:
    """Return distinct CRM records joined to their ERP profiles, plus ERP-only profiles, each with an ``id``."""
    crm = (
        standardize_customers(layers.bronze(CUSTOMERS))
        .select(
            col("cst_id").alias("customer_id"),
            normalize_customer_number("cst_key"),
            null_if_placeholder(btrim("cst_firstname", lit(" \t")), "").alias(
                "first_name"
            ),
            null_if_placeholder(btrim("cst_lastname", lit(" \t")), "").alias(
                "last_name"
            ),
            null_if_placeholder("cst_marital_status").alias("marital_status"),
            null_if_placeholder("cst_gndr").alias("crm_gender"),
            col("cst_create_date").alias("create_date"),
        )
        .distinct()
    )
    crm, erp = run_in_parallel(
        layers.spark,
        lambda: materialize(crm),
        lambda: materialize(erp_profiles(layers)),
    )
    erp = materialize(align_to_crm_numbers(erp, crm))
    erp_only = enrich(
        erp, crm.select("customer_number").distinct(), "customer_number", "anti"
    )
    records = union_all([enrich(crm, erp, "customer_number"), erp_only]).withColumns(
        {
            "name": expr("lower(concat(first_name, ' ', last_name))"),
            "gender": coalesce("crm_gender", "erp_gender"),
        }
    )
    return surrogate_key(
        records, [asc_nulls_last(column) for column in crm.columns], "id"
    )


def _with_frequencies(records: DataFrame, count: int) -> DataFrame:
    """Add ``crowded`` (high-frequency number flag) and ``namesakes`` (expected name frequency).

    The expected frequency assumes that first and last names are independent.
    """
    enriched = name_parts = records.withColumns(
        {"given": lower("first_name"), "family": lower("last_name")}
    )
    for part in ("given", "family"):
        enriched = enrich(
            enriched,
            materialize(
                name_parts.groupBy(part).agg(F.count("*").alias(f"{part}_count"))
            ),
            part,
        )
    name_counts = records.groupBy("customer_number").agg(
        count_distinct("name").alias("names")
    )
    frequent_numbers = materialize(
        name_counts.filter(col("names") > LARGE_BLOCK_THRESHOLD).selectExpr(
            "customer_number", "true AS crowded"
        )
    )
    expected_name_count = (
        col("given_count") / max(count, 1) * col("family_count")
    ).alias("namesakes")
    return materialize(
        enrich(
            enriched.select(*records.columns, expected_name_count),
            frequent_numbers,
            "customer_number",
        )
    )


def _agreement_levels() -> list[Column]:
    """Return the agreement level of each field for the record structs ``one`` and ``other``."""
    left, right = col("one"), col("other")

    def compare_field(field: str) -> Column:
        return exact_match_level(left[field], right[field])

    number_level = (
        when(
            (left["customer_number"] == right["customer_number"]) & left["crowded"],
            "crowded",
        )
        .when(one_typo_apart("one.customer_number", "other.customer_number"), "near")
        .otherwise(compare_field("customer_number"))
    )
    shares_name_part = any_of(
        lower(left[part]) == lower(right[part]) for part in ("first_name", "last_name")
    )
    name_level = (
        when(left["name"].isNull() | right["name"].isNull(), None)
        .when(left["name"] == right["name"], "same")
        .when(levenshtein(left["name"], right["name"], MAX_NAME_EDITS) >= 0, "close")
        .when(shares_name_part, "partly")
        .otherwise("different")
    )
    # Records with the same number share an ERP profile, so its fields are not independent evidence.
    has_separate_profiles = left["customer_number"] != right["customer_number"]
    return [
        name_level.alias("name"),
        number_level.alias("customer_number"),
        compare_field("gender").alias("gender"),
        *(
            when(has_separate_profiles, compare_field(field)).alias(field)
            for field in ("birthdate", "country")
        ),
    ]


def _baseline_agreement() -> dict[str, Column]:
    """Return the agreement of ``one`` and ``other`` implied by their subgroups and block (``circle``) alone."""
    left = col("one")
    right = col("other")
    has_separate_profiles = isnull("circle.number")

    def null_if_missing(field: str, level: Column) -> Column:
        return when(left[field].isNotNull() & right[field].isNotNull(), level)

    return {
        "name": null_if_missing("name", col("circle.level")),
        "customer_number": null_if_missing(
            "customer_number",
            when(has_separate_profiles, "different").otherwise("crowded"),
        ),
        "birthdate": null_if_missing(
            "birthdate", when(has_separate_profiles, "different")
        ),
        "country": when(
            has_separate_profiles, exact_match_level(left["country"], right["country"])
        ),
        "namesakes": least(left["namesakes"], right["namesakes"]),
    }


def _link_large_blocks(
    records: DataFrame,
    compare_pairs: Callable[[DataFrame], DataFrame],
    is_match: Column,
) -> DataFrame:
    """Return matches ``a``, ``b`` that, with the candidates, connect large blocks as an all-pairs comparison would.

    If two subgroups match, all their members are connected through their representatives. A representative can only
    be atypical of its subgroup when extra agreement with a member lowers their score. Such blocks fall back to
    all-pairs comparison.
    """
    block_members = materialize(assign_large_blocks(records))
    compared_pairs = compare_pairs(representative_pairs(block_members)).withColumn(
        "match", is_match
    )
    flagged_pairs = compared_pairs.withColumns(_baseline_agreement()).withColumn(
        "atypical", is_match & ~col("match")
    )
    flagged_pairs, metrics = materialize_with_metrics(
        flagged_pairs.select("a", "b", "circle", "match", "atypical"),
        atypical=count_if("atypical"),
    )
    links = flagged_pairs.filter("match").select("a", "b")
    if not metrics["atypical"]:
        return links
    fallback_members = enrich(
        block_members,
        flagged_pairs.filter("atypical").select("circle").distinct(),
        "circle",
        "semi",
    )
    return links.union(
        compare_pairs(all_pairs_within(fallback_members, ["circle"]))
        .filter(is_match)
        .select("a", "b")
    )


def link_records(layers: Layers) -> Linkage:
    """Cluster CRM and ERP records by person, using each cluster's lowest record id as its ``person_id``."""
    records = person_records(layers)
    count = records.count()
    records_with_frequencies = _with_frequencies(records, count)
    attributes = struct(
        "customer_id",
        "first_name",
        "last_name",
        "namesakes",
        "crowded",
        *AGREEMENT_LEVELS,
    )
    record_structs = records_with_frequencies.select("id", attributes.alias("one"))
    different_customers = "NOT coalesce(one.customer_id = other.customer_id, false)"

    def compare_pairs(id_pairs: DataFrame) -> DataFrame:
        # Most records are not in any pair, so filter them out to avoid shuffling their attributes.
        id_pairs = materialize(id_pairs)
        paired_ids = materialize(
            id_pairs.selectExpr("explode(array(a, b)) AS id").distinct()
        )
        paired_records = enrich(record_structs, paired_ids, "id", "semi")
        pairs = enrich(
            enrich(id_pairs, paired_records.toDF("a", "one"), "a"),
            paired_records.toDF("b", "other"),
            "b",
        )
        return pairs.filter(different_customers).select(
            "*", "one.namesakes", *_agreement_levels()
        )

    def compare_candidates() -> DataFrame:
        return materialize(
            compare_pairs(candidate_pairs(records_with_frequencies)).drop(
                "one", "other"
            )
        )

    def sample_non_match_patterns() -> dict:
        """Count agreement patterns between consecutive records in pseudorandom buckets of about 64."""
        bucket_window = Window.partitionBy(
            pmod(xxhash64("id"), lit(count // 64 + 1))
        ).orderBy(F.hash("id"), "id")
        pairs = record_structs.withColumn(
            "other", lead("one").over(bucket_window)
        ).filter(different_customers)
        return count_patterns(pairs.select(*_agreement_levels()), AGREEMENT_LEVELS)

    candidates, non_match_patterns = run_in_parallel(
        layers.spark, compare_candidates, sample_non_match_patterns
    )
    total_pairs = count * (count - 1) / 2
    weights = learn_weights(
        count_patterns(candidates, AGREEMENT_LEVELS),
        non_match_patterns,
        total_pairs,
        AGREEMENT_LEVELS,
    )
    # Apply a term frequency adjustment, since the exact-name weight assumes a name of average frequency.
    frequency_adjustment = log(
        weights.by_chance["name"]["same"] * count / col("namesakes")
    )
    probability = weights.probability(
        when(col("name") == "same", frequency_adjustment).otherwise(0.0)
    )
    is_match = probability >= MIN_MATCH_PROBABILITY
    matches = (
        candidates.filter(is_match)
        .select("a", "b")
        .union(_link_large_blocks(records_with_frequencies, compare_pairs, is_match))
    )
    components = connected_components(
        union_all([matches, links_within(records, ["customer_id"], "id")])
    )
    linked_records = records.join(components.toDF("id", "person_id"), "id", "left")
    return Linkage(
        linked_records.withColumn("person_id", coalesce("person_id", "id")), weights
    )


def merge_persons(linked_records: DataFrame) -> DataFrame:
    """Merge records into one row per person, taking the latest non-null values and preferring the CRM gender.

    Most persons have a single record, which is passed through. Only multi-record persons are aggregated.
    """

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(isnotnull(column), struct("create_date", "id")))

    multi_record_ids = materialize(
        find_duplicate_keys(linked_records, ["person_id"]).select("person_id")
    )
    merged = (
        enrich(linked_records, multi_record_ids, "person_id", "semi")
        .groupBy("person_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            *(
                get_latest_non_null(column).alias(column)
                for column in (
                    "customer_number",
                    "first_name",
                    "last_name",
                    "marital_status",
                )
            ),
            coalesce(
                get_latest_non_null("crm_gender"), get_latest_non_null("erp_gender")
            ).alias("gender"),
            *(
                get_latest_non_null(column).alias(column)
                for column in ("birthdate", "country")
            ),
            F.min("create_date").alias("customer_since"),
            count_distinct("customer_id").alias("customer_ids"),
            F.count("*").alias("records"),
        )
    )
    singletons = enrich(
        linked_records, multi_record_ids, "person_id", "anti"
    ).withColumns(
        {
            "gender": coalesce("crm_gender", "erp_gender"),
            "customer_since": col("create_date"),
            "customer_ids": isnotnull("customer_id").cast("bigint"),
            "records": lit(1).cast("bigint"),
        }
    )
    return merged.union(singletons.select(*merged.columns))


def golden_customer_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return one merged record per person, with their lowest customer id and counts of their ids and records."""
    return merge_persons(link_records(open_layers(spark, source)).records)

"""ERP profiles by customer number. ERP rows have no name, so the number is the join key to the CRM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    struct,
    when,
)

from starloom.functions.text import null_if_placeholder, upper_ascii
from starloom.matching.candidates import deletion_keys
from starloom.matching.weights import (
    MIN_MATCH_PROBABILITY,
    count_patterns,
    exact_match_level,
    learn_weights,
)
from starloom.operators.joins import enrich, flag_key_exists
from starloom.operators.rows import union_all
from starloom.plans.layers import Layers
from starloom.plans.silver import ERP_ID_PREFIX
from starloom.quality.rules import EARLIEST_BIRTHDATE
from starloom.schemas import DEMOGRAPHICS, LOCATIONS
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize, materialize_with_metrics

AGREEMENT_LEVELS = {"number": ("near", "different"), "gender": ("same", "different")}


def normalize_customer_number(column: str) -> Column:
    """Uppercase a customer number and strip whitespace, hyphens and all leading ERP prefixes."""
    stripped = regexp_replace(upper_ascii(column), r"[\s-]", "")
    return null_if_placeholder(
        regexp_replace(stripped, f"^({ERP_ID_PREFIX})+", ""), ""
    ).alias("customer_number")


def _resolve_by_vote(df: DataFrame, **fields: Column) -> DataFrame:
    """Return each field's most frequent non-null value per ``customer_number`` as a string, or null on a tie."""
    values = df.select(
        "customer_number",
        *(value.cast("string").alias(name) for name, value in fields.items()),
    )
    unpivoted = values.filter("customer_number IS NOT NULL").unpivot(
        "customer_number", list(fields), "field", "value"
    )
    value_counts = unpivoted.groupBy("customer_number", "field", "value").agg(
        count("value").alias("votes")
    )

    def get_unique_mode(field: str) -> Column:
        min_mode = F.min(
            when(col("field") == field, struct(-col("votes"), "value"))
        ).value
        max_mode = F.max(when(col("field") == field, struct("votes", "value"))).value
        return when(min_mode == max_mode, min_mode).alias(field)

    return value_counts.groupBy("customer_number").agg(*map(get_unique_mode, fields))


def erp_profiles(layers: Layers) -> DataFrame:
    """Return the birth date, gender and country for each normalized customer number.

    Implausibly old birth dates are treated as placeholders and ignored.
    """
    erp_records = union_all(
        [layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)]
    ).select("*", normalize_customer_number("cid"))
    valid_birthdate = when(col("bdate") >= EARLIEST_BIRTHDATE, col("bdate"))
    profiles = _resolve_by_vote(
        erp_records,
        birthdate=valid_birthdate,
        erp_gender=null_if_placeholder("gen"),
        country=null_if_placeholder("cntry"),
    )
    return profiles.withColumn("birthdate", col("birthdate").cast("date"))


def align_to_crm_numbers(profiles: DataFrame, crm: DataFrame) -> DataFrame:
    """Return all profiles, rekeying those that are the only likely match for a CRM number without a profile.

    Candidates are one typo apart. Profiles already matched to another CRM number are known non-matches and provide
    the rate of chance agreement. In a dense number sequence, that rate is so high that nothing is linked.
    """
    crm_numbers = _resolve_by_vote(crm, crm_gender=col("crm_gender")).withColumnRenamed(
        "customer_number", "crm_number"
    )
    unmatched_crm = enrich(
        crm_numbers,
        profiles.select("customer_number"),
        {"crm_number": "customer_number"},
        "anti",
    )
    flagged_profiles = flag_key_exists(profiles, crm, "customer_number", "claimed")
    (unmatched_crm, crm_metrics), (flagged_profiles, erp_metrics) = run_in_parallel(
        crm.sparkSession,
        lambda: materialize_with_metrics(unmatched_crm, rows=count("*")),
        lambda: materialize_with_metrics(
            flagged_profiles,
            claimed=count_if("claimed"),
            free=count_if(~col("claimed")),
        ),
    )
    crm_deletion_keys = unmatched_crm.withColumn(
        "slip", explode(deletion_keys("crm_number"))
    )
    near_matches = enrich(
        flagged_profiles.withColumn("slip", explode(deletion_keys("customer_number"))),
        crm_deletion_keys,
        "slip",
        "inner",
    )
    levels = lit("near").alias("number"), exact_match_level(
        col("crm_gender"), col("erp_gender")
    ).alias("gender")
    near_matches = materialize(
        near_matches.select(
            "crm_number", "customer_number", "claimed", *levels
        ).distinct()
    )

    candidates = near_matches.filter("NOT claimed")
    non_match_patterns = count_patterns(
        near_matches.filter("claimed"), AGREEMENT_LEVELS
    )
    non_match_patterns["different", None] = crm_metrics["rows"] * erp_metrics[
        "claimed"
    ] - sum(non_match_patterns.values())
    candidate_patterns = count_patterns(candidates, AGREEMENT_LEVELS)
    weights = learn_weights(
        candidate_patterns,
        non_match_patterns,
        crm_metrics["rows"] * erp_metrics["free"],
        AGREEMENT_LEVELS,
    )
    conflict_count = sum(
        count("*").over(Window.partitionBy(column)) - 1
        for column in ("crm_number", "customer_number")
    )
    links = candidates.filter(
        weights.probability() >= MIN_MATCH_PROBABILITY
    ).withColumn("rivals", conflict_count)
    linked_profiles = enrich(
        profiles,
        links.filter("rivals = 0").select("customer_number", "crm_number"),
        "customer_number",
    )
    return linked_profiles.withColumn(
        "customer_number", coalesce("crm_number", "customer_number")
    ).drop("crm_number")

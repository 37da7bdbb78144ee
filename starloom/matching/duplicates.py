"""Rule-based duplicate detection: shared customer numbers, or similar names with the same birth date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from starloom.functions.columns import fill_default
from starloom.functions.text import normalize_key
from starloom.operators.components import connected_components, links_within
from starloom.operators.joins import enrich
from starloom.operators.rows import drop_null_keys, union_all
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.layers import Source, open_layers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS
from starloom.sources.staging import materialize


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer ids that are transitively linked by shared customer numbers.

    Each group is identified by its lowest customer id. An unlinked id forms a group of one.
    """
    records = drop_null_keys(open_layers(spark, source).bronze(CUSTOMERS), ["cst_id"])
    numbers = records.select("cst_id", normalize_key("cst_key").alias("number")).filter(
        "number != ''"
    )
    components = connected_components(links_within(numbers, ["number"], "cst_id")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        records.select(col("cst_id").alias("customer_id"))
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return enrich(members, group_sizes, "group_id").withColumn(
        "group_size", fill_default("group_size", 1)
    )


def similar_customers(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Return all customer pairs with the same birth date whose full names are within ``max_edits`` edits.

    Distinct names are matched first, and only the matches are expanded to customers.
    """
    layers = open_layers(spark, source)
    birthdates = (
        drop_null_keys(layers.silver(DEMOGRAPHICS), ["bdate"])
        .groupBy("cid")
        .agg(F.min("bdate").alias("block"))
    )
    named_customers = layers.silver(CUSTOMERS).filter(
        "cst_firstname != '' AND cst_lastname != ''"
    )
    customers = materialize(
        enrich(named_customers, birthdates, {"cst_key": "cid"}, "inner").selectExpr(
            "cst_id", "block", "lower(concat(cst_firstname, ' ', cst_lastname)) AS text"
        )
    )
    names = materialize(
        customers.groupBy("block", "text").agg(
            F.min("cst_id").alias("id"), count("*").alias("bearers")
        )
    )
    exact_matches = names.filter("bearers > 1").selectExpr(
        "id AS a", "id AS b", "0 AS distance"
    )
    matches = union_all(
        [find_similar_pairs(names.drop("bearers"), max_edits), exact_matches]
    )

    customers_with_name_id = enrich(customers, names, ["block", "text"], "inner")
    left = enrich(
        customers_with_name_id.selectExpr("id AS a", "cst_id AS first", "block"),
        matches,
        "a",
        "inner",
    )
    right = customers_with_name_id.selectExpr("id AS b", "cst_id AS second")
    pairs = enrich(
        left, right, "b", "inner", condition=expr("distance > 0 OR first < second")
    )
    return pairs.selectExpr(
        "least(first, second) AS customer_id_a",
        "greatest(first, second) AS customer_id_b",
        "block AS birthdate",
        "distance AS name_distance",
    )

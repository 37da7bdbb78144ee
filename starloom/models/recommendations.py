"""Product recommendations from association rules, with popularity as a weak prior.

A product's score for a customer is the total strength of its rules whose antecedent the customer
owns, plus a prior that decreases with sales rank. The exact top products are found without scoring
every customer-product pair: a product with no matching rule can only qualify if it is among the
top best-sellers that the customer does not own.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.models.scorecard import HALF_YEAR_DAYS, record_quality
from starloom.operators.baskets import strong_pairs
from starloom.operators.joins import enrich, tiered_lookup
from starloom.operators.membership import build_membership_lookup
from starloom.operators.ordering import surrogate_key
from starloom.operators.rows import (
    drop_null_keys,
    project,
    spread,
    estimate_task_count,
    union_all,
)
from starloom.plans.layers import Layers, Source, open_layers, get_output_warehouse
from starloom.schemas import PRODUCTS, SALES
from starloom.session import broadcast_limit, run_in_parallel
from starloom.sources.staging import materialize

RECOMMENDATIONS_TABLE = "gold.product_recommendations"

# A rule's minimum support, in orders, and its minimum share of the antecedent's co-occurrences.
MIN_RULE_ORDERS = 2
MIN_RULE_STRENGTH = 0.03
# Pseudo-count of orders with other products, which down-weights the rules of rarely sold products.
RULE_SMOOTHING = 5
# Prior score of the top seller; the product at rank n gets this value divided by n.
POPULARITY_PRIOR = 0.06

# For nearly every customer, the top unowned best-sellers fall within this many ranks.
_SHORTLIST_SIZE = 100
# Longer rank ranges are generated in chunks of this size.
_RANKS_PER_CHUNK = 1000
# Bytes of memory needed for scoring per stored byte of owned products.
_SCORING_GROWTH = 200
# Conservative size estimate for one product's rules, used to convert the broadcast threshold to a product count.
_RULE_BYTES = 128


class Recommender:
    """Recommender trained on purchases with ``customer_id``, ``product_number``, ``order_number`` and ``order_date``.

    Products are identified by their ``rank`` by distinct buyer count, with ties broken by product number.
    """

    def __init__(self, history: DataFrame):
        buyer_counts = history.groupBy("product_number").agg(
            count_distinct("customer_id").alias("buyers")
        )
        self._ranks = surrogate_key(
            buyer_counts, [desc("buyers"), "product_number"], "rank"
        ).drop("buyers")
        self._add_rank = tiered_lookup(self._ranks, "product_number", history)
        ranked_purchases = self._ranked(history)
        self._owned, self._rules = run_in_parallel(
            history.sparkSession,
            lambda: materialize(
                ranked_purchases.select("customer_id", "rank").distinct()
            ),
            lambda: _learn_rules(ranked_purchases),
        )

    def recommend(self, count: int) -> DataFrame:
        """Return each customer's top ``count`` unowned products, with ``position`` and ``score``.

        Each owned product is shuffled by customer as one row holding its few rules; the rules of a bounded number
        of best-sellers are broadcast instead. Candidates are exploded, aggregated and ranked with no further shuffle.
        """

        def make_candidate(rank: Column, strength: Column | float = 0.0) -> Column:
            return struct(rank.alias("rank"), lit(strength).alias("strength"))

        rule = make_candidate(col("rank"), col("strength"))
        rules = materialize(
            self._rules.groupBy("from_rank").agg(collect_list(rule).alias("rules"))
        )
        owned = self._owned.toDF("customer_id", "from_rank")
        is_popular = (
            col("from_rank") <= broadcast_limit(owned.sparkSession) // _RULE_BYTES
        )
        long_tail_with_rules = enrich(
            owned.filter(~is_popular), rules.filter(~is_popular), "from_rank"
        )
        candidate_sources = union_all(
            [owned.filter(is_popular), long_tail_with_rules, self._leading_ranks(count)]
        )
        repartitioned = spread(
            candidate_sources,
            ["customer_id"],
            estimate_task_count(owned, _SCORING_GROWTH),
        )
        owned_marker = array(make_candidate(col("from_rank")))
        best_sellers = transform(
            sequence("first", "last"), lambda rank: make_candidate(rank)
        )
        candidates = coalesce(
            best_sellers,
            concat(coalesce("rules", "popular_rules"), owned_marker),
            owned_marker,
        )
        scored = (
            enrich(
                repartitioned,
                broadcast(rules.filter(is_popular).toDF("from_rank", "popular_rules")),
                "from_rank",
            )
            .select("customer_id", "from_rank", inline(candidates))
            .groupBy("customer_id", "rank")
            .agg(
                F.sum("strength").alias("strength"),
                count_if(col("rank") == col("from_rank")).alias("owned"),
            )
            .filter("owned = 0")
            .withColumn("score", col("strength") + POPULARITY_PRIOR / col("rank"))
        )
        position = row_number().over(
            Window.partitionBy("customer_id").orderBy(desc("score"), "rank")
        )
        top_products = scored.withColumn("position", position).filter(
            col("position") <= count
        )
        return enrich(top_products, self._ranks, "rank").select(
            "customer_id", "position", "product_number", "score"
        )

    def best_seller_hits(self, holdout_purchases: DataFrame, count: int) -> int:
        """Count the customers who later bought one of the top ``count`` best-sellers they did not already own."""
        new_purchases = enrich(
            self._ranked(holdout_purchases),
            self._owned,
            ["customer_id", "rank"],
            "anti",
        )
        best_new_ranks = new_purchases.groupBy("customer_id").agg(
            F.min("rank").alias("best_new")
        )
        return (
            enrich(self._owned, best_new_ranks, "customer_id", "inner")
            .groupBy("customer_id", "best_new")
            .agg(count_if(col("rank") < col("best_new")).alias("owned_ahead"))
            .filter(col("best_new") - col("owned_ahead") <= count)
            .count()
        )

    def _ranked(self, purchases: DataFrame) -> DataFrame:
        return purchases.transform(self._add_rank).filter(isnotnull("rank"))

    def _leading_ranks(self, count: int) -> DataFrame:
        """Return the top ranks covering ``count`` unowned products per customer, in chunks ``first`` to ``last``."""
        shortlist_bound = count + count_if(col("rank") <= _SHORTLIST_SIZE)
        max_rank = when(shortlist_bound <= _SHORTLIST_SIZE, shortlist_bound).otherwise(
            count + F.count("*")
        )
        chunks = (
            self._owned.groupBy("customer_id")
            .agg(least(max_rank, lit(self._ranks.count())).alias("last"))
            .withColumn(
                "first", explode(sequence(lit(1), "last", lit(_RANKS_PER_CHUNK)))
            )
        )
        return chunks.withColumn(
            "last", least("last", col("first") + _RANKS_PER_CHUNK - 1)
        )


def _learn_rules(ranked_purchases: DataFrame) -> DataFrame:
    """Mine and materialize association rules as ``from_rank``, ``rank`` and ``strength``.

    Each antecedent's strengths sum to less than 1. A basket is an order or, for lines with no order
    number, a customer's purchases on one day. Baskets are weighted equally regardless of size.
    """
    fallback_key = when(isnull("order_number"), struct("customer_id", "order_date"))
    basket_id = xxhash64("order_number", fallback_key).alias("basket")
    items = materialize(
        ranked_purchases.select(basket_id, col("rank").alias("item")).distinct()
    )
    rules = strong_pairs(items, MIN_RULE_ORDERS, MIN_RULE_STRENGTH, RULE_SMOOTHING)
    return materialize(rules.toDF("from_rank", "rank", "strength"))


def get_purchases(layers: Layers) -> DataFrame:
    """Return the sales lines that have an order date, a customer ID and a known product."""
    columns = {
        "customer_id": "sls_cust_id",
        "product_number": "sls_prd_key",
        "order_number": "sls_ord_num",
        "order_date": "sls_order_dt",
    }
    order_lines = drop_null_keys(
        project(layers.silver(SALES), columns), ["customer_id", "order_date"]
    )
    flag_known_products = build_membership_lookup(
        order_lines, layers.silver(PRODUCTS), {"product_number": "prd_key"}, "known"
    )
    return order_lines.transform(flag_known_products).filter("known").drop("known")


def customers_hit(recommendations: DataFrame, holdout_purchases: DataFrame) -> int:
    """Count the customers who later bought at least one product recommended to them."""
    hits = enrich(
        holdout_purchases, recommendations, ["customer_id", "product_number"], "semi"
    )
    return hits.select("customer_id").distinct().count()


def product_recommendations(
    spark: SparkSession,
    source: Source,
    held_out_days: int = HALF_YEAR_DAYS,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` unowned products per customer, holding out the last half year by default.

    Records the number of customers with a hit in the holdout period, against a best-seller baseline.
    With ``held_out_days=0``, the model trains on all purchases before the load date.
    """
    layers = open_layers(spark, source)
    warehouse = get_output_warehouse(spark, source)
    purchases = materialize(get_purchases(layers))
    cutoff = layers.days_ago(held_out_days)
    recommender = Recommender(purchases.filter(col("order_date") < cutoff))
    holdout = purchases.filter(col("order_date") >= cutoff)
    hit_counts = run_in_parallel(
        spark,
        lambda: customers_hit(
            warehouse.full_refresh(recommender.recommend(count), RECOMMENDATIONS_TABLE),
            holdout,
        ),
        lambda: recommender.best_seller_hits(holdout, count),
    )
    record_quality(warehouse, "product_recommendations", customers_hit=hit_counts)
    return warehouse.scan(RECOMMENDATIONS_TABLE)

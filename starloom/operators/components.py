"""Connected components computed with iterative joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starloom.operators.joins import enrich
from starloom.sources.staging import materialize, materialize_with_metrics


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges from ``high`` to ``low``; ``moved`` flags changed edges."""
    parents = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("lower"))
    large_star_edges = enrich(edges, parents, "low").selectExpr(
        "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
    )

    min_neighbours = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    small_star_edges = enrich(large_star_edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return small_star_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the minimum node connected to it.

    The minimum node of each component is omitted. Implements the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows and a chain of any length converges in a polylogarithmic number of steps. Minimum neighbours
    are found by aggregation, so a high-degree node's edges are never collected in one task.
    """
    current_edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        current_edges, metrics = materialize_with_metrics(
            _run_star_contraction(current_edges.drop("moved")), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return current_edges.selectExpr("high AS node", "low AS component")


def links_within(df: DataFrame, keys: Sequence[str], node: str) -> DataFrame:
    """Build edges between each group's minimum node and its other nodes, instead of generating all pairs."""
    min_nodes = (
        df.groupBy(*keys)
        .agg(F.min(node).alias("a"), F.max(node).alias("_highest"))
        .filter("a < _highest")
    )
    return (
        enrich(df.select(*keys, col(node).alias("b")), min_nodes, keys, "inner")
        .filter("a < b")
        .select("a", "b")
    )

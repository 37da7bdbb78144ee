"""Sales aggregates per dimension member, shared by the customer and product dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from starloom.functions.columns import fill_default
from starloom.functions.measures import total, sum_each
from starloom.operators.joins import enrich, salted_lookup
from starloom.operators.rows import union_all
from starloom.plans.gold import (
    ADDITIVE_MEASURES,
    CUSTOMER,
    Dimension,
    get_other_dimension,
)
from starloom.plans.layers import Layers
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize

_SUM_COLUMNS = ("sales_amount", "quantity")


def weighted_fact_with_buyers(layers: Layers, *attributes: str) -> DataFrame:
    """Return ``weighted_fact`` with a ``buyers`` column for counting customer keys without join fan-out.

    Each ``buyers`` struct represents the ``copies`` rows of one customer that share the same attribute values.
    It is null for lines with no matching customer.
    """
    lines, members = layers.fact_apart_from(CUSTOMER, *attributes)
    member_counts = materialize(
        members.groupBy(*members.columns).agg(count("*").alias("copies"))
    )
    weighted_measures = {
        name: col(name) * fill_default("copies", 1) for name in ADDITIVE_MEASURES
    }
    buyers = when(isnotnull("copies"), struct(*member_counts.columns))
    add_buyers = salted_lookup(member_counts, CUSTOMER.name, facts=layers.lines())
    return lines.transform(add_buyers).withColumns(
        {**weighted_measures, "buyers": buyers}
    )


def compute_member_totals(
    layers: Layers, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Return each dimension row's ``attributes`` with its sales totals, order count and first and last order dates.

    ``partners`` counts the rows of the other dimension that its facts reference. Lines are pre-aggregated by
    customer and product before any join, and each sum is weighted by its number of partner rows. The other
    dimension therefore needs no surrogate keys, and its duplicate keys cause no join fan-out.
    """
    join_key = dimension.name
    other_dim = get_other_dimension(dimension)
    lines, members, other_key_counts = run_in_parallel(
        layers.spark,
        layers.lines,
        partial(layers.members, dimension, *attributes),
        lambda: materialize(
            layers.members(other_dim)
            .groupBy(other_dim.name)
            .agg(count("*").alias("partners"))
        ),
    )
    pair_totals = lines.groupBy(join_key, other_dim.name).agg(
        *sum_each(*_SUM_COLUMNS),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    member_totals = (
        union_all(
            [
                enrich(pair_totals, other_key_counts, other_dim.name),
                lines.select(join_key, "order_number").distinct(),
            ]
        )
        .groupBy(join_key)
        .agg(
            count("order_number").alias("orders"),
            *sum_each("partners"),
            *(
                total(col(name) * fill_default("partners", 1)).alias(name)
                for name in _SUM_COLUMNS
            ),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    return (
        enrich(members, member_totals, join_key)
        .drop(join_key)
        .fillna(0, ["orders", "partners", *_SUM_COLUMNS])
    )

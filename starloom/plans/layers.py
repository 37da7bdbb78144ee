"""A common interface for checks and reports to read the bronze, silver and gold layers from any source.

A job takes a ``Source`` and passes it to ``open_layers``. For a directory of raw tables, silver and
gold are derived on demand. For a loaded warehouse, the stored tables are read.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from starloom.functions.columns import fill_default
from starloom.operators.joins import (
    Lookup,
    enrich,
    flag_dimension_matches,
    salted_lookup,
    tiered_lookup,
    weighted_lookup,
)
from starloom.operators.rows import project
from starloom.plans import gold
from starloom.plans.gold import (
    ADDITIVE_MEASURES,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    SALES_LINEAGE,
    Dimension,
)
from starloom.plans.silver import clean_table
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEFAULT_LOAD_TIME,
    DEMOGRAPHICS,
    GOLD_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize
from starloom.sources.tables import read_input
from starloom.sources.warehouse import Warehouse


def _get_dimension_columns(
    dimension: Dimension, attributes: Sequence[str]
) -> list[str]:
    return [name for name in attributes if name in GOLD_SCHEMAS[dimension.table].names]


class Layers:
    """Derives silver and gold on demand from the raw tables returned by ``bronze(name)``."""

    # Join products first so the long product number is pruned before the shuffle by customer.
    _join_order = (PRODUCT, CUSTOMER)

    def __init__(
        self,
        spark: SparkSession,
        bronze: Callable[[str], DataFrame],
        as_of: datetime = DEFAULT_LOAD_TIME,
    ):
        self.spark = spark
        self.bronze = bronze
        self.as_of = as_of
        self._numbered: dict[Dimension, DataFrame] = {}
        self._numbering = {dimension: Lock() for dimension in DIMENSIONS}

    @staticmethod
    def from_folder(
        spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_LOAD_TIME
    ) -> "Layers":
        """Create layers from a directory of raw Parquet tables."""
        return Layers(spark, partial(read_input, spark, data_dir), as_of)

    def days_ago(self, days: int) -> date:
        """Return the load date minus the given number of days."""
        return self.as_of.date() - timedelta(days)

    def silver(self, table: str) -> DataFrame:
        return clean_table(table, self.bronze(table), self.as_of)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the dimension with surrogate keys. It is built once, by the first thread to request it."""
        with self._numbering[dimension]:
            if dimension not in self._numbered:
                build_dimension = (
                    gold.build_dim_products
                    if dimension == PRODUCT
                    else gold.build_dim_customers
                )
                self._numbered[dimension] = build_dimension(
                    *self._silver_sources(dimension)
                )
        return self._numbered[dimension]

    def fact_sales(self) -> DataFrame:
        return self.fact_with("product_key", "customer_key").select(
            *GOLD_SCHEMAS["fact_sales"].names
        )

    def linked_fact(self) -> DataFrame:
        """Return the fact table with ``has_product_key`` and ``has_customer_key`` flagging dimension matches."""
        # These keys come directly from the dimensions, so only null keys can be unmatched.
        surrogate_keys = [dimension.surrogate_key for dimension in DIMENSIONS]
        return self.fact_sales().withColumns(
            {f"has_{key}": isnotnull(key) for key in surrogate_keys}
        )

    def link_counts(self) -> DataFrame:
        """Return the ``linked_fact`` match flags, with ``lines`` counting the fact rows each row represents."""
        sales = self._counted_lines()
        dim_dfs = run_in_parallel(
            self.spark,
            *(partial(self.members, dim, dim.surrogate_key) for dim in DIMENSIONS),
        )
        for dimension, dim_df in zip(DIMENSIONS, dim_dfs, strict=True):
            key_counts = dim_df.groupBy(dimension.name).agg(
                count(dimension.surrogate_key).alias("copies")
            )
            match_flag = {f"has_{dimension.surrogate_key}": isnotnull("copies")}
            weighted_count = {"lines": col("lines") * fill_default("copies", 1)}
            sales = (
                enrich(sales, key_counts, dimension.name)
                .withColumns(match_flag | weighted_count)
                .drop("copies")
            )
        return sales

    def fact_with(self, *attributes: str) -> DataFrame:
        """Return the fact rows and measures with the requested attributes from both dimensions.

        Each dimension is joined once, computing only what the requested attributes require.
        """
        return self._joined(self._lookup, attributes).drop("lines")

    def weighted_fact(self, *attributes: str) -> DataFrame:
        """Return a weighted variant of ``fact_with`` for reports that sum over rows.

        When a duplicate dimension key fans out a sales line, matches with identical attributes collapse into
        one row. ``lines`` holds their count, and ``sales_amount`` and ``quantity`` hold their totals.
        """
        return self._joined(self._weighted_lookup, attributes)

    def fact_apart_from(
        self, dimension: Dimension, *attributes: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``weighted_fact`` without the join to ``dimension``, along with that dimension's ``members``.

        Both DataFrames have the join key ``dimension.name``. This lets a report aggregate sales
        per member first and join the totals instead of every line.
        """
        other_dimension = gold.get_other_dimension(dimension)
        sales, join_other, dim_df = run_in_parallel(
            self.spark,
            self._counted_lines,
            partial(self._weighted_lookup, other_dimension, attributes),
            partial(self.members, dimension, *attributes),
        )
        return sales.transform(join_other).drop(other_dimension.name), dim_df

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the join key to sales lines, followed by the ``attributes`` that belong to this dimension."""
        columns = _get_dimension_columns(dimension, attributes)
        if dimension.surrogate_key in columns:
            dim_df = self.dimension(dimension)
        else:
            build_rows = (
                gold.product_rows if dimension == PRODUCT else gold.customer_rows
            )
            dim_df = build_rows(*self._silver_sources(dimension))
        return dim_df.select(col(dimension.natural_key).alias(dimension.name), *columns)

    def lines(self) -> DataFrame:
        """Return the fact measures with a join key to each dimension's ``members``, named after the dimension."""
        join_keys = {dimension.name: dimension.sales_column for dimension in DIMENSIONS}
        return project(self.silver(SALES), {**SALES_LINEAGE, **join_keys})

    def _silver_sources(self, dimension: Dimension) -> list[DataFrame]:
        tables = (
            (PRODUCTS, CATEGORIES)
            if dimension == PRODUCT
            else (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
        )
        return [self.silver(table) for table in tables]

    def _counted_lines(self) -> DataFrame:
        return self.lines().withColumn("lines", lit(1))

    def _joined(
        self,
        lookup: Callable[[Dimension, Sequence[str]], Lookup],
        attributes: Sequence[str],
    ) -> DataFrame:
        sales, join_first, join_second = run_in_parallel(
            self.spark,
            self._counted_lines,
            *(partial(lookup, dimension, attributes) for dimension in self._join_order),
        )
        return (
            sales.transform(join_first)
            .transform(join_second)
            .select(*SALES_LINEAGE, "lines", *attributes)
        )

    def _lookup(self, dimension: Dimension, attributes: Sequence[str]) -> Lookup:
        dim_df = self.members(dimension, *attributes)
        has_surrogate_key = dimension.surrogate_key in attributes
        # Spark needs size statistics to broadcast a small lookup. A dimension with surrogate keys already has them.
        return salted_lookup(
            dim_df if has_surrogate_key else materialize(dim_df),
            dimension.name,
            facts=self.lines(),
        )

    def _weighted_lookup(
        self, dimension: Dimension, attributes: Sequence[str]
    ) -> Lookup:
        if dimension.surrogate_key in attributes:
            return self._lookup(dimension, attributes)
        return weighted_lookup(
            self.members(dimension, *attributes), dimension.name, ADDITIVE_MEASURES
        )


class StoredBronze(Layers):
    """Reads bronze tables from a warehouse and derives silver and gold from them.

    ``as_of`` defaults to the time of the warehouse's latest load.
    """

    def __init__(self, warehouse: Warehouse, as_of: datetime | None = None):
        as_of = as_of or warehouse.load_time() or DEFAULT_LOAD_TIME
        super().__init__(warehouse.spark, self._stored_bronze, as_of)
        self.warehouse = warehouse

    def _stored_bronze(self, table: str) -> DataFrame:
        return self.warehouse.scan(f"bronze.{table}").select(
            *BRONZE_SCHEMAS[table].names
        )


class StoredSilver(StoredBronze):
    """Reads bronze and silver tables from a warehouse and derives gold from them."""

    def silver(self, table: str) -> DataFrame:
        return self.warehouse.scan(f"silver.{table}").select(
            *SILVER_SCHEMAS[table].names
        )


class StoredGold(StoredSilver):
    """Reads all three layers from a warehouse. Sales lines reference dimensions by surrogate key."""

    # Shuffle by customer before product attributes widen the rows.
    _join_order = (CUSTOMER, PRODUCT)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._gold(dimension.table)

    def fact_sales(self) -> DataFrame:
        return self._gold("fact_sales")

    def linked_fact(self) -> DataFrame:
        return flag_dimension_matches(
            self.fact_sales(),
            {dim.surrogate_key: self.dimension(dim) for dim in DIMENSIONS},
        )

    def link_counts(self) -> DataFrame:
        return self.linked_fact().withColumn("lines", lit(1))

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        join_key = col(dimension.surrogate_key).alias(dimension.name)
        return self.dimension(dimension).select(
            join_key, *_get_dimension_columns(dimension, attributes)
        )

    def lines(self) -> DataFrame:
        return self.fact_sales().withColumnsRenamed(
            {dim.surrogate_key: dim.name for dim in DIMENSIONS}
        )

    def _gold(self, table: str) -> DataFrame:
        return self.warehouse.scan(f"gold.{table}").select(*GOLD_SCHEMAS[table].names)

    def _lookup(self, dimension: Dimension, attributes: Sequence[str]) -> Lookup:
        if set(_get_dimension_columns(dimension, attributes)) <= {
            dimension.surrogate_key
        }:
            return lambda df: df.withColumn(
                dimension.surrogate_key, col(dimension.name)
            )
        return tiered_lookup(
            self.members(dimension, *attributes), dimension.name, self.lines()
        )

    def _weighted_lookup(
        self, dimension: Dimension, attributes: Sequence[str]
    ) -> Lookup:
        # Surrogate keys are unique, so the join cannot fan out and needs no weighting.
        return self._lookup(dimension, attributes)


Source = str | PathLike | Warehouse | Layers


def open_layers(spark: SparkSession, source: Source) -> Layers:
    """Return the layers for a directory of raw Parquet tables, a loaded warehouse or an existing ``Layers``."""
    if isinstance(source, Layers):
        return source
    if isinstance(source, Warehouse):
        return StoredGold(source)
    return Layers.from_folder(spark, str(source))


def get_output_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return the warehouse a job writes to: the source's warehouse if it has one, otherwise a scratch warehouse."""
    layers = open_layers(spark, source)
    return (
        layers.warehouse
        if isinstance(layers, StoredBronze)
        else Warehouse.scratch(spark)
    )

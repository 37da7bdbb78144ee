"""Weekly demand forecast per category, based on its recent sales level and seasonality in prior years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    when,
    zeroifnull,
)

from starloom.functions.measures import total
from starloom.models.scorecard import record_quality
from starloom.plans.layers import Source, open_layers, get_output_warehouse
from starloom.sources.staging import materialize

FORECAST_TABLE = "gold.category_forecast"

# A 52-week lag keeps weekdays, and therefore shopping weekends, aligned across years.
WEEKS_PER_YEAR = 52
HORIZON_WEEKS = 13
# Number of weeks before the cut-off used to compute a category's sales level.
LEVEL_WEEKS = 26


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Return a seasonal ``factor`` per forecast ``week``: its sales in prior years divided by the preceding level.

    Categories are pooled because weekly sales for a single category are mostly noise. The factor
    includes growth. Only years with sales in nearly every week of the level window are used, which
    excludes outlier dates and the first year of trading.
    """
    weekly_totals = (
        history.groupBy(
            expr(f"floor((week + {LEVEL_WEEKS}) / {WEEKS_PER_YEAR}) AS year"),
            expr(
                f"pmod(week + {LEVEL_WEEKS}, {WEEKS_PER_YEAR}) - {LEVEL_WEEKS} AS week"
            ),
        )
        .agg(F.sum("quantity").alias("quantity"))
        .filter(col("week") < HORIZON_WEEKS)
    )
    year_window = Window.partitionBy("year")
    level_quantity = expr("if(week < 0, quantity, NULL)")
    return (
        weekly_totals.withColumns(
            {
                "level": F.sum(level_quantity).over(year_window),
                "trading_weeks": count(level_quantity).over(year_window),
            }
        )
        .filter((col("week") >= 0) & (col("trading_weeks") >= 0.9 * LEVEL_WEEKS))
        .groupBy("week")
        .agg(expr("sum(quantity) / sum(level) AS factor"))
    )


def forecast_weeks(order_lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the 13 weeks starting at ``cutoff`` from rows of ``category``, ``order_date`` and ``quantity``.

    The baseline is the mean of the previous 13 weeks. The forecast falls back to it for weeks
    with no seasonal factor.
    """
    weekly_sales = materialize(
        order_lines.groupBy(
            "category",
            floor(datediff("order_date", lit(cutoff)) / 7).cast("int").alias("week"),
        )
        .agg(F.sum("quantity").alias("quantity"))
        .filter(col("week") < HORIZON_WEEKS)
    )
    history = weekly_sales.filter("week < 0")
    category_levels = history.groupBy("category").agg(
        total(when(col("week") >= -LEVEL_WEEKS, col("quantity"))).alias("level"),
        (
            total(when(col("week") >= -HORIZON_WEEKS, col("quantity"))) / HORIZON_WEEKS
        ).alias("baseline_quantity"),
    )
    return (
        category_levels.withColumn(
            "week", expr(f"explode(sequence(0, {HORIZON_WEEKS - 1}))")
        )
        .join(_seasonal_factors(history), "week", "left")
        .join(weekly_sales, ["category", "week"], "left")
        .select(
            "category",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            zeroifnull("quantity").alias("actual_quantity"),
            "baseline_quantity",
            expr("coalesce(level * factor, baseline_quantity) AS forecast_quantity"),
        )
    )


def category_sales_forecast(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Forecast weekly units per category for the quarter starting at ``cutoff``, alongside the actuals.

    Defaults to the last 13 full weeks (Monday to Sunday) before the load date.
    """
    layers = open_layers(spark, source)
    warehouse = get_output_warehouse(spark, source)
    cutoff = cutoff or layers.days_ago(layers.as_of.weekday() + 7 * HORIZON_WEEKS)
    order_lines = layers.weighted_fact("category").filter(
        "quantity > 0 AND category IS NOT NULL"
    )
    forecast = warehouse.full_refresh(
        forecast_weeks(order_lines, cutoff), FORECAST_TABLE
    )
    abs_errors = [
        F.abs(col(column) - col("actual_quantity"))
        for column in ("forecast_quantity", "baseline_quantity")
    ]
    total_errors = forecast.select(*map(F.sum, abs_errors))
    record_quality(
        warehouse, "category_forecast", total_absolute_error=total_errors.first()
    )
    return forecast

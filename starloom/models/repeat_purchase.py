"""Repeat purchase prediction using logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from starloom.functions.columns import sum_of
from starloom.models.scorecard import HALF_YEAR_DAYS, record_quality
from starloom.operators.rows import drop_null_keys
from starloom.plans.layers import Source, open_layers, get_output_warehouse
from starloom.schemas import SALES
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize, materialize_with_metrics

PREDICTIONS_TABLE = "gold.repeat_purchase_predictions"

# Lookback windows for the order count features, in days before the cut-off.
LOOKBACK_DAYS = (91, 182, 365)


def build_customer_snapshot(
    order_lines: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's features from orders before ``cutoff``, with a ``bought_again`` label for the horizon."""
    orders = (
        order_lines.withColumn("age", datediff(lit(cutoff), "sls_order_dt"))
        .filter(col("age") > -horizon_days)
        .groupBy(col("sls_cust_id").alias("customer_id"), "sls_ord_num")
        .agg(
            F.min(when(col("age") > 0, col("age"))).alias("age"),
            F.max("age").alias("oldest"),
            bool_or(col("age") <= 0).alias("later"),
        )
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            count("age").alias("prior_orders"),
            F.min("age").alias("recency_days"),
            F.max("oldest").alias("tenure_days"),
            *(
                count_if(col("age") <= days).alias(f"orders_in_{days}_days")
                for days in LOOKBACK_DAYS
            ),
            bool_or("later").alias("bought_again"),
        )
        .filter("prior_orders > 0")
    )


def _features() -> list[Column]:
    """Build log and ratio features, so outlier dates such as 1899 do not distort the fit or require clipping."""
    recency = col("recency_days")
    tenure = col("tenure_days")
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = recency * col("prior_orders") / (tenure + 30)
    count_columns = [
        "prior_orders",
        *(f"orders_in_{days}_days" for days in LOOKBACK_DAYS),
    ]
    return [
        recency / tenure,
        *(log1p(value) for value in (recency, tenure, expected_orders, *count_columns)),
    ]


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression, so scoring stays within Spark codegen."""
    features = _features()
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    weighted_sum = sum_of(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-model.intercept - weighted_sum))


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each buyer's ``probability`` of ordering in the ``horizon_days`` starting at ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all labels precede the cut-off.
    If there is only one label class, every buyer gets the smoothed base rate.
    """
    order_lines = drop_null_keys(sales, ["sls_cust_id", "sls_ord_num", "sls_order_dt"])
    training_snapshot = build_customer_snapshot(
        order_lines, cutoff - timedelta(horizon_days), horizon_days
    )
    (training, metrics), buyers = run_in_parallel(
        sales.sparkSession,
        lambda: materialize_with_metrics(
            training_snapshot, buyers=count("*"), returned=count_if("bought_again")
        ),
        lambda: materialize(build_customer_snapshot(order_lines, cutoff, horizon_days)),
    )
    if 0 < metrics["returned"] < metrics["buyers"]:
        probability = _fit_probability_expr(training)
    else:
        probability = lit((metrics["returned"] + 1) / (metrics["buyers"] + 2))
    output_columns = ["customer_id", "prior_orders", "recency_days", "bought_again"]
    return buyers.select(*output_columns, probability.alias("probability"))


def _area_under_curve(predictions: DataFrame, score_expr: str) -> float:
    scores_and_labels = predictions.selectExpr(
        f"double({score_expr}) AS rawPrediction", "double(bought_again) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    cutoff: date | None = None,
    horizon_days: int = HALF_YEAR_DAYS,
) -> DataFrame:
    """Predict repeat purchases in the ``horizon_days`` starting at ``cutoff``, alongside the actual outcomes.

    Defaults to the half year before the load date. Records mean squared error against the best
    constant prediction, and ROC AUC against a recency baseline.
    """
    layers = open_layers(spark, source)
    warehouse = get_output_warehouse(spark, source)
    scored = predict_repeat_purchases(
        layers.silver(SALES), cutoff or layers.days_ago(horizon_days), horizon_days
    )
    predictions = warehouse.full_refresh(scored, PREDICTIONS_TABLE)
    errors = predictions.selectExpr(
        "avg(pow(probability - int(bought_again), 2))", "var_pop(int(bought_again))"
    )
    mse_scores, *auc_scores = run_in_parallel(
        spark,
        errors.first,
        lambda: _area_under_curve(predictions, "probability"),
        lambda: _area_under_curve(predictions, "-recency_days"),
    )
    record_quality(
        warehouse,
        "repeat_purchase",
        mean_squared_error=mse_scores,
        area_under_roc=auc_scores,
    )
    return predictions

"""Behavioural customer segmentation using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, when

from starloom.plans.layers import Source, open_layers
from starloom.reports.customers import compute_rfm
from starloom.schemas import SALES
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize, materialize_with_metrics

FEATURES = ("recency_days", "orders", "sales_amount")

# Centroid initialisation for each run. Unlike random initialisation, k-means|| favours outliers
# such as a shared walk-in account, so both are tried and the best run is kept.
INIT_MODES = ("k-means||", "k-means||", "random", "random")


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Fit one model per initialisation and return the one with the most non-empty clusters, then the lowest cost."""

    def fit(seed: int, init_mode: str) -> tuple[int, float, KMeansModel]:
        # The block solver fails if there are fewer distinct points than segments.
        kmeans = KMeans(
            k=segments,
            seed=seed,
            initMode=init_mode,
            maxIter=100,
            tol=0.01,
            solver="row",
        )
        model = kmeans.setWeightCol("count").setPredictionCol("segment").fit(points)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    runs = run_in_parallel(
        points.sparkSession,
        *(partial(fit, seed, mode) for seed, mode in enumerate(INIT_MODES)),
    )
    return min(runs, key=lambda run: run[:2])[2]


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), with their assigned ``segment``.

    Features are log-transformed and standardised. Buyers with identical features are aggregated
    into one weighted point for training.
    """
    layers = open_layers(spark, source)
    paid_sales = layers.silver(SALES).filter(
        "sls_ord_num IS NOT NULL AND sls_sales > 0"
    )
    buyers, metrics = materialize_with_metrics(
        compute_rfm(paid_sales, layers.as_of.date()),
        count=count("*"),
        **{f"mean_{name}": avg(log1p(name)) for name in FEATURES},
        **{
            f"spread_{name}": when(F.min(name) < F.max(name), stddev_pop(log1p(name)))
            for name in FEATURES
        },
    )
    if not metrics["count"]:
        return buyers.withColumn("segment", lit(0))
    standardised = [
        (
            (log1p(name) - metrics[f"mean_{name}"]) / stddev
            if (stddev := metrics[f"spread_{name}"])
            else lit(0.0)
        )
        for name in FEATURES
    ]
    feature_vector = array_to_vector(array(*standardised))
    model = _fit_best_kmeans(
        materialize(buyers.groupBy(*FEATURES).count()).withColumn(
            "features", feature_vector
        ),
        segments,
    )
    return model.transform(buyers.withColumn("features", feature_vector)).drop(
        "features"
    )

"""Test that each model outperforms its baseline on holdout data, with no leakage into training."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starloom.models.forecast import category_sales_forecast
from starloom.models.product_line import impute_product_line, predict_product_lines
from starloom.models.recommendations import (
    POPULARITY_PRIOR,
    Recommender,
    product_recommendations,
)
from starloom.models.repeat_purchase import repeat_purchase_model
from starloom.models.scorecard import MODEL_QUALITY_TABLE
from starloom.models.segments import FEATURES, customer_segments
from starloom.plain_sql import statement
from starloom.plans.layers import Layers, StoredBronze
from starloom.schemas import BRONZE_SCHEMAS, SALES
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    collect_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def layers(spark, data_dir, warehouse) -> Layers:
    """Expose the sample tables as the bronze layer of a warehouse where models can store their scorecards."""
    for table in BRONZE_SCHEMAS:
        warehouse.publish_view(
            f"SELECT * FROM parquet.`{data_dir}/{table}.parquet`", f"bronze.{table}"
        )
    return StoredBronze(warehouse)


def filter_sales_before(layers: Layers, cutoff_date: int) -> Layers:
    """Return the same layers with sales restricted to orders before ``cutoff_date``."""

    def read_bronze(table: str):
        return (
            layers.bronze(table).where(col("sls_order_dt") < cutoff_date)
            if table == SALES
            else layers.bronze(table)
        )

    return Layers(layers.spark, read_bronze)


def run_sales_sql(data_dir: str, sql: str):
    return run_sql(data_dir, f"WITH sales AS ({statement('silver_sales')}) {sql}")


def get_model_metrics(layers: StoredBronze) -> dict[str, tuple]:
    return {
        row.metric: (row.value, row.baseline)
        for row in layers.warehouse.scan(MODEL_QUALITY_TABLE).collect()
    }


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    """Return the cost of one converged k-means run with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        min_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_reference_runs(spark, data_dir):
    segmented = customer_segments(spark, data_dir).toArrow()
    expected_sql = """SELECT sls_cust_id AS customer_id, (DATE '2025-01-01' - max(sls_order_dt))::INT AS recency_days,
        count(DISTINCT sls_ord_num) AS orders, sum(sls_sales)::BIGINT AS sales_amount FROM sales
        WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_sales > 0 AND sls_order_dt < '2025-01-01'
        GROUP BY 1"""
    assert_same_rows(
        segmented.drop_columns("segment"), run_sales_sql(data_dir, expected_sql)
    )
    log_features = np.log1p(segmented.select(FEATURES).to_pandas().to_numpy(float))
    labels = segmented["segment"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(5)])
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 1.15 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_matches_distinct_customer_profiles_up_to_five(
    spark, tmp_path, kinds
):
    sales_rows = [
        (
            "SO",
            "P",
            customer_id,
            20240101,
            0,
            0,
            10 ** (customer_id % kinds),
            None,
            None,
        )
        for customer_id in range(20)
    ]
    segmented_df = customer_segments(spark, write_inputs(tmp_path, {SALES: sales_rows}))
    segments = set(collect_tuples(segmented_df.select("sales_amount", "segment")))
    assert len(segments) == kinds and len({segment for _, segment in segments}) == min(
        kinds, 5
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_repeat_purchase_model_outperforms_constant_baseline(spark, data_dir, layers):
    predictions_df = repeat_purchase_model(spark, layers)
    expected_sql = """SELECT sls_cust_id AS customer_id, count(DISTINCT sls_ord_num) FILTER (past) AS prior_orders,
        (DATE '2024-07-01' - max(sls_order_dt) FILTER (past))::INT AS recency_days, bool_or(NOT past) AS bought_again
        FROM (SELECT *, sls_order_dt < '2024-07-01' AS past FROM sales WHERE sls_order_dt < '2025-01-01')
        WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL GROUP BY 1 HAVING prior_orders > 0"""
    assert_same_rows(
        predictions_df.drop("probability"), run_sales_sql(data_dir, expected_sql)
    )
    pdf = predictions_df.toArrow().to_pandas().set_index("customer_id")
    mse = ((pdf.probability - pdf.bought_again) ** 2).mean()
    assert pdf.probability.between(0, 1).all() and mse <= 0.85 * pdf.bought_again.var(
        ddof=0
    )
    recency_auc = area_under_curve(-pdf.recency_days, pdf.bought_again)
    assert area_under_curve(pdf.probability, pdf.bought_again) >= recency_auc - 0.02
    assert get_model_metrics(layers)["mean_squared_error"][0] == pytest.approx(mse)

    no_holdout_probabilities = dict(
        collect_tuples(
            repeat_purchase_model(spark, filter_sales_before(layers, 20240701)).select(
                "customer_id", "probability"
            )
        )
    )
    assert no_holdout_probabilities == pytest.approx(
        pdf.probability.to_dict(), abs=1e-6
    )


def test_forecast_outperforms_previous_quarter_mean(spark, data_dir, layers):
    forecast_df = category_sales_forecast(spark, layers)
    expected_sql = f"""WITH sold AS (FROM ({statement("star_lines")}) WHERE quantity > 0 AND category IS NOT NULL)
        SELECT category, DATE '2024-09-30' + 7 * week::INT AS week_start,
            coalesce(sum(quantity) FILTER (order_date - week_start BETWEEN 0 AND 6), 0)::BIGINT AS actual_quantity,
            coalesce(sum(quantity) FILTER (order_date BETWEEN '2024-07-01' AND '2024-09-29'), 0) / 13
                AS baseline_quantity
        FROM sold, range(13) AS weeks (week) GROUP BY category, week_start HAVING min(order_date) < '2024-09-30'"""
    assert_same_rows(
        forecast_df.drop("forecast_quantity"), run_sql(data_dir, expected_sql)
    )
    pdf = forecast_df.toArrow().to_pandas()
    errors = [
        (pdf[column] - pdf.actual_quantity).abs().sum()
        for column in ("forecast_quantity", "baseline_quantity")
    ]
    assert (pdf.forecast_quantity >= 0).all()
    assert errors[0] < errors[1] * (0.6 if pdf.actual_quantity.sum() >= 20_000 else 1)
    assert get_model_metrics(layers)["total_absolute_error"] == pytest.approx(errors)

    no_holdout_df = category_sales_forecast(
        spark, filter_sales_before(layers, 20240930)
    )
    assert_same_rows(
        no_holdout_df.drop("actual_quantity"), forecast_df.drop("actual_quantity")
    )


def test_recommendations_exclude_past_purchases_and_outperform_best_sellers(
    spark, data_dir, layers
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    purchases_sql = f"""SELECT sls_cust_id, sls_prd_key, sls_order_dt FROM sales WHERE sls_cust_id IS NOT NULL
        AND sls_order_dt IS NOT NULL AND sls_prd_key IN (SELECT prd_key FROM ({statement("silver_products")}))"""
    for customer, product, order_date in collect_tuples(
        run_sales_sql(data_dir, purchases_sql)
    ):
        (train_purchases if order_date < date(2024, 7, 1) else holdout_purchases)[
            customer
        ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_df = product_recommendations(spark, layers)
    recommendations_by_customer = defaultdict(list)
    for customer, position, product, score in sorted(
        collect_tuples(recommendations_df)
    ):
        recommendations_by_customer[customer].append((position, product, score))
    assert recommendations_by_customer.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, entries in recommendations_by_customer.items():
        positions, products, scores = zip(*entries, strict=True)
        baseline = list(
            islice(
                (
                    product
                    for product in best_sellers
                    if product not in train_purchases[customer]
                ),
                10,
            )
        )
        assert list(positions) == list(range(1, len(baseline) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(
            {product for product in products if product in buyer_counts}
            - train_purchases[customer]
        ) == len(baseline)
        hits += not holdout_purchases[customer].isdisjoint(products)
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert hits > baseline_hits
    assert get_model_metrics(layers)["customers_hit"] == (hits, baseline_hits)

    no_holdout_df = product_recommendations(
        spark, filter_sales_before(layers, 20240701)
    )
    assert_same_rows(
        no_holdout_df.select("customer_id", "product_number"),
        recommendations_df.select("customer_id", "product_number"),
    )


def test_recommends_remaining_products_when_customer_bought_almost_all(spark):
    purchases = {1: range(1500), 2: range(1, 1503), 3: range(1503)}
    rows = [
        (customer_id, f"P{item:04}", f"SO{item}", date(2024, 1, 1))
        for customer_id in purchases
        for item in purchases[customer_id]
    ]
    history_df = create_df(
        spark,
        rows,
        "customer_id long, product_number string, order_number string, order_date date",
    )
    recommendations_df = (
        Recommender(history_df)
        .recommend(2)
        .select("customer_id", "position", "product_number")
    )
    assert sorted(collect_tuples(recommendations_df)) == [
        (1, 1, "P1500"),
        (1, 2, "P1501"),
        (2, 1, "P0000"),
    ]


def test_cooccurrence_only_in_very_large_orders_weakens_association_rules(spark):
    orders = [(1, range(4096)), (1, range(4096)), (2, [0, 1]), (2, [0, 1]), (3, [0])]
    rows = [
        (customer_id, f"P{item:05}", f"SO{n}", date(2024, 1, 1))
        for n, (customer_id, items) in enumerate(orders)
        for item in items
    ]
    history_df = create_df(
        spark,
        rows,
        "customer_id long, product_number string, order_number string, order_date date",
    )
    recommendations_df = (
        Recommender(history_df)
        .recommend(1)
        .where("customer_id = 3")
        .select("product_number", "score")
    )
    assert collect_tuples(recommendations_df) == [("P00001", POPULARITY_PRIOR / 2)]


def test_product_line_imputation_outperforms_majority_class_baseline(
    spark, data_dir, layers
):
    predictions_df = impute_product_line(spark, layers)
    expected_sql = f"""SELECT product_key, product_number, product_line,
        CASE WHEN product_line = 'n/a' THEN 'unknown' WHEN start_date >= '2024-01-01' THEN 'test' ELSE 'train' END
            AS role
        FROM ({statement("dim_products")})"""
    assert_same_rows(
        predictions_df.drop("predicted_line", "confidence"),
        run_sql(data_dir, expected_sql),
    )
    pdf = predictions_df.toArrow().to_pandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    assert (
        pdf.predicted_line.isin(train.product_line).all()
        and pdf.confidence.between(0, 1).all()
    )
    accuracy = (test.product_line == test.predicted_line).mean()
    baseline_accuracy = (test.product_line == train.product_line.mode()[0]).mean()
    assert accuracy >= baseline_accuracy + 0.2
    assert get_model_metrics(layers)["accuracy"] == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_product_line_model_fits_on_training_rows_only(spark):
    rows = [
        ("Crag Tent", "A", "Mountain", "train"),
        ("Dash Kayak", "B", "Road", "train"),
    ]
    rows += [
        (None, None, "n/a", "unknown"),
        *[("crag pole", "C", "Touring", "test")] * 5,
    ]
    products_df = create_df(
        spark,
        rows,
        "product_name string, category_id string, product_line string, role string",
    )
    predictions = dict(
        collect_tuples(
            predict_product_lines(products_df).select("product_name", "predicted_line")
        )
    )
    assert predictions["crag pole"] == "Mountain" and predictions[None] in (
        "Mountain",
        "Road",
    )
    untrained_predictions_df = predict_product_lines(
        products_df.where("role != 'train'")
    )
    assert set(
        collect_tuples(untrained_predictions_df.select("predicted_line", "confidence"))
    ) == {(None, None)}

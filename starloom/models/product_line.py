"""Naive Bayes classifier that predicts a product's line from its name and category."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    concat_ws,
    lit,
    lower,
    mode,
    regexp_extract_all,
    when,
)

from starloom.functions.columns import fill_default
from starloom.functions.text import UNKNOWN
from starloom.models.scorecard import record_quality
from starloom.plans.gold import PRODUCT
from starloom.plans.layers import Source, open_layers, get_output_warehouse

SUGGESTIONS_TABLE = "gold.product_line_suggestions"

# Terms are hashed into this many features, so the model's size does not grow with the catalogue.
NUM_HASH_FEATURES = 1 << 16


def predict_product_lines(products: DataFrame) -> DataFrame:
    """Add ``predicted_line`` and ``confidence`` using a model fitted on the rows whose ``role`` is ``train``."""
    name_tokens = regexp_extract_all(
        lower(fill_default("product_name", "")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    category_token = concat_ws(":", lit("category"), "category_id")
    tokenized = products.withColumn(
        "terms", array_union(name_tokens, array(category_token))
    )
    training = tokenized.filter("role = 'train'")
    if training.isEmpty():
        return products.selectExpr(
            "*", "string(NULL) AS predicted_line", "double(NULL) AS confidence"
        )
    label_indexer = StringIndexer(inputCol="product_line", outputCol="label").fit(
        training
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.1)]).fit(
        label_indexer.transform(training)
    )
    return model.transform(tokenized).select(
        *products.columns,
        lit(label_indexer.labels)[col("prediction").cast("int")].alias(
            "predicted_line"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def impute_product_line(
    spark: SparkSession, source: Source, test_days: int = 366
) -> DataFrame:
    """Suggest a line for every product, testing on labelled products that started in the last ``test_days``."""
    layers = open_layers(spark, source)
    warehouse = get_output_warehouse(spark, source)
    role = (
        when(col("product_line") == UNKNOWN, "unknown")
        .when(col("start_date") >= layers.days_ago(test_days), "test")
        .otherwise("train")
    )
    predictions = predict_product_lines(
        layers.dimension(PRODUCT).withColumn("role", role)
    )
    columns = [
        "product_key",
        "product_number",
        "product_line",
        "role",
        "predicted_line",
        "confidence",
    ]
    suggestions = warehouse.full_refresh(
        predictions.select(*columns), SUGGESTIONS_TABLE
    )

    majority_class = (
        suggestions.filter("role = 'train'")
        .select(mode("product_line", deterministic=True))
        .scalar()
    )
    test_set = suggestions.filter("role = 'test'").withColumn(
        "commonest_line", majority_class
    )
    accuracy = test_set.selectExpr(
        "avg(int(predicted_line = product_line))",
        "avg(int(commonest_line = product_line))",
    )
    record_quality(warehouse, "product_line", accuracy=accuracy.first())
    return suggestions

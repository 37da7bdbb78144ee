"""Tests for cube aggregation when the expanded rows are too many for a fixed partition count."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starloom.operators.cubes import cube
from starloom.sources.staging import materialize
from tests.support import assert_same_rows, settings, get_shuffle_partition_counts


def test_cube_expansion_partition_count_scales_with_input_size(spark):
    partition_counts = []
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        for num_rows in (5_000, 20_000):
            df = materialize(
                spark.range(0, num_rows, 1, 1).selectExpr(
                    "id % 2 AS a", "id % 3 AS b", "1L AS n", "id"
                )
            )
            cube_df = cube(df, ["a", "b"], ["n"], {"ids": "id"})
            partition_counts.append(max(get_shuffle_partition_counts(cube_df)))
        expected_df = df.cube("a", "b").agg(
            F.sum("n").alias("n"), count_distinct("id").alias("ids")
        )
        assert_same_rows(cube_df.drop("level"), expected_df)
    assert partition_counts[1] >= 3 * partition_counts[0]

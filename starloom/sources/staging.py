"""Materialize intermediate results in the cluster's shared checkpoint directory.

Staged data survives executor loss. As with Spark's own checkpoints, the files are kept for as long
as the session may read them, and cleanup is left to the directory's retention policy.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/starloom/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write ``df`` to a staging path and return a DataFrame that reads it back.

    This truncates lineage like ``checkpoint()``. Using Parquet also enables column pruning
    and gives Spark a measured size for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(spark, "stage")
    df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(staging_path)


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect aggregate metrics during the write, without an extra scan."""
    observation = Observation()
    staged_df = materialize(
        df.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return staged_df, observation.get

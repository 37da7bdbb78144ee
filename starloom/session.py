"""Helpers for Spark session setup, broadcast size estimation and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings, so any session works.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load generates more classes than the default codegen cache holds, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Return ``df`` in an isolated session, so that ``settings`` do not affect concurrent or later jobs."""
    spark = df.sparkSession
    view = f"starloom_{uuid4().hex}"
    new_session = spark.newSession()
    for name, value in {
        **dict(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        **settings,
    }.items():
        new_session.conf.set(name, value)
    # Dropping a view uncaches its data. The extra column changes the plan, so ``df`` is not uncached with it.
    df.selectExpr("*", f"true AS {view}").createGlobalTempView(view)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).drop(view)
    finally:
        spark.catalog.dropGlobalTempView(view)


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_largest_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest table that ``df`` reads. Unlike Spark's estimate, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return max((size for size in sizes if size < unknown_size), default=0)


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's target size for a compressed shuffle partition."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


@contextmanager
def submitted(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> Iterator[list[Future]]:
    """Submit independent Spark jobs concurrently, yield their futures and wait for all of them on exit.

    A single job on a small table leaves most of a cluster idle. The jobs inherit the caller's job group
    and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently using ``submitted`` and return their results in input order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with submitted(spark, *jobs) as futures:
        return [future.result() for future in futures]

"""Test replay batching and streaming fact joins against dimensions too large to broadcast."""

from starloom.plain_sql import statement
from starloom.streaming.replay import replay, stream_fact_sales
from tests.large_star import LOW_BROADCAST_SETTINGS
from tests.support import assert_same_rows, recorded_writes, run_sql, settings


def test_replay_distributes_duplicates_across_all_batches_without_sorting(spark):
    cumulative_counts = []
    with recorded_writes() as writes:
        replay(
            spark.range(900).selectExpr("1 AS same"),
            lambda inbox: cumulative_counts.append(
                spark.read.parquet(inbox, recursiveFileLookup=True).count()
            ),
        )
    assert 0 < cumulative_counts[0] < cumulative_counts[1] < cumulative_counts[2] == 900
    assert not any(partition_cols for _, partition_cols in writes)


def test_streaming_fact_resolves_keys_from_large_dimensions(spark, large_dir):
    with settings(spark, LOW_BROADCAST_SETTINGS):
        assert_same_rows(
            stream_fact_sales(spark, large_dir),
            run_sql(large_dir, statement("stream_fact_sales")),
        )

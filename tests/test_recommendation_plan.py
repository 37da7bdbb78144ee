"""Test the shuffle behavior of recommendation scoring."""

import re
from datetime import date

import pytest

from starloom.models.recommendations import Recommender
from tests.support import create_df, get_physical_plan, settings, collect_tuples


@pytest.mark.parametrize("broadcast_limit", [-1, 128, "10m"])
def test_candidates_are_aggregated_and_ranked_without_extra_shuffle(
    spark, broadcast_limit
):
    baskets = {1: "ab", 2: "ab", 3: "a", 4: "b", 5: "c"}
    rows = [
        (customer_id, item, f"SO{customer_id}", date(2024, 1, 1))
        for customer_id, items in baskets.items()
        for item in items
    ]
    history_df = create_df(
        spark,
        rows,
        "customer_id long, product_number string, order_number string, order_date date",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        recommendations_df = Recommender(history_df).recommend(1)
        assert not re.search(
            r"Exchange hashpartitioning\(customer_id#\w+, rank",
            get_physical_plan(recommendations_df),
        )
        scores = {
            (customer_id, item): score
            for customer_id, _, item, score in collect_tuples(recommendations_df)
        }
    expected = {
        (1, "c"): 0.02,
        (2, "c"): 0.02,
        (3, "b"): 2 / 7 + 0.03,
        (4, "a"): 2 / 7 + 0.06,
        (5, "a"): 0.06,
    }
    assert scores == pytest.approx(expected)

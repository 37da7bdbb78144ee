"""Test the grouping keys used by key format profiling."""

import re

from starloom.quality.keys import profile_key_formats
from tests.support import get_physical_plan


def test_distinct_counts_do_not_group_by_source_metadata(spark, dirty_dir):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        get_physical_plan(profile_key_formats(spark, dirty_dir)),
    )
    assert grouping_keys and not re.search(
        "layer|table_name|column_name", " ".join(grouping_keys)
    )

"""Tests that operators return the same rows when tasks fail and are retried, such as after executor loss."""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from starloom.llm.packing import pack_documents
from starloom.llm.queries import default_tokenizer
from starloom.llm.repeats import remove_repeats
from starloom.llm.simhash import near_duplicate_groups
from tests.llm.texts import create_documents_df, generate_text
from tests.support import LARGE_DATA_SETTINGS, collect_multiset, settings

OPERATORS = {
    "near copies": near_duplicate_groups,
    "repeats": lambda docs: remove_repeats(docs).drop("spans"),
    "packing": lambda docs: pack_documents(docs, default_tokenizer(), 64),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_on_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planted loss of a task")

    docs = create_documents_df(
        spark, [(n, generate_text(Random(n % 40), 60)) for n in range(60)]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        rows_after_retry = collect_multiset(
            OPERATORS[name](docs.mapInArrow(fail_on_first_attempt, docs.schema))
        )
    assert rows_after_retry == collect_multiset(OPERATORS[name](docs))

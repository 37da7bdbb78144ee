"""Tests for the pipeline on synthetic documents and edge cases, and for the queries on the sample tables."""

import zlib
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from starloom.llm import queries
from starloom.plain_sql import statement
from starloom.sources.staging import materialize
from tests.llm.texts import edge_case_rows, generate_text, with_clashing_columns
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_multiset,
    collect_tuples,
)


def write_corpus(data_dir, rows: list[tuple], items: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, "aa" if doc_id else None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    tables = {
        "documents": (doc_rows, "doc_id long, text string, lang string, n_chars long"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        pq.write_table(
            create_arrow_table(table_rows, StructType.fromDDL(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    random = Random(15)
    original = generate_text(random, 2000)
    passage = generate_text(random, 60)
    item = generate_text(random, 20)
    unique_texts = {n: generate_text(random, 100) for n in range(20, 24)}
    input_texts = {
        10: original,
        11: original.upper(),
        12: f"{original} more",
        20: f"{unique_texts[20]}<{passage}",
        21: f"{unique_texts[21]}>{passage}",
        22: f"{unique_texts[22]} {item}",
        23: unique_texts[23],
        24: passage,
    }
    data_dir = write_corpus(
        tmp_path, [*edge_case_rows(), *input_texts.items()], [(1, item)]
    )
    docs = with_clashing_columns(queries.read_table(spark, data_dir, "documents"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [[1, 2, 3, 4, None], [7, 11, 12], [24], [22]],
        strict=False,
    ):
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        assert collect_multiset(docs.select("doc_id", "kept")) - collect_multiset(
            result.select("doc_id", "kept")
        ) == Counter((doc_id, "own kept") for doc_id in dropped_ids)
        docs = result
    output_texts = dict(
        collect_tuples(docs.filter("n_chars = length(text)").select("doc_id", "text"))
    )
    assert [output_texts[n] for n in (10, 20, 21, 23)] == [
        original,
        f"{unique_texts[20]}<",
        f"{unique_texts[21]}>",
        unique_texts[23],
    ]
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))


def test_repeat_removal_preserves_null_and_short_texts(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, None), (None, " "), (2, "short"), (2, "short")], []
    )
    docs = queries.read_table(spark, data_dir, "documents")
    assert collect_multiset(
        corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    ) == collect_multiset(docs)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, [(1, "one"), (2, "two"), (3, None)], [])
    work_dir = f"{tmp_path}/work"
    calls = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        def stage(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, stage

    first_stage = make_filter_stage("first", "text IS NOT NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "isnull(assert_true(doc_id = 1))")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id > 1")],
    )
    for _ in range(2):
        assert collect_tuples(corpus_pipeline.run(spark, data_dir, work_dir)) == [
            (2, "two", "aa", 3)
        ]
    assert calls == ["first", "second", "second"]

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="holds rows made from"):
        corpus_pipeline.run(spark, write_corpus(tmp_path / "other", [], []), work_dir)


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path, [], []), str(tmp_path / "sequences")])
    assert pq.read_table(tmp_path / "sequences").shape == (0, 4)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_leaks])
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{samples}/sf0.01/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, f"{samples}/sf0.01"),
            pa.table(conn.sql(statement(query.__name__))),
        )


@pytest.mark.parametrize(
    ("query", "folds", "fold", "table", "right", "accuracy"),
    [
        (queries.quality_scores, 3, 1, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, 4, 2, "labels", "predicted = toxic", 0.93),
        (queries.document_languages, 4, 2, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_classifier_meets_accuracy_threshold_on_held_out_fold(
    spark, samples, query, folds, fold, table, right, accuracy
):
    scored = query(spark, f"{samples}/sf0.01").join(
        queries.read_table(spark, f"{samples}/sf0.01", table), "doc_id"
    )
    rows = collect_tuples(scored.selectExpr("doc_id", "held_out", right))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _ in rows
    )
    outcomes = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(outcomes) >= accuracy * len(outcomes)

"""Test warehouse storage: atomic table replacement and persistence beyond the session catalog."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from starloom.loads.compaction import compact
from starloom.schemas import BIGINT, schema_of
from starloom.sources.staging import CHECKPOINT_SETTING, materialize, get_shared_dir
from starloom.sources.warehouse import Warehouse
from tests.support import create_df, collect_tuples

MONTHLY_ROWS = [
    (1, date(2024, 1, 1)),
    (2, date(2024, 2, 1)),
    (3, date(2024, 3, 1)),
    (4, None),
]


def ids(warehouse: Warehouse, table: str) -> list[int]:
    return sorted(
        row_id for (row_id,) in collect_tuples(warehouse.scan(table).select("id"))
    )


def test_full_refresh_can_read_target_table_and_change_schema(spark, warehouse):
    warehouse.define_table("silver.numbers", schema_of(id=BIGINT))
    assert ids(warehouse, "silver.numbers") == []
    original_df = warehouse.full_refresh(spark.range(3), "silver.numbers")
    warehouse.full_refresh(
        original_df.selectExpr("id + 10 AS id", "'new' AS label"), "silver.numbers"
    )
    assert ids(warehouse, "silver.numbers") == [10, 11, 12]
    assert sorted(collect_tuples(original_df)) == [(0,), (1,), (2,)]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.full_refresh(spark.range(3), "silver.numbers")
    failing_df = spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 90, "planted").isNull()
    )
    with pytest.raises(Exception, match="planted"):
        warehouse.full_refresh(failing_df, "silver.numbers")
    assert ids(warehouse, "silver.numbers") == [0, 1, 2]


def test_only_listed_partitions_are_replaced(spark, warehouse):
    warehouse.full_refresh(
        create_df(spark, MONTHLY_ROWS, "id int, month date"), "silver.months", "month"
    )
    january_files = (
        warehouse.scan("silver.months").filter("month = '2024-01-01'").inputFiles()
    )
    replacement_df = create_df(
        spark, [(5, date(2024, 2, 1)), (6, None)], "id int, month date"
    )
    with pytest.raises(ValueError, match="not listed"):
        warehouse.replace_partitions(replacement_df, "silver.months", [None])
    warehouse.replace_partitions(
        replacement_df, "silver.months", [date(2024, 2, 1), date(2024, 3, 1), None]
    )
    assert ids(warehouse, "silver.months") == [1, 5, 6]
    assert (
        len(set(january_files) & set(warehouse.scan("silver.months").inputFiles())) == 1
    )


def test_reopen_restores_tables_and_views_in_new_catalog(spark, warehouse):
    warehouse.full_refresh(
        create_df(spark, MONTHLY_ROWS, "id int, month date"), "silver.months", "month"
    )
    warehouse.append(spark.range(2), "audit.log")
    warehouse.full_refresh(spark.range(50), "gold.later")
    warehouse.publish_view(
        f"SELECT id FROM {warehouse.qualify('silver.months')} WHERE id > 1",
        "gold.later",
    )
    warehouse.publish_view(
        f"SELECT id FROM {warehouse.qualify('gold.later')} WHERE id > 2",
        "gold.even_later",
    )
    warehouse.drop_layers()
    reopened = warehouse.reopen()
    reopened.append(spark.range(2, 3), "audit.log")
    assert ids(reopened, "silver.months") == [1, 2, 3, 4]
    assert ids(reopened, "audit.log") == [0, 1, 2]
    assert ids(reopened, "gold.even_later") == [3, 4]


def test_reset_permanently_clears_layers_without_deleting_files(spark, warehouse):
    files = warehouse.full_refresh(spark.range(3), "bronze.numbers").inputFiles()
    warehouse.create_layers(reset=True)
    warehouse.drop_layers()
    assert warehouse.reopen().tables("bronze") == []
    assert all(Path(urlparse(file).path).exists() for file in files)


def test_unused_folders_lists_only_unreferenced_paths(spark, warehouse):
    replaced = warehouse.stage(spark.range(1), "silver.numbers")
    warehouse.publish(replaced)
    unpublished = warehouse.stage(spark.range(2), "silver.numbers")
    warehouse.full_refresh(spark.range(3), "silver.numbers")
    warehouse.full_refresh(
        create_df(spark, MONTHLY_ROWS, "id int, month date"), "silver.months", "month"
    )
    february_path = warehouse.published("silver.months").partitions["2024-02-01"]
    warehouse.replace_partitions(
        create_df(spark, [MONTHLY_ROWS[1]], "id int, month date"),
        "silver.months",
        [MONTHLY_ROWS[1][1]],
    )
    assert set(warehouse.unused_folders()) == {
        replaced.folder,
        unpublished.folder,
        february_path,
    }


@pytest.mark.parametrize("stop", range(8))
def test_multi_table_publish_is_atomic_when_interrupted(
    spark, warehouse, monkeypatch, stop
):
    partition_cols_by_table = {
        "gold.one": [],
        "gold.other": [],
        "gold.parted": ["part"],
    }

    def stage_tables(version: int) -> list:
        df = create_df(spark, [(version, version)], "id int, part int")
        return [
            warehouse.stage(df, table, *partition_cols)
            for table, partition_cols in partition_cols_by_table.items()
        ]

    def inject_interrupt(method):
        def wrapper(*args: object) -> None:
            if next(write_counter) == stop:
                raise KeyboardInterrupt
            method(*args)

        return wrapper

    warehouse.publish_together(stage_tables(1))
    write_counter = count()
    for name in ("_add_note", "_register"):
        monkeypatch.setattr(warehouse, name, inject_interrupt(getattr(warehouse, name)))
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish_together(stage_tables(2))
    reopened = warehouse.reopen()
    assert [ids(reopened, table) for table in partition_cols_by_table] == [
        [1 if stop < 4 else 2]
    ] * 3


def test_compaction_merges_small_files_and_preserves_other_partitions(spark, warehouse):
    for rows in (MONTHLY_ROWS, MONTHLY_ROWS[2:], MONTHLY_ROWS[3:]):
        warehouse.append(
            create_df(spark, rows, "id int, month date"), "silver.months", "month"
        )
    original_partitions = warehouse.published("silver.months").partitions
    assert compact(warehouse, "silver.months") == {"2024-03-01", None}
    assert compact(warehouse, "silver.months") == set()
    assert ids(warehouse, "silver.months") == [1, 2, 3, 3, 4, 4, 4]
    assert [
        len(sizes) for sizes in warehouse.partition_files("silver.months").values()
    ] == [1] * 4
    assert (
        warehouse.published("silver.months").partitions["2024-01-01"]
        == original_partitions["2024-01-01"]
    )
    assert original_partitions["2024-03-01"] in warehouse.unused_folders()


def test_reset_rejects_databases_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.full_refresh(spark.range(1), "gold.numbers")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, warehouse.name, str(tmp_path / "elsewhere")).create_layers(
            reset=True
        )
    assert ids(warehouse, "gold.numbers") == [0]


def test_rejects_invalid_table_names_and_missing_warehouses(spark, warehouse, tmp_path):
    for table in ("gold.x; DROP TABLE y", "gold../up", "platinum.numbers"):
        with pytest.raises(ValueError):
            warehouse.scan(table)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, "nowhere", str(tmp_path))


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = urlparse(get_shared_dir(spark)).path
    assert all(
        urlparse(file).path.startswith(shared_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    def make_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_cluster_session({}))


def test_replace_partitions_registers_only_new_partition(spark, warehouse, monkeypatch):
    warehouse.full_refresh(
        spark.range(3).selectExpr("id", "id AS batch"), "gold.log", "batch"
    )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    warehouse.replace_partitions(
        spark.range(3, 4).selectExpr("id", "id AS batch"), "gold.log", [3]
    )
    assert [query.count("PARTITION (") for query in statements] == [1]
    assert sorted(collect_tuples(warehouse.scan("gold.log"))) == [
        (row_id, row_id) for row_id in range(4)
    ]

"""Tests for reading CSV extracts. All files and malformed lines are synthetic."""

import gzip
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from starloom.loads.full import find_extracts
from starloom.schemas import DATE, DOUBLE, EXTRACTS, INT, TEXT, TIMESTAMP, schema_of
from starloom.sources.csv_files import (
    ingest_csv,
    parse_lines,
    read_lines,
    write_extracts,
)
from tests.support import collect_multiset, create_df, settings, collect_tuples

SCHEMA = schema_of(number=INT, name=TEXT, day=DATE, moment=TIMESTAMP)

ACCEPTED_LINES = {
    "1,a,2024-02-29,2024-02-29 23:59:59": (
        1,
        "a",
        date(2024, 2, 29),
        datetime(2024, 2, 29, 23, 59, 59),
    ),
    '+007, "b ,,2024-01-01\r': (7, ' "b ', None, datetime(2024, 1, 1)),
    "-2147483648,NULL,0001-01-01,": (-(2**31), "NULL", date(1, 1, 1), None),
    ",,,": (None, None, None, None),
}
REJECTED_LINES = {
    "1,a,": (3, "field_count", None),
    '1,"a,b",,': (5, "field_count", None),
    "x,a,b,c,d": (5, "field_count", None),
    "\t": (1, "field_count", None),
    "number,name,day,moment": (4, "bad_value", "number"),
    " 1,a,,": (4, "bad_value", "number"),
    "1.0,a,,": (4, "bad_value", "number"),
    "2147483648,a,,": (4, "bad_value", "number"),
    "1,a,2023-02-29,nonsense": (4, "bad_value", "day"),
    "1,a,2023-1-5,": (4, "bad_value", "day"),
    "1,a,2023-01-05 00:00:00,": (4, "bad_value", "day"),
    "1,a,,2023-01-05T10:00:00": (4, "bad_value", "moment"),
    "1,a,,2023-01-05 24:00:00": (4, "bad_value", "moment"),
}
BLANK_LINES = ["", "  ", " \r"]


@pytest.fixture
def lines(spark):
    return create_df(
        spark,
        [(text,) for text in [*ACCEPTED_LINES, *REJECTED_LINES, *BLANK_LINES]],
        "line_text string",
    )


def test_each_line_is_accepted_rejected_or_skipped(lines):
    parsed_df = parse_lines(lines, SCHEMA)
    assert collect_multiset(
        parsed_df.filter("reason IS NULL").select(*SCHEMA.names)
    ) == Counter(ACCEPTED_LINES.values())
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "line_text", "field_count", "reason", "column_name"
    )
    assert {
        text: tuple(error_details)
        for text, *error_details in collect_tuples(rejected_df)
    } == REJECTED_LINES


def test_csv_round_trip_preserves_parse_results(spark, lines, tmp_path):
    extracts_df = lines.selectExpr(
        "*", "explode(array('wanted', 'other')) AS extract_name"
    )
    write_extracts(
        extracts_df.repartition(3), {"wanted": SCHEMA}, str(tmp_path / "out")
    )
    files = list((tmp_path / "out").glob("*/part-*"))
    assert len(files) == 3 and all(
        file.read_bytes().startswith(b"number,name,day,moment\n") for file in files
    )
    columns = [*SCHEMA.names, "field_count", "reason", "column_name"]
    round_trip_df = parse_lines(read_lines(spark, str(tmp_path / "out")), SCHEMA)
    assert collect_multiset(round_trip_df.select(*columns)) == collect_multiset(
        parse_lines(lines, SCHEMA).select(*columns)
    )


def test_large_file_is_split_and_only_header_is_skipped(spark, tmp_path):
    text = "\ufeffANY HEADER\r\n" + "".join(
        f"{number},name {number},,\r\n" for number in range(3000)
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"header\n3000,last,,"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        df = ingest_csv(spark, str(tmp_path), SCHEMA)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert sorted(number for number, *_ in collect_tuples(df)) == list(range(3001))


def test_strict_ingestion_error_identifies_malformed_line(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("header\n1,a,,\n2,b,31/12/2020,\n")
    with pytest.raises(
        PySparkException, match=r"bad\.csv bad_value day 2,b,31/12/2020"
    ):
        ingest_csv(spark, str(tmp_path), SCHEMA).collect()


def test_rejects_unsupported_column_type(lines):
    with pytest.raises(ValueError, match="double column weight"):
        parse_lines(lines, schema_of(weight=DOUBLE))


def test_finds_extracts_as_files_or_directories(spark, tmp_path):
    crm, erp = tmp_path / "crm", tmp_path / "erp"
    (crm / "sales_details").mkdir(parents=True)
    erp.mkdir()
    for path in (
        crm / "cust_info.csv",
        crm / "prd_info.csv.gz",
        erp / "CUST_AZ12.csv",
        erp / "loc_a101.csv",
    ):
        path.touch()
    with pytest.raises(FileNotFoundError, match="px_cat_g1v2"):
        find_extracts(spark, [str(crm), str(erp)])
    (erp / "px_cat_g1v2.csv").touch()
    paths = find_extracts(spark, [str(crm), str(erp)])
    assert list(paths) == list(EXTRACTS) and paths["erp_cust_az12"] == str(
        erp / "CUST_AZ12.csv"
    )

"""End-to-end CLI tests, from CSV ingestion to reporting. All extracts are synthetic."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starloom.cli import main
from starloom.jobs import JOBS
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")

EXTRACTS = {
    "cust_info": ["7,KN7, Ana ,Berg,s,,2020-01-01"],
    "prd_info": [
        "1,SH-TN-T-1,Tent,40,M,2020-01-01,",
        "2,SH-TN-T-1,Tent,45,M,2023-01-01,",
    ],
    "sales_details": [
        "SO1,T-1,7,20240105,20240107,20240112,,2,60",
        "SO2,T-1,7,20240201,0,0,60,1,60",
        "SO3,T-1",
    ],
    "cust_az12": ["NASKN7,1990-05-05,female"],
    "loc_a101": ["KN-7,DE"],
    "px_cat_g1v2": ["SH_TN,Shelter,Tents,No"],
}


@pytest.fixture
def extracts(tmp_path: Path) -> Path:
    (tmp_path / "extracts").mkdir()
    for name, lines in EXTRACTS.items():
        (tmp_path / "extracts" / f"{name}.csv").write_text(
            "\r\n".join(["header", *lines])
        )
    return tmp_path / "extracts"


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_resumes_failed_load_and_runs_report(extracts, tmp_path, capsys):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--name",
        f"test_{uuid4().hex[:8]}",
    ]
    load_args = ["load", "--extracts", str(extracts), *warehouse_args]
    assert main([*load_args, "--max-rejected-percent", "1"]) == 1
    stderr = capsys.readouterr().err
    assert "1 of 3 lines were rejected" in stderr

    assert main([*load_args, "--resume", stderr.split()[-1]]) == 0
    assert "extra_rows" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "customer_behavior",
                *warehouse_args,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    report = pq.read_table(tmp_path / "report")
    assert collect_tuples(report) == [
        (1, 7, "Germany", 2, 1, 180, 3, date(2024, 1, 5), date(2024, 2, 1), 90.0)
    ]


def test_delivery_merge_is_atomic_and_check_detects_orphans(extracts, tmp_path, capsys):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--name",
        f"test_{uuid4().hex[:8]}",
    ]
    unknown_customer_csv = "header\nSO2,T-1,404,20240301,0,0,60,1,60\n"
    (tmp_path / "sound.csv").write_text(unknown_customer_csv)
    (tmp_path / "damaged.csv").write_text(unknown_customer_csv + "SO2,T-1\n")
    assert main(["load", "--extracts", str(extracts), *warehouse_args]) == 0

    with pytest.raises(PySparkException, match="field_count"):
        main(["merge", "--delivery", str(tmp_path / "damaged.csv"), *warehouse_args])
    assert main(["check", *warehouse_args, "--require", "orphans", "extra_rows"]) == 0

    assert (
        main(["merge", "--delivery", str(tmp_path / "sound.csv"), *warehouse_args]) == 0
    )
    assert "silver.crm_sales_details: 2 partitions rewritten" in capsys.readouterr().out
    assert main(["check", *warehouse_args, "--require", "orphans", "extra_rows"]) == 1
    assert "Failed checks: orphans\n" in capsys.readouterr().err


def test_late_arriving_customer_gets_next_surrogate_key_and_backfills_sales(
    extracts, tmp_path, capsys
):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--name",
        f"test_{uuid4().hex[:8]}",
    ]
    lines = [
        "SO1,T-1,7,20220105,0,0,10,1,10",
        "SO2,T-1,3,20230105,0,0,20,1,20",
        ",T-1,3,0,0,0,30,1,30",
    ]
    (extracts / "sales_details.csv").write_text(
        "\n".join(["header", *lines, ",T-1,404,20240105,0,0,40,1,40"])
    )
    (tmp_path / "late.csv").write_text(
        "header\n3,KN3,Bo,Borg,M,M,2022-12-01\n7,KN7,Other,Name,S,F,2019-01-01"
    )
    assert main(["load", "--extracts", str(extracts), *warehouse_args]) == 0

    for expected_output in (
        "1 customer keys added, 2 months",
        "0 customer keys added, 0 months",
    ):
        assert (
            main(["merge", "--customers", str(tmp_path / "late.csv"), *warehouse_args])
            == 0
        )
        assert expected_output in capsys.readouterr().out
    query = "SELECT sales_amount, customer_key, first_name FROM fact_sales LEFT JOIN dim_customers USING (customer_key)"
    assert (
        main(["sql", query, *warehouse_args, "--output", str(tmp_path / "linked")]) == 0
    )
    joined_rows = sorted(collect_tuples(pq.read_table(tmp_path / "linked")))
    assert joined_rows == [
        (10, 1, "Ana"),
        (20, 2, "Bo"),
        (30, 2, "Bo"),
        (40, None, None),
    ]

    assert main(["silver", *warehouse_args]) == 0
    names_query = f"SELECT cst_firstname FROM {warehouse_args[-1]}_silver.crm_cust_info"
    assert (
        main(
            [
                "sql",
                names_query,
                *warehouse_args,
                "--output",
                str(tmp_path / "reloaded"),
            ]
        )
        == 0
    )
    assert sorted(collect_tuples(pq.read_table(tmp_path / "reloaded"))) == [
        ("Ana",),
        ("Bo",),
    ]


def test_update_preserves_surrogate_keys_and_failed_layer_command_exits_nonzero(
    spark, extracts, tmp_path
):
    name = f"test_{uuid4().hex[:8]}"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--name", name]
    assert (
        main(
            [
                "bronze",
                "--extracts",
                str(extracts),
                "--max-rejected-percent",
                "1",
                *warehouse_args,
            ]
        )
        == 1
    )
    assert main(["load", "--extracts", str(extracts), *warehouse_args]) == 0
    (tmp_path / "customers.csv").write_text("header\n3,KN3,Bo,Borg,M,M,2022-12-01")
    (tmp_path / "orders.csv").write_text("header\nSO2,T-1,3,20240301,0,0,5,1,5")
    files = {
        "customers": tmp_path / "customers.csv",
        "products": extracts / "prd_info.csv",
        "delivery": tmp_path / "orders.csv",
    }
    assert (
        main(
            [
                "update",
                *(f"--{option}={path}" for option, path in files.items()),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["compact", "gold.fact_sales", *warehouse_args]) == 0
    fact_df = spark.table(f"{name}_gold.fact_sales")
    assert sorted(collect_tuples(fact_df.select("customer_key", "sales_amount"))) == [
        (1, 120),
        (2, 5),
    ]


def test_gold_views_reflect_merged_rows(spark, extracts, tmp_path):
    name = f"test_{uuid4().hex[:8]}"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--name", name]
    (tmp_path / "next.csv").write_text("header\nSO9,T-1,7,20240301,0,0,5,1,5\n")
    assert (
        main(["load", "--extracts", str(extracts), "--gold-as-views", *warehouse_args])
        == 0
    )
    assert (
        main(["merge", "--delivery", str(tmp_path / "next.csv"), *warehouse_args]) == 0
    )
    assert spark.catalog.getTable(f"{name}_gold.fact_sales").tableType == "VIEW"
    assert sorted(
        collect_tuples(spark.table(f"{name}_gold.fact_sales").select("sales_amount"))
    ) == [(5,), (60,), (120,)]


def test_merge_requires_input_file(tmp_path):
    assert main(["merge", "--warehouse", str(tmp_path)]) == 2


def test_job_runs_on_raw_tables_with_as_of_timestamp(dirty_dir, capsys):
    assert (
        main(
            ["run", "silver_locations", "--tables", dirty_dir, "--as-of", "2031-02-03"]
        )
        == 0
    )
    assert "2031-02-03 00:00:00" in capsys.readouterr().out


def test_rehearsal_job_rejects_live_warehouse(tmp_path):
    assert main(["run", "init_warehouse", "--warehouse", str(tmp_path)]) == 2

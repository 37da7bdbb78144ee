"""Test each job against its reference SQL on sample, dirty and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest

from starloom.jobs import JOBS, supports_warehouse, summary
from starloom.loads import full
from starloom.plain_sql import has_statement, statement
from starloom.plans.gold import DIMENSIONS
from starloom.plans.layers import Layers
from tests.support import assert_same_rows, new_warehouse, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_statement(name)]
# Jobs that read the persisted star schema when given a warehouse, identified by SQL that assigns a surrogate key.
STAR_SCHEMA_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if supports_warehouse(JOBS[name])
    and any(f"AS {dim.surrogate_key}" in statement(name) for dim in DIMENSIONS)
]

CASES = [
    *product(JOBS_WITH_SQL, ["dirty", "sample", "empty"]),
    *product(STAR_SCHEMA_JOBS, ["stored"]),
]


@pytest.fixture(scope="module")
def folders(samples, dirty_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.001"),
        "dirty": dirty_dir,
        "empty": empty_dir,
        "stored": dirty_dir,
    }


@pytest.fixture(scope="module")
def results(
    request, spark, folders, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected case. Query planning dominates on small inputs, so jobs run concurrently."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params["case"]
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    sources = dict(folders)
    if any(dataset == "stored" for _, dataset in cases):
        sources["stored"] = warehouse = new_warehouse(
            spark, tmp_path_factory.mktemp("stored")
        )
        full.import_bronze(warehouse, Layers.from_folder(spark, folders["stored"]))
        full.refresh_silver(warehouse)
        full.refresh_gold(warehouse)

    def run_job(name: str, dataset: str):
        return JOBS[name](spark, sources[dataset]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(case, results, folders):
    name, dataset = case
    expected = run_sql(folders[dataset], statement(name))
    assert_same_rows(results[case].result(), expected)
    if dataset == "dirty":
        assert expected.num_rows, "two empty results would prove nothing"


@pytest.mark.parametrize(
    "case", list(product(JOBS_WITHOUT_SQL, ["dirty", "empty"])), ids="-".join
)
def test_job_without_sql_handles_dirty_and_empty_inputs(case, results):
    result = results[case].result()
    assert result.num_rows or case[1] == "empty"


def test_every_job_has_summary():
    assert all(summary(job).endswith(".") for job in JOBS.values())

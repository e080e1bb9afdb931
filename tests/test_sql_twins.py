"""Check that every job with an exact result matches its equivalent DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import rollbook
from rollbook.sql_twins import get_equivalent_sql
from tests.support.outputs import LARGE_DATA_CONF, to_multiset, run_duckdb_query
from tests.support.tables import Tables

JOBS_WITH_SQL = [
    name for name in rollbook.__all__ if get_equivalent_sql(getattr(rollbook, name))
]


@pytest.fixture(scope="module")
def cases(spark, sample_dir, odd_dir, tmp_path_factory):
    """Map each test case to its Spark session and data directory."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    empty_dir = Tables().write(tmp_path_factory.mktemp("empty"))
    return {
        "sample": (spark, sample_dir),
        "odd_as_if_large": (large_data_session, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Submit the selected jobs concurrently, since query planning dominates runtime on tables this small."""

    def run_job(name, case):
        result = getattr(rollbook, name)(*cases[case])
        return result.columns, to_multiset(result)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["name"], params["case"]): pool.submit(run_job, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "odd_as_if_large", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(cases, results, name, case):
    _, data_dir = cases[case]
    columns, rows = run_duckdb_query(
        get_equivalent_sql(getattr(rollbook, name)), data_dir
    )
    assert results[name, case].result() == (columns, rows)
    assert (
        rows or case != "odd_as_if_large"
    ), "the odd tables should give every job something to find"

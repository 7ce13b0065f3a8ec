"""Run every job end to end: against its reference SQL, if it has one, and on empty input tables."""

import importlib
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_matches_sql,
    append_input_rows,
    folder_of,
    get_physical_plan,
)
from wattloom import jobs
from wattloom.sources.tables import SCHEMAS


def get_job_sql(name: str) -> str | None:
    """Return a job's reference SQL: the constant named after it in the sibling ``sql`` module, or None."""
    package = getattr(jobs, name).__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


JOBS_WITH_SQL = [name for name in jobs.__all__ if get_job_sql(name)]


def assert_job_matches_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    result = getattr(jobs, name)(spark, data_dir)
    assert assert_matches_sql(result, data_dir, get_job_sql(name)) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(result)
    )


def assert_job_handles_empty_input(
    spark: SparkSession, data_dir: str, name: str
) -> None:
    expected_row_count = 46 if name == "declaration_month_readiness" else 0
    assert len(getattr(jobs, name)(spark, data_dir).collect()) == expected_row_count


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the checks for all selected tests concurrently, since one job on small tables leaves most cores idle."""
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        append_input_rows(empty_dir, table, [])

    def run_check(name: str, tables: str) -> None:
        if tables == "empty":
            assert_job_handles_empty_input(spark.newSession(), empty_dir, name)
        else:
            assert_job_matches_sql(spark.newSession(), str(folder_of(tables)), name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(checks, name, tables):
    if tables == "odd" and not folder_of(tables).exists():
        pytest.skip("there are no tables with added nulls and repeats")
    checks[name, tables].result()


@pytest.mark.parametrize("name", jobs.__all__)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_handles_empty_tables(checks, name, tables):
    checks[name, tables].result()

"""Tests that every job with an exact result returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

import doseledger
from doseledger.definitions import build_definition_sql, find_sql_files
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.schemas import TABLE_SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables
from tests.compare import (
    assert_matches_reference,
    assert_matches_sql,
    get_reference_rows,
)
from tests.sessions import LARGE_TABLE_SETTINGS, create_session

JOBS_WITH_DEFINITIONS = [
    name for name in doseledger.__all__ if name in find_sql_files()
]
JOBS_WITHOUT_DEFINITIONS = [
    name for name in doseledger.__all__ if name not in JOBS_WITH_DEFINITIONS
]
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": False,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "awkward as if large"])
def comparisons(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Yield a future for each job's comparison. Jobs run concurrently because small tables leave most cores idle."""
    if request.param == "awkward as if large":
        input_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2)
        settings = LARGE_TABLE_SETTINGS | NON_DEFAULT_SETTINGS
    else:
        input_dir, settings = (
            sample_dir if request.param == "sample" else awkward_dir
        ), {}

    def compare(name):
        assert_matches_reference(
            getattr(doseledger, name)(create_session(spark, settings), input_dir),
            input_dir,
            name,
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(compare, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_its_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["vaccination_status_report", "overdue_status_report", "catch_up_plan"]
)
def test_job_matches_its_definition_with_custom_as_of_date(spark, awkward_dir, name):
    as_of = date(2023, 9, 15)
    sql = build_definition_sql(name).replace(
        DEFAULT_AS_OF.isoformat(), as_of.isoformat()
    )
    assert_matches_sql(
        getattr(doseledger, name)(spark, awkward_dir, as_of=as_of), awkward_dir, sql
    )


def test_every_definition_returns_rows_for_edge_case_tables(awkward_dir):
    assert [
        name
        for name in JOBS_WITH_DEFINITIONS
        if not get_reference_rows(awkward_dir, name)
    ] == []


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.mark.parametrize(
    "name", ["full_refresh", "recall_list", "refusal_patterns", "stream_daily_activity"]
)
def test_jobs_that_write_or_count_handle_empty_tables(spark, empty_dir, name):
    assert_matches_reference(
        getattr(doseledger, name)(spark, empty_dir), empty_dir, name
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITIONS)
def test_models_and_estimates_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(doseledger, name)(spark, empty_dir).collect() == []

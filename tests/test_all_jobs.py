"""Run every job on every test dataset and compare it with its reference SQL, if any."""

import importlib
import importlib.util

import pytest

from chainmood.cli import discover_jobs
from tests.support import assert_same_rows, find_slow_operators

MARKETS = ["sample", "odd", "flat", "empty"]


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


REFERENCE_QUERIES = {
    name: get_reference_sql(job)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
}


@pytest.fixture(scope="module", autouse=True)
def start_selected_runs(request, runs):
    for item in request.session.items:
        if item.module is request.module:
            runs.start(item.callspec.params["job"], item.callspec.params["market"])


@pytest.mark.parametrize("job", discover_jobs())
@pytest.mark.parametrize("market", MARKETS)
def test_job_avoids_python_udfs_and_cartesian_joins(runs, job, market):
    assert not find_slow_operators(runs(job, market).all_plans)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
@pytest.mark.parametrize("market", MARKETS)
def test_job_matches_reference_sql(runs, job, market):
    actual = runs(job, market).table
    expected = runs.sql(REFERENCE_QUERIES[job], market)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

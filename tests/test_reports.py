"""Tests that reports match their SQL specifications on sample, dirty and empty datasets."""

from __future__ import annotations

from importlib.resources import files

import pytest

from kerbline.reports import REPORTS
from kerbline.specs import spec_sql
from tests.comparison import assert_same_table, run_sql
from tests.sessions import DATASET_CONFS, started_queries

PACKAGES = {
    name: report.__module__.rpartition(".")[0] for name, report in REPORTS.items()
}
REPORTS_WITH_SQL_SPEC = [
    name
    for name, package in PACKAGES.items()
    if (files(package) / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def results(request):
    with started_queries(request, REPORTS) as futures:
        yield futures


@pytest.mark.parametrize("city", DATASET_CONFS)
@pytest.mark.parametrize("name", REPORTS_WITH_SQL_SPEC)
def test_report_matches_sql_spec(results, request, name, city):
    expected = run_sql(spec_sql(PACKAGES[name], name), request.getfixturevalue(city))
    assert_same_table(results[name, city].result(), expected)


@pytest.mark.parametrize("city", ["empty_city"])
@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REPORTS_WITH_SQL_SPEC))
def test_estimates_and_models_return_no_rows_for_empty_input(results, name, city):
    assert results[name, city].result().num_rows == 0

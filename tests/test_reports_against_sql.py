"""Tests that every report with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from linklex.plans import REPORTS
from tests.awkward_site import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, get_sample_data_dir, write_site


def _get_report_sql(name: str) -> str | None:
    module_name = f"{REPORTS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REPORT_SQL = {name: sql for name in REPORTS if (sql := _get_report_sql(name))}


@pytest.fixture(scope="module")
def awkward_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"))


def _assert_report_matches_sql(spark, name: str, site: str) -> int:
    actual = REPORTS[name](spark, site).toArrow()
    assert_same_rows(actual, run_sql(REPORT_SQL[name], site))
    return actual.num_rows


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_on_sample_data(spark, name):
    assert _assert_report_matches_sql(spark, name, get_sample_data_dir("sf0.001")) > 0


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_on_edge_cases_with_hot_keys(
    spark, as_if_large, awkward_site, name
):
    assert _assert_report_matches_sql(spark, name, awkward_site) > 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_site, name):
    if name in REPORT_SQL:
        _assert_report_matches_sql(spark, name, empty_site)
    else:
        assert REPORTS[name](spark, empty_site).collect() == []

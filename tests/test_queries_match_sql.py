"""Test that every query expressible in plain SQL returns the same rows as its reference SQL.

Each test class runs its queries concurrently because Spark scheduling overhead dominates on tables this small.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lapsewatch.cli import discover_queries
from tests.awkward import write_programme
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    get_test_data_dir,
    run_sql,
)

ORDERED_QUERIES = {"user_day_panel", "risk_report_from_scores", "sort_by_risk"}


def load_sql_statements(*topics):
    return {
        name.lower(): sql
        for topic in topics
        for name, sql in vars(import_module(f"lapsewatch.queries.{topic}_sql")).items()
        if name.isupper() and name.lower() in discover_queries()
    }


JOBS = load_sql_statements(
    "features", "engagement", "monitoring", "upkeep", "experiments"
)
SQL = JOBS | load_sql_statements("stages")


@pytest.fixture(scope="class")
def check(request, spark, data_dir):
    """Submit the queries for the class's selected tests and yield a function that checks a result against its SQL."""
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)

    def run_query(name):
        return discover_queries()[name](session, data_dir).toArrow()

    def assert_matches_sql(name):
        expected = run_sql(data_dir, SQL[name])
        assert_same_rows(futures[name].result(), expected, name in ORDERED_QUERIES)
        return expected.num_rows

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield assert_matches_sql


class TestOnAwkwardRowsInManyPartitions:
    settings = FORCE_SHUFFLE_SETTINGS

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(awkward_dir):
        return awkward_dir

    @pytest.mark.parametrize("name", SQL)
    def test_query(self, check, name):
        assert check(name) > 0


class TestOnTheSmallProgramme:
    settings = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir():
        return get_test_data_dir("sf0.001")

    @pytest.mark.parametrize("name", JOBS)
    def test_query(self, check, name):
        assert check(name) > 0


class TestOnEmptyTables:
    settings = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(tmp_path_factory):
        return write_programme(tmp_path_factory.mktemp("empty"))

    # split_at_checkpoint raises on empty input, which is tested separately.
    @pytest.mark.parametrize("name", sorted(JOBS.keys() - {"split_at_checkpoint"}))
    def test_query(self, check, name):
        check(name)

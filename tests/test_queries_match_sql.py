"""Tests comparing each query with its reference SQL, if any, on realistic, edge-case and empty tables."""

import importlib
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from docklake.analytics.catalog import CATALOG
from docklake.operators import graph, lookup, proximity, timeline
from docklake.registry import named_queries
from tests.builders import session_settings
from tests.comparison import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.slow

QUERIES = named_queries()

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# Force small tables through the large-table code paths, using a session time zone with daylight saving.
STRESS_SETTINGS = {
    timeline.BUSY_ROWS_SETTING: 5,
    lookup.BROADCAST_ROWS_SETTING: 0,
    graph.CHUNK_ROWS_SETTING: 100,
    proximity.DENSITY_THRESHOLD_SETTING: 10,
    "spark.sql.session.timeZone": "America/New_York",
}


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


def compare_all(spark, data_dir: str) -> dict[str, Future]:
    """Check all queries on a data directory concurrently, since small Spark jobs spend most of their time waiting."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert not re.findall(UNSCALABLE_OPERATORS, get_physical_plan(result_df))
        if sql := get_reference_sql(name):
            assert_matches_sql(result_df, data_dir, sql, ordered=name in CATALOG)
        else:
            result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in QUERIES}


@pytest.fixture(scope="module")
def on_realistic_tables(spark, data_dir):
    return compare_all(spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    with session_settings(spark, STRESS_SETTINGS):
        return compare_all(spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return compare_all(spark, empty_dir)


@pytest.mark.parametrize(
    "tables", ["on_realistic_tables", "on_awkward_tables", "on_empty_tables"]
)
class TestQueries:
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if get_reference_sql(name)]
    )
    def test_result_equals_sql(self, request, tables, name):
        request.getfixturevalue(tables)[name].result()

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if not get_reference_sql(name)]
    )
    def test_query_without_sql_runs(self, request, tables, name):
        request.getfixturevalue(tables)[name].result()

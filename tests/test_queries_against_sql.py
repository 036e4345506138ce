"""Check that every query with reference SQL matches its result exactly on every table set."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starloom.catalogue import available_queries
from tests.conftest import LARGE_TABLE_SETTINGS, settings_changed
from tests.dirty_registry import write_registry
from tests.support import CollectedFrame, assert_matches_sql

QUERIES = available_queries()
MAIN_JOBS = (
    "full_refresh",
    "fact_vehicles",
    "warehouse_load",
    "fleet_overview",
    "merge_changes",
)


def get_reference_sql(query_name):
    module = import_module(QUERIES[query_name].__module__.replace(".queries", ".sql"))
    return getattr(module, query_name.upper(), None)


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("table_set", table_sets, scope="module")


@pytest.fixture(scope="module")
def tables(request, table_set, tmp_path_factory):
    if table_set == "empty":
        return write_registry(tmp_path_factory.mktemp("empty"), keep_rows=False)
    if table_set.startswith("dirty"):
        return request.getfixturevalue("dirty_dir")
    return str(request.getfixturevalue("data_root") / table_set)


@pytest.fixture(scope="module")
def outcomes(request, spark, table_set, tables):
    """Run the selected queries and return their futures by name. They run concurrently because
    on small tables most of their time is spent waiting."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    query_names = [case["name"] for case in cases if case["table_set"] == table_set]
    settings = LARGE_TABLE_SETTINGS if table_set == "dirty-as-large" else {}

    def run_query(name):
        return CollectedFrame(QUERIES[name](spark, tables))

    with settings_changed(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(query_names)}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(outcomes, tables, name):
    assert_matches_sql(outcomes[name].result(), tables, get_reference_sql(name))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_data_unless_input_is_empty(
    outcomes, table_set, name
):
    rows = outcomes[name].result().collect()
    if table_set == "empty":
        assert not any(
            value for row in rows for value in row if not isinstance(value, str)
        )
    else:
        assert rows and not any(value != value for row in rows for value in row)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_main_job_matches_reference_sql_on_sample_registry(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )

"""Every query with a SQL definition must match the result of running that SQL in DuckDB."""

import pytest

from fleetgauge.plans.catalog import all_queries, load_query_sql
from tests.support import assert_matches_sql, lower_limits, run_selected_concurrently

QUERIES = all_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_query_sql(query)
]


def compare_selected(request, spark, input_dir: str):
    return run_selected_concurrently(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, input_dir), QUERIES[name], input_dir
        ),
    )


@pytest.fixture(scope="module")
def on_telemetry(request, spark, data_dir):
    return compare_selected(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_limits(monkeypatch)
        return compare_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_matches_sql_on_telemetry(on_telemetry, name):
    on_telemetry[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(on_awkward_tables, name):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == (5 if name == "grace_sweep" else 0)

"""Parity tests for every query that has DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtide.catalog import discover_entry_points
from gridtide.tuning import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import assert_same_rows, run_sql, session_settings, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if get_reference_sql(query)
}

# Force the plans used for large inputs: split long series and disable broadcast joins.
LARGE_INPUT_PLANS = {
    HOT_KEY_ROWS_SETTING: 700,
    BROADCAST_ROWS_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class SqlComparison:
    """Run the selected queries on one dataset concurrently, as each alone leaves cores idle."""

    def __init__(self, request, spark, tables_dir):
        self._tables_dir = str(tables_dir)
        selected_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        with ThreadPoolExecutor(6) as pool:
            self._results = {
                name: pool.submit(self._run, spark, name) for name in selected_names
            }

    def check(self, name):
        assert_same_rows(*self._results[name].result())

    def _run(self, spark, name):
        query = QUERIES[name]
        return query(spark, self._tables_dir).toArrow(), run_sql(
            get_reference_sql(query), self._tables_dir
        )


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return SqlComparison(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, data_dir, tmp_path_factory):
    tables_dir = write_edge_case_tables(
        data_dir / "sf0.001", tmp_path_factory.mktemp("odd")
    )
    with session_settings(spark, LARGE_INPUT_PLANS):
        return SqlComparison(request, spark, tables_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, data_dir, tmp_path_factory):
    tables_dir = write_empty_tables(
        data_dir / "sf0.001", tmp_path_factory.mktemp("empty")
    )
    return SqlComparison(request, spark, tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples.check(name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_large_input_plans(on_odd_rows, name):
    on_odd_rows.check(name)

"""Compare each query with its SQL definition and, where available, a pure Python reference."""

import re
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pyarrow as pa
import pytest

from halfstar.plans.catalog import QUERIES, get_sql_definition
from tests.plain import EXPECTED
from tests.support import (
    LARGE_TABLE_CONF,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
    settings,
)

WITH_SQL = [name for name in QUERIES if get_sql_definition(name)]

# Expected row counts on empty input for queries without a SQL definition. Defaults to zero.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_counts": 1,
    "refine_lambda": 1,
    "bootstrap_rmse": 3,
    "approx_error_quantiles": 12,
}


def run_selected_queries(request, spark, data_dir):
    """Run the queries for tests using this fixture concurrently, as each mostly waits on Spark."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result)
        )
        return result.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark):
    return run_selected_queries(request, spark, get_sample_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_odd_as_if_huge(request, spark, odd_data):
    with settings(spark, LARGE_TABLE_CONF):
        return run_selected_queries(request, spark, odd_data)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_data):
    return run_selected_queries(request, spark, empty_data)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(name, on_sample):
    expected = run_sql(get_sample_data_dir("sf0.001"), get_sql_definition(name))
    assert_tables_equal(on_sample[name].result(), expected)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(
    name, on_odd_as_if_huge, odd_data
):
    assert_tables_equal(
        on_odd_as_if_huge[name].result(), run_sql(odd_data, get_sql_definition(name))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_python_reference_on_edge_cases(name, on_odd_as_if_huge):
    actual = on_odd_as_if_huge[name].result()
    expected_columns = [
        [float(value) if isinstance(value, Fraction) else value for value in column]
        for column in zip(*EXPECTED[name]())
    ]
    assert_tables_equal(actual, pa.table(expected_columns, schema=actual.schema))


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(name, on_empty, empty_data):
    actual = on_empty[name].result()
    if name in WITH_SQL:
        assert_tables_equal(actual, run_sql(empty_data, get_sql_definition(name)))
    else:
        assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

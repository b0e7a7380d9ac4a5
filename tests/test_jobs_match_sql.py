"""Tests that each job's output matches its reference SQL query, where one exists."""

from __future__ import annotations

import pyarrow as pa
import pytest

from coinassay.catalog import JOBS
from coinassay.definitions import find_sql_files
from coinassay.plans.validation import ValidationError
from tests.support import assert_same_rows, submit_selected_jobs, run_named_sql

# Jobs whose reference SQL covers only some output columns, mapped to the query name.
JOBS_WITH_PARTIAL_SQL = {
    "gold_market_sentiment": "market_summary",
    "coin_behaviour_clusters": "coin_traits",
    "next_day_direction_model": "direction_examples",
    "volatility_forecast_model": "volatility_examples",
}
JOBS_WITH_FULL_SQL = [name for name in JOBS if name in find_sql_files()]
JOBS_WITHOUT_SQL = [
    name
    for name in JOBS
    if name not in JOBS_WITH_FULL_SQL and name not in JOBS_WITH_PARTIAL_SQL
]


@pytest.fixture(scope="module")
def results(request, spark, any_data):
    yield from submit_selected_jobs(request, JOBS, spark, any_data)


@pytest.mark.parametrize("name", JOBS_WITH_FULL_SQL)
def test_job_matches_reference_sql(results, any_data, name):
    expected = run_named_sql(any_data, name)
    if name == "daily_run_end_to_end" and not expected.num_rows:
        assert isinstance(results[name].exception(), ValidationError)
    else:
        assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_PARTIAL_SQL)
def test_job_matches_partial_sql_and_extra_column_has_no_nulls(results, any_data, name):
    actual = results[name].result()
    expected = run_named_sql(any_data, JOBS_WITH_PARTIAL_SQL[name])
    assert_same_rows(actual.select(expected.column_names), expected)
    assert actual.columns[-1].null_count == 0


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_succeeds_and_returns_no_rows_for_empty_input(
    results, any_data, name
):
    """Output values are checked against brute-force results or held-out data in each module's own tests."""
    row_count = results[name].result().num_rows
    assert row_count == 0 or run_named_sql(any_data, "closes").num_rows > 0


@pytest.mark.parametrize("other", [[1.0, 2.0001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"value": [1.0, 2.0]}), pa.table({"value": other}))

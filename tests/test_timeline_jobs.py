"""Test that jobs that process each key in time order return the same result for any time bucket size."""

from __future__ import annotations

import pytest

from coinassay.catalog import JOBS
from coinassay.operators import skew
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    submit_selected_jobs,
    run_named_sql,
    write_inputs,
)

TIMELINE_JOBS = [
    "all_time_high_breaks",
    "coin_identity_history",
    "frozen_price_runs",
    "max_drawdown",
    "nearest_quote_comparison",
    "stream_price_jump_alerts",
    "time_weighted_price",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("data"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="module", params=[10_000, 200], ids=["whole", "by minute"])
def results(request, spark, data_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_PIECE", request.param)
        yield from submit_selected_jobs(request, JOBS, spark, data_dir)


@pytest.mark.parametrize("name", TIMELINE_JOBS)
def test_matches_reference_sql_regardless_of_time_bucket_size(results, data_dir, name):
    assert_same_rows(results[name].result(), run_named_sql(data_dir, name))

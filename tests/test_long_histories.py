"""Tests for time series jobs on synthetic price histories much longer than any window or chunk."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from coinassay.analytics.coins import CLOSES_PER_CHUNK
from coinassay.catalog import JOBS
from tests.support import assert_same_rows, at, listing, run_named_sql, write_inputs


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng, rows = random.Random(9), []
    for num_closes in (
        1,
        CLOSES_PER_CHUNK - 1,
        CLOSES_PER_CHUNK,
        CLOSES_PER_CHUNK + 1,
        2 * CLOSES_PER_CHUNK,
        330,
    ):
        for day in rng.sample(range(366), num_closes):
            timestamp = f"{at('01-01 12:00') + timedelta(days=day):%m-%d %H:%M}"
            volume = rng.lognormvariate(10, 1)
            rows.append(
                listing(
                    len(rows),
                    f"coin-{num_closes}",
                    timestamp,
                    rng.uniform(1, 9),
                    total_volume=volume,
                )
            )
    return write_inputs(tmp_path_factory.mktemp("data"), market_records=rows)


@pytest.mark.parametrize(
    "job",
    [
        "smoothed_price_trend",
        "rolling_price_stats",
        "daily_price_gap_fill",
        "volume_spikes",
    ],
)
def test_job_matches_reference_sql_on_year_with_gaps(spark, data_dir, job):
    assert_same_rows(JOBS[job](spark, data_dir), run_named_sql(data_dir, job))

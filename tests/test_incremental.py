"""Tests that incremental loads match a full load, even with out-of-order and replayed batches."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from coinassay.plans.incremental import (
    load_new_prices,
    merge_identities,
    merge_latest_prices,
    upsert_sentiment_history,
)
from coinassay.sources.inputs import split_by_arrival_time, market_records
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    make_input_df,
    listing,
    run_named_sql,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("data"), **generate_edge_case_tables(seed=5)
    )


@pytest.fixture
def batches(spark, data_dir):
    first, second, third = split_by_arrival_time(market_records(spark, data_dir), 3)
    return [(1, second), (0, first), (2, third), (1, second)]


def test_latest_prices_are_independent_of_batch_order(lake, data_dir, batches):
    for _, batch_df in batches:
        merge_latest_prices(lake, batch_df)
    assert_same_rows(
        lake.latest_prices.read(), run_named_sql(data_dir, "latest_prices")
    )


def test_identity_periods_are_independent_of_batch_order(
    lake, as_if_large, data_dir, batches
):
    for batch_id, batch_df in batches:
        merge_identities(lake, batch_df, batch_id)
    assert_same_rows(
        lake.identity_history.read(), run_named_sql(data_dir, "identity_periods")
    )


def test_late_row_splits_identity_period_and_correction_restores_it(spark, lake):
    def merge_batch(batch_id, *rows):
        merge_identities(lake, make_input_df(spark, "market_records", rows), batch_id)
        return to_sorted_tuples(
            lake.identity_history.read().select("version", "name", "valid_from")
        )

    initial_periods = merge_batch(
        0, *[listing(day, "a", f"03-0{day} 00:00") for day in (1, 2, 5)]
    )
    assert initial_periods == [(1, "A", at("03-01 00:00"))]
    split_periods = merge_batch(1, listing(7, "a", "03-03 12:00", name="B"))
    assert split_periods == [
        *initial_periods,
        (2, "B", at("03-03 12:00")),
        (3, "A", at("03-05 00:00")),
    ]
    assert merge_batch(2, listing(8, "a", "03-03 12:00")) == initial_periods


def test_incremental_loads_by_landing_time_match_full_load(spark, lake, data_dir):
    history_df = market_records(spark, data_dir)
    for cutoff in (at("02-27 00:00:01"), at("03-10 00:00"), None):
        load_new_prices(lake, history_df, cutoff)
    assert_same_rows(
        lake.prices.read().drop("position"), run_named_sql(data_dir, "silver_prices")
    )
    upsert_sentiment_history(lake)
    assert_same_rows(
        lake.sentiment_history.read(), run_named_sql(data_dir, "daily_sentiment")
    )


def test_late_row_rewrites_only_its_date_partition(spark, lake):
    rows = [listing(day, "a", f"03-0{day} 00:00") for day in (1, 2, 3)]
    rows += [
        listing(4, "b", "03-01 08:00", landed_at=at("03-04 00:00")),
        listing(5, "b", "03-04 00:00"),
    ]
    rows += [listing(6, "unpriced", "03-02 00:00", None, landed_at=at("03-04 00:00"))]
    history_df = make_input_df(spark, "market_records", rows)
    load_new_prices(lake, history_df.filter(col("record_id") < 4))
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(lake.prices.path).items()
        if "2024-03-01" not in file
    }

    assert load_new_prices(lake, history_df) == {
        date(2024, 3, 1): 1,
        date(2024, 3, 4): 1,
    }
    mtimes_after_load = get_file_mtimes(lake.prices.path)
    assert (
        len(unaffected_mtimes) == 2
        and unaffected_mtimes.items() <= mtimes_after_load.items()
    )
    assert to_sorted_tuples(lake.prices.read().select("record_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert load_new_prices(lake, history_df) == {}
    assert get_file_mtimes(lake.prices.path) == mtimes_after_load

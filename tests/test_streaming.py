"""Tests for crash recovery, batch replay and late data handling in live tables."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coinassay.catalog import LIVE_TABLES
from coinassay.session import new_scratch_path
from coinassay.sources.feeds import MARKETS, TICKERS
from coinassay.sources.inputs import split_by_arrival_time, input_path, read_input
from coinassay.streaming import logs
from coinassay.streaming.history import append_records, payloads_to_records
from coinassay.streaming.listings import LiveTopCoins
from coinassay.streaming.tickers import (
    LiveFeedSessions,
    LiveJumpAlerts,
    LiveTickers,
    LiveVolatility,
)
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    make_input_df,
    listing,
    payload,
    submit_selected_jobs,
    run_named_sql,
    ticker,
    to_sorted_tuples,
    write_inputs,
)

SQL_NAME_BY_TABLE = {
    "prices": "stream_silver_prices",
    "top_coins": "stream_top_coins",
    "hourly_sentiment": "stream_hourly_sentiment",
    "tickers": "stream_payload_ingest",
    "volatility": "stream_sliding_volatility",
    "jump_alerts": "stream_price_jump_alerts",
    "feed_sessions": "stream_feed_sessions",
    "discrepancy": "stream_source_discrepancy",
}


def after_a_rough_ride(kind, spark, data_dir):
    """Return the table after delivering the newest rows first, crashing between write and commit, and restarting."""
    root = new_scratch_path(spark, "rough-ride")

    class CrashingTable(kind):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    input_splits = {
        name: list(split_by_arrival_time(read_input(spark, data_dir, name), 2))
        for name in kind.inputs
    }
    for split_index in (1, 0):
        for name in kind.inputs:
            input_splits[name][split_index].write.mode("append").parquet(
                input_path(f"{root}/inbox", name)
            )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            CrashingTable(spark, root).catch_up(f"{root}/inbox")
        kind(spark, root).catch_up(f"{root}/inbox")
    return kind(spark, root).read()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("data"), **generate_edge_case_tables(seed=6)
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    recovery_jobs = {
        name: partial(after_a_rough_ride, kind) for name, kind in LIVE_TABLES.items()
    }
    yield from submit_selected_jobs(request, recovery_jobs, spark, data_dir)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_matches_reference_sql_after_crashes_and_out_of_order_input(
    results, data_dir, name
):
    assert_same_rows(
        results[name].result(), run_named_sql(data_dir, SQL_NAME_BY_TABLE[name])
    )


def process_and_read(table, *rows):
    (name,) = table.inputs
    make_input_df(table.spark, name, rows).write.mode("append").parquet(
        input_path(f"{table.root}/inbox", name)
    )
    table.catch_up(f"{table.root}/inbox")
    return table.read()


@pytest.mark.parametrize(
    "kind",
    ["volatility", "jump_alerts", "feed_sessions", "discrepancy", "hourly_sentiment"],
)
def test_late_row_is_processed_without_rewriting_date_partition(spark, tmp_path, kind):
    table = LIVE_TABLES[kind](spark, str(tmp_path))

    def process_batch(batch_id, polls):
        inputs = {
            "market_records": [
                listing(record_id, f"c{coin}", polled_at)
                for record_id, coin, polled_at in polls
            ],
            "ticker_records": [
                ticker(record_id, f"C{coin}USDT", polled_at)
                for record_id, coin, polled_at in polls
            ],
        }
        table.absorb(
            table.prepare(
                *[make_input_df(spark, name, inputs[name]) for name in table.inputs]
            ),
            batch_id,
        )
        return get_file_mtimes(tmp_path / "log") | get_file_mtimes(
            tmp_path / "partials"
        )

    mtimes_before = process_batch(
        0,
        [
            (100 * hour + coin, coin, f"03-01 {hour:02}:00")
            for hour in range(24)
            for coin in range(100)
        ],
    )
    mtimes_after = process_batch(1, [(9999, 7, "03-01 05:30")])
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        <= 4
    )

    late_buckets = logs.BucketSet.of(table.log.read().filter("batch_id = 1"))
    lookup_df = table.log.read_cells(late_buckets)
    assert (
        lookup_df.count() < 20
        and "GreaterThanOrEqual(cell" in lookup_df._jdf.queryExecution().toString()
    )
    buckets_per_file = [
        pq.ParquetFile(path).read(["cell"])["cell"].to_pylist()
        for path in get_file_mtimes(tmp_path / "log")
    ]
    assert all(buckets == sorted(buckets) for buckets in buckets_per_file)


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [(LiveVolatility, "quotes", [3] * 4), (LiveJumpAlerts, "record_id", [1])],
)
def test_replaying_compaction_batch_does_not_duplicate_results(
    spark, tmp_path, monkeypatch, kind, column, expected
):
    monkeypatch.setattr(logs, "FOLD_EVERY", 2)
    table = kind(spark, str(tmp_path))
    tickers = [
        ticker(0, "A", "03-01 00:30", 9),
        ticker(2, "A", "03-01 00:10", 1),
        ticker(1, "A", "03-01 00:20", 9),
    ]
    for batch_id in (0, 1, 1, 2):
        table.absorb(
            table.prepare(make_input_df(spark, "ticker_records", [tickers[batch_id]])),
            batch_id,
        )
    assert [
        value for (value,) in to_sorted_tuples(table.read().select(column))
    ] == expected
    scanned_batches = {
        tuple(path.split("/")[-4::2]) for path in table.read().inputFiles()
    }
    assert scanned_batches == {("folded", "batch_id=1"), ("added", "batch_id=2")}


def test_late_quote_merges_two_sessions(spark, tmp_path):
    table = LiveFeedSessions(spark, str(tmp_path))
    boundary_quotes = [
        ticker(1, "AUSDT", "03-01 00:00"),
        ticker(2, "AUSDT", "03-03 02:00"),
    ]
    assert process_and_read(table, *boundary_quotes).count() == 2
    merged_df = process_and_read(
        table, ticker(3, "AUSDT", "03-02 01:00"), *boundary_quotes
    )
    assert to_sorted_tuples(merged_df) == [
        ("A", at("03-01 00:00"), at("03-03 02:00"), 3)
    ]


def test_late_quote_retracts_next_day_alert(spark, tmp_path):
    table = LiveJumpAlerts(spark, str(tmp_path))
    alerts_df = process_and_read(
        table,
        ticker(1, "AUSDT", "03-01 23:30", 100),
        ticker(2, "AUSDT", "03-02 00:30", 103),
    )
    assert to_sorted_tuples(alerts_df.select("record_id", "move_pct")) == [(2, 3.0)]
    assert process_and_read(table, ticker(3, "AUSDT", "03-01 23:50", 101.5)).isEmpty()


def test_one_hour_alert_lookback_spans_midnight_and_batches(spark, tmp_path):
    table = LiveJumpAlerts(spark, str(tmp_path))
    process_and_read(
        table,
        ticker(1, "AUSDT", "03-01 23:00", 100),
        ticker(2, "BUSDT", "03-01 22:59:59.999999", 100),
    )
    alerts_df = process_and_read(
        table,
        ticker(3, "AUSDT", "03-02 00:00", 110),
        ticker(4, "BUSDT", "03-02 00:00", 110),
    )
    assert to_sorted_tuples(alerts_df.select("record_id", "previous_at")) == [
        (3, at("03-01 23:00"))
    ]


def test_quarantines_malformed_payloads_even_when_batch_has_no_valid_rows(
    spark, tmp_path
):
    table = LiveTickers(spark, str(tmp_path))
    assert process_and_read(table, payload(1, "03-01 00:00", "<html>")).isEmpty()
    assert (
        process_and_read(
            table, payload(2, "03-01 01:00", [{"symbol": "AUSDT", "lastPrice": "2"}])
        ).count()
        == 1
    )
    assert to_sorted_tuples(table.quarantine.read().select("payload_id", "body")) == [
        (1, "<html>")
    ]


def test_payloads_are_appended_to_history_once_and_propagate_to_live_table(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    table = LiveTopCoins(spark, f"{tmp_path}/live")

    def ingest_payloads(*rows):
        payloads_df = make_input_df(spark, "market_payloads", rows)
        payloads_df.write.mode("append").parquet(
            input_path(data_dir, "market_payloads")
        )
        append_records(spark, data_dir, MARKETS).awaitTermination()
        table.catch_up(data_dir)

    coin = {"id": "a", "current_price": 1, "market_cap": 9}
    ingest_payloads(
        payload(1, "03-01 00:00", [{}, 7, coin | {"roi": {"times": "2"}}]),
        payload(2, "03-01 00:00", "<html>"),
    )
    ingest_payloads(payload(3, "03-01 00:00", [coin | {"current_price": 5}]))
    history_df = read_input(spark, data_dir, "market_records")
    assert to_sorted_tuples(history_df.select("current_price", "roi.times")) == [
        (1.0, 2.0),
        (5.0, None),
    ]
    assert to_sorted_tuples(table.read().select("coin_id", "price_usd")) == [("a", 5.0)]


def test_history_keeps_all_quote_currencies_and_rejects_out_of_range_payload_ids(spark):
    def extract_records(payload_id):
        raw_payload = payload(
            payload_id,
            "03-01 00:00",
            [{"symbol": "AUSDT"}, {"symbol": "AEUR"}, {"lastPrice": "1"}],
        )
        records_df = payloads_to_records(
            make_input_df(spark, "ticker_payloads", [raw_payload]), TICKERS
        )
        return to_sorted_tuples(records_df.select("record_id", "symbol"))

    assert extract_records(0) == [(0, "AUSDT"), (1, "AEUR")]
    with pytest.raises(Exception, match="cannot be numbered"):
        extract_records(2**47)

"""Tests for loading API responses into the bronze layer. All bodies are synthetic; some are deliberately malformed."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from coinassay.functions.times import DateRange
from coinassay.plans.bronze import (
    backfill_archive,
    history_to_bronze,
    load_feed,
    reload_markets,
    run_bronze,
    summarize_bronze_partitions,
)
from coinassay.quality.payloads import (
    FaultyPayloads,
    profile_fields,
    quarantine_payloads,
    build_quarantine_report,
)
from coinassay.sources.feeds import GLOBAL, MARKETS, TICKERS
from coinassay.sources.json_files import read_response_files
from coinassay.sources.payloads import validate_payloads
from tests.support import (
    at,
    get_file_mtimes,
    make_input_df,
    listing,
    payload,
    records,
    to_sorted_tuples,
    write_inputs,
)

REJECT_REASON_BY_BODY = {
    "[]": None,
    ' \n[{"a": 1, "a": 2}, {}]\t': None,
    '[{"current_price": "junk"}]': None,
    "": "empty_body",
    " \r\n\t": "empty_body",
    " ": "malformed_json",
    '[{"a": 1}': "malformed_json",
    "[] x": "malformed_json",
    "[][]": "malformed_json",
    "[],[]": "malformed_json",
    "[]]": "malformed_json",
    "[{},]": "malformed_json",
    "[{'a': 1}]": "malformed_json",
    '[{"a": NaN}]': "malformed_json",
    "<html></html>": "malformed_json",
    "{}": "wrong_shape",
    "null": "wrong_shape",
    '"[]"': "wrong_shape",
    "[{}, null]": "bad_elements",
    '["{}"]': "bad_elements",
    "[[{}]]": "bad_elements",
}


def make_payloads_df(spark, *rows):
    return make_input_df(spark, "market_payloads", rows)


def test_validation_assigns_expected_reject_reasons(spark):
    rows = [
        payload(payload_id, "03-01 00:00", body)
        for payload_id, body in enumerate(REJECT_REASON_BY_BODY)
    ]
    rows += [payload(100, "03-01 00:00", None), payload(101, "03-01 00:00", "", None)]
    reasons = dict(
        to_sorted_tuples(
            validate_payloads(make_payloads_df(spark, *rows), MARKETS).select(
                "payload_id", "reason"
            )
        )
    )
    assert reasons == {
        **dict(enumerate(REJECT_REASON_BY_BODY.values())),
        100: "empty_body",
        101: "http_error",
    }


def test_load_preserves_unknown_fields_and_isolates_invalid_values(spark, lake):
    coin = {
        "id": "a",
        "current_price": "n/a",
        "ath": " 2e1 ",
        "roi": {"times": 3},
        "listing": {"tags": ["new"]},
    }
    body = json.dumps([7, coin])
    assert (
        load_feed(
            lake, MARKETS, make_payloads_df(spark, payload(1, "03-01 00:00", body))
        ).rows
        == 1
    )
    (row,) = records(lake.bronze["markets"].read())
    assert (row["current_price"], row["ath"], row["roi_times"], row["position"]) == (
        None,
        20.0,
        3.0,
        1,
    )
    assert json.loads(row["raw_json"]) == coin
    assert to_sorted_tuples(
        lake.quarantine["markets"].read().select("body", "bad_positions")
    ) == [(body, [0])]


def test_rerun_overwrites_only_partitions_with_new_records(spark, lake):
    table = lake.bronze["markets"]
    initial_payloads = [
        payload(1, "03-01 00:00", [{"id": "a"}]),
        payload(2, "03-02 00:00", [{"id": "a"}, {"id": "b"}]),
    ]
    load_feed(
        lake,
        MARKETS,
        make_payloads_df(spark, *initial_payloads, payload(3, "03-02 00:00", "oops")),
    )
    initial_mtimes = get_file_mtimes(
        f"{table.path}/source=markets/ingestion_date=2024-03-01"
    )
    rerun_payloads = [
        payload(4, "03-01 09:00", []),
        payload(5, "03-02 09:00", [{"id": "c"}]),
        payload(6, "03-02 10:00", ""),
    ]
    for _ in range(2):
        load_feed(lake, MARKETS, make_payloads_df(spark, *rerun_payloads))
        assert to_sorted_tuples(table.read().select("payload_id", "id")) == [
            (1, "a"),
            (5, "c"),
        ]
        assert to_sorted_tuples(
            lake.quarantine["markets"].read().select("payload_id")
        ) == [(3,), (6,)]
    assert (
        initial_mtimes
        and get_file_mtimes(f"{table.path}/source=markets/ingestion_date=2024-03-01")
        == initial_mtimes
    )


@pytest.mark.parametrize(
    ("feed", "body"), [(MARKETS, [{}]), (TICKERS, [{"symbol": "AUSDT"}]), (GLOBAL, {})]
)
def test_load_passes_affected_dates_to_callback_before_overwrite(
    spark, lake, feed, body
):
    load_feed(lake, feed, make_payloads_df(spark, payload(1, "03-01 00:00", body)))
    calls = []

    def record_call(dates):
        calls.append(
            (
                dates,
                to_sorted_tuples(lake.bronze[feed.name].read().select("payload_id")),
            )
        )

    payloads_df = make_payloads_df(
        spark, payload(2, "03-01 09:00", body), payload(3, "03-02 09:00", body, 500)
    )
    assert load_feed(lake, feed, payloads_df, before_replacing=record_call).dates == {
        date(2024, 3, 1)
    }
    assert calls == [({date(2024, 3, 1)}, [(1,)])]


def test_reload_reports_partitions_with_duplicates_null_ids_and_failed_runs(
    spark, lake
):
    history = [listing(day, "a", f"03-0{day} 00:00") for day in (1, 1, 2, 2, 2, 3)]
    history.append(listing(4, "a", "03-01 01:00", id=None))
    lake.bronze["markets"].replace(
        history_to_bronze(make_input_df(spark, "market_records", history), MARKETS)
    )
    payloads_df = make_payloads_df(
        spark,
        payload(1, "03-02 08:00", [{"id": "b"}]),
        *[payload(2, "03-02 23:59:59.999999", [{"id": "c"}, {"id": None}])] * 2,
        payload(3, "03-03 09:00", None),
        payload(4, "03-04 00:00", [{}]),
        payload(5, "03-05 09:00", []),
        payload(6, "03-06 09:00", [{"id": "d"}]) | {"run_at": None},
    )
    assert to_sorted_tuples(reload_markets(lake, payloads_df)) == [
        (date(2024, 3, 1), "kept", 3, 3, 1, at("03-01 01:00")),
        (date(2024, 3, 2), "replaced", 3, 4, 1, at("03-02 23:59:59.999999")),
        (date(2024, 3, 3), "kept", 1, 1, 1, at("03-03 00:00")),
        (date(2024, 3, 4), "added", 0, 1, 0, at("03-04 00:00")),
    ]


def test_reload_handles_empty_table_and_empty_input(spark, lake):
    day, run_at = date(2024, 3, 1), at("03-01 00:00")
    payloads_df = make_payloads_df(spark, payload(1, "03-01 00:00", [{"id": "a"}]))
    assert to_sorted_tuples(reload_markets(lake, make_payloads_df(spark))) == []
    assert to_sorted_tuples(reload_markets(lake, payloads_df)) == [
        (day, "added", 0, 1, 1, run_at)
    ]
    assert to_sorted_tuples(reload_markets(lake, make_payloads_df(spark))) == [
        (day, "kept", 1, 1, 1, run_at)
    ]


def test_bronze_stage_handles_nulls_duplicate_keys_and_duplicate_payloads(
    lake, tmp_path
):
    invalid_payloads = [
        payload(2, "03-01 09:00", None),
        payload(3, "03-02 00:00", "[{}]", None),
    ]
    bodies = {
        "market_payloads": '[{"id": "a", "id": "b"}, {"id": null}]',
        "ticker_payloads": '[{"symbol": "AEUR", "symbol": "AUSDT"}, {"symbol": null}]',
        "global_payloads": '{"data": 1, "data": null}',
    }
    tables = {
        name: [payload(1, "03-01 00:00", body), *invalid_payloads] * 2
        for name, body in bodies.items()
    }
    landing_dir = write_inputs(tmp_path / "landing", **tables)
    expected_run = (date(2024, 3, 1), at("03-01 00:00"))
    for _ in range(2):
        run_bronze(lake, landing_dir)
        assert to_sorted_tuples(summarize_bronze_partitions(lake)) == [
            ("global", *expected_run, 1),
            ("markets", *expected_run, 4),
            ("tickers", *expected_run, 2),
        ]
        for table in lake.quarantine.values():
            assert to_sorted_tuples(table.read().groupBy("reason").count()) == [
                ("empty_body", 2),
                ("http_error", 2),
            ]


def test_global_summary_also_stores_totals_as_text(spark, lake):
    body = '{"data": {"total_market_cap": {"usd": 2500000000000.5}, "total_volume": {"usd": "n/a"}}}'
    load_feed(lake, GLOBAL, make_payloads_df(spark, payload(1, "03-01 00:00", body)))
    bronze_df = (
        lake.bronze["global"]
        .read()
        .select("total_market_cap_usd_text", "total_volume_usd_text", "raw_json")
    )
    assert to_sorted_tuples(bronze_df) == [("2500000000000.5", "0", body)]


def test_strict_mode_raises_after_quarantining_invalid_payloads(spark, lake, tmp_path):
    landing_dir = write_inputs(
        tmp_path / "landing",
        global_payloads=[
            payload(1, "03-01 00:00", {}),
            payload(2, "03-02 00:00", "[\U0001f680"),
        ],
    )
    valid_range = DateRange(last=date(2024, 3, 1))
    assert quarantine_payloads(lake, landing_dir, valid_range, strict=True) == {
        "markets": 0,
        "tickers": 0,
        "global": 0,
    }
    with pytest.raises(FaultyPayloads, match="'global': 1"):
        quarantine_payloads(lake, landing_dir, strict=True)
    assert to_sorted_tuples(
        build_quarantine_report(lake).select("reason", "body_chars")
    ) == [("malformed_json", 2)]


def test_field_profiling_flattens_deeply_nested_objects(spark):
    nested = {"leaf": 1.5}
    for _ in range(6):
        nested = {"d": nested, "empty": {}}
    payloads_df = make_payloads_df(
        spark,
        payload(1, "03-01 00:00", [nested, nested]),
        payload(2, "03-02 00:00", [nested, {"d": "1"}]),
    )
    assert to_sorted_tuples(
        profile_fields({MARKETS: payloads_df}).select(
            "field_path", "json_type", "records", "is_new"
        )
    ) == [
        ("d", "string", 1, True),
        ("d.d.d.d.d.d.leaf", "number", 1, False),
        ("d.d.d.d.d.d.leaf", "number", 2, True),
    ]


def test_response_files_load_as_payloads(spark, lake, tmp_path):
    epoch_seconds = int(at("03-01 12:00").timestamp())
    (tmp_path / "saved/march").mkdir(parents=True)
    (tmp_path / f"saved/march/{epoch_seconds}-7.json").write_text(
        '[\n  {"symbol": "AUSDT"},\n  {"symbol": "AEUR"}\n]'
    )
    load_feed(lake, TICKERS, read_response_files(spark, f"{tmp_path}/saved"))
    bronze_df = (
        lake.bronze["tickers"]
        .read()
        .select("payload_id", "symbol", "ingestion_timestamp")
    )
    assert to_sorted_tuples(bronze_df) == [(7, "AUSDT", at("03-01 12:00"))]
    (tmp_path / "saved/latest.json").write_text("[]")
    with pytest.raises(PySparkException, match="latest.json"):
        read_response_files(spark, f"{tmp_path}/saved").collect()


def test_backfill_reads_only_partitions_in_date_range(lake, tmp_path):
    record = {
        "record_id": 1,
        "ingestion_timestamp": "2024-03-01T00:00:00.000001Z",
        "symbol": "AUSDT",
        "volume": "",
    }
    for day, text in (
        ("2024-03-01", json.dumps(record | {"margin": True})),
        ("2024-03-02", '{"record_id": 2, "sym'),
    ):
        (tmp_path / f"archive/ingestion_date={day}").mkdir(parents=True)
        (tmp_path / f"archive/ingestion_date={day}/lines.json").write_text(text)
    backfill_archive(
        lake, TICKERS, f"{tmp_path}/archive", DateRange(last=date(2024, 3, 1))
    )
    (row,) = records(lake.bronze["tickers"].read())
    assert (row["volume"], row["last_price"], row["ingestion_timestamp"]) == (
        "",
        None,
        at("03-01 00:00:00.000001"),
    )
    assert json.loads(row["raw_json"])["margin"] is True
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        backfill_archive(lake, TICKERS, f"{tmp_path}/archive")


def test_backfill_preserves_duplicates_and_nulls_and_validates_excluded_pairs(
    lake, tmp_path
):
    duplicate_line = '{"record_id": 1, "symbol": "AUSDT", "volume": "", "count": 3}'
    minimal_line = '{"symbol": "B\\u0055SDT"}'
    skipped_lines = [
        '{"symbol": null}',
        '{"symbol": "AUSDT "}',
        '{"symbol": "ausdt"}',
        "{}",
        "",
    ]
    partition_dir = tmp_path / "archive/ingestion_date=2024-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "lines.json").write_text(
        "\n".join([duplicate_line, *skipped_lines, duplicate_line, minimal_line])
    )
    backfill_archive(lake, TICKERS, f"{tmp_path}/archive")
    bronze_df = (
        lake.bronze["tickers"]
        .read()
        .select("symbol", "record_id", "volume", "trade_count", "raw_json")
    )
    assert to_sorted_tuples(bronze_df) == [("AUSDT", 1, "", 3, duplicate_line)] * 2 + [
        ("BUSDT", None, None, None, minimal_line)
    ]
    (partition_dir / "more.json").write_text('{"record_id": "junk", "symbol": "AEUR"}')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        backfill_archive(lake, TICKERS, f"{tmp_path}/archive")


def test_history_is_flattened_into_bronze_rows(spark, lake):
    history_df = make_input_df(
        spark,
        "market_records",
        [listing(9, "a", "03-01 23:59", roi={"times": 2.0}, image="a.png")],
    )
    lake.bronze["markets"].replace(history_to_bronze(history_df, MARKETS))
    (row,) = records(lake.bronze["markets"].read())
    assert (row["record_id"], row["roi_times"], row["ingestion_date"]) == (
        9,
        2.0,
        date(2024, 3, 1),
    )
    assert json.loads(row["raw_json"])["image"] == "a.png"

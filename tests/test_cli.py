from __future__ import annotations

import json

import pytest

from coinassay import cli
from coinassay.catalog import JOBS
from coinassay.sources.inputs import input_path, market_records
from tests.support import (
    assert_same_rows,
    listing,
    sample_data_dir,
    run_named_sql,
    write_inputs,
)

DATA_DIR = sample_data_dir("sf0.001")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return invoke_cli


def test_every_job_is_listed_with_a_description(run):
    assert [
        line.split(maxsplit=1)[0]
        for line in run("jobs").splitlines()
        if line.endswith(".")
    ] == list(JOBS)


def test_running_stages_individually_matches_daily_run(run, tmp_path):
    staged_args = ("--lake", tmp_path / "staged")
    daily_args = ("--lake", tmp_path / "daily")
    assert "top_coins" in run("validate", *staged_args, exit_code=1)
    run("bronze", *staged_args, "--landing", DATA_DIR)
    run("silver", *staged_args)
    gold_output = json.loads(run("gold", *staged_args, "--run-time", "2024-03-20"))
    run("validate", *staged_args)
    daily_output = json.loads(
        run(
            "daily",
            *daily_args,
            "--landing",
            DATA_DIR,
            "--run-time",
            "2024-03-20",
            "--from",
            "2024-03-18",
        )
    )
    assert gold_output.items() <= daily_output.items()
    assert json.loads(run("dashboard", *staged_args)) == json.loads(
        run("dashboard", *daily_args)
    )


def test_superseded_lists_only_replaced_table_versions(run, lake):
    for table in (lake.unified, lake.top_coins, lake.top_coins):
        table.replace(table.empty())
    assert json.loads(run("superseded", "--lake", lake.root)) == [
        f"{lake.top_coins.path}/version=0"
    ]


def test_poll_without_response_exits_with_error(run, tmp_path):
    response_file = tmp_path / "summary.json"
    args = (
        "poll",
        "global",
        "--landing",
        tmp_path,
        "--url",
        response_file.as_uri(),
        "--calls-per-minute",
        1e6,
    )
    assert "0 of 1 pages" in run(*args, exit_code=1)
    response_file.write_text("{}")
    assert json.loads(run(*args)) == {"global": 1}


@pytest.mark.parametrize(
    ("model", "days"), [("direction", "closes"), ("volatility", "closing_quotes")]
)
def test_saved_model_forecasts_from_latest_date(run, spark, tmp_path, model, days):
    args = (model, "--data", DATA_DIR, "--model", tmp_path / "model")
    assert json.loads(run("train", *args)).keys() == {"train", "test"}
    run("forecast", *args, "--output", tmp_path / "tomorrow")
    forecast = spark.read.parquet(f"{tmp_path}/tomorrow").toArrow()
    assert set(forecast["date"].to_pylist()) == {
        max(run_named_sql(DATA_DIR, days)["date"].to_pylist())
    }
    assert forecast.columns[-1].null_count == 0


def test_train_and_forecast_exit_with_error_on_insufficient_history(run, tmp_path):
    short_history = [
        listing(day, "a", f"03-0{day} 00:00", price_change_percentage_24h=1.0)
        for day in range(1, 9)
    ]
    args = (
        "direction",
        "--data",
        write_inputs(tmp_path, market_records=short_history),
        "--model",
        tmp_path / "model",
    )
    assert "has no model" in run("train", *args, exit_code=1)
    assert "has no model" in run("forecast", *args, exit_code=1)


def test_streaming_table_is_written_and_read_by_name(run, spark, tmp_path):
    market_records(spark, DATA_DIR).write.parquet(
        input_path(f"{tmp_path}/inbox", "market_records")
    )
    run(
        "stream",
        "top_coins",
        "--root",
        tmp_path / "live",
        "--inbox",
        tmp_path / "inbox",
    )
    run(
        "read-stream",
        "top_coins",
        "--root",
        tmp_path / "live",
        "--output",
        tmp_path / "top",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/top"),
        run_named_sql(DATA_DIR, "stream_top_coins"),
    )


def test_strict_quarantine_exits_with_error(run, tmp_path):
    assert "Faulty" in run(
        "quarantine", "--lake", tmp_path, "--landing", DATA_DIR, "--strict", exit_code=1
    )


def test_incremental_commands_keep_their_tables_current(run, lake):
    args = ("--lake", lake.root, "--data", DATA_DIR)
    run("catch-up-prices", *args, "--until", "2024-03-15")
    run("catch-up-prices", *args)
    run("merge-coins", 0, *args)
    assert_same_rows(
        lake.sentiment_history.read(), run_named_sql(DATA_DIR, "daily_sentiment")
    )
    assert_same_rows(
        lake.identity_history.read(), run_named_sql(DATA_DIR, "identity_periods")
    )


def test_job_command_writes_result(run, spark, tmp_path):
    run("job", "top_movers_daily", "--data", DATA_DIR, "--output", tmp_path / "movers")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/movers"),
        run_named_sql(DATA_DIR, "top_movers_daily"),
    )

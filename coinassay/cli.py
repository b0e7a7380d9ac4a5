"""The command line: ``python -m coinassay --help``. A command that is refused or fails its gate exits with 1."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from coinassay.catalog import JOBS, LIVE_TABLES
from coinassay.functions.times import DateRange, as_utc
from coinassay.models import forecasts
from coinassay.plans.bronze import backfill_archive, load_feed, run_bronze
from coinassay.plans.daily import run_daily
from coinassay.plans.dashboard import panels
from coinassay.plans.gold import run_gold
from coinassay.plans.incremental import (
    load_new_prices,
    merge_identities,
    merge_latest_prices,
)
from coinassay.plans.silver import run_silver
from coinassay.plans.validation import (
    ValidationError,
    validate_gold_tables,
    build_validation_report,
)
from coinassay.quality.payloads import FaultyPayloads, quarantine_payloads
from coinassay.session import build_session
from coinassay.sources.feeds import FEEDS, MARKETS, TICKERS, ListingRequest
from coinassay.sources.inputs import market_records, read_input, ticker_records
from coinassay.sources.json_files import read_response_files
from coinassay.sources.polling import Endpoint, ingest_feed
from coinassay.storage import compaction
from coinassay.storage.lake import Lake
from coinassay.storage.runs import RunInProgress, exclusive_run
from coinassay.streaming import history

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
LIST_FEEDS = [MARKETS.name, TICKERS.name]
MAX_DISPLAY_ROWS = 50

# Each forecast's input, and the functions that train and apply it.
FORECASTS = {
    "direction": (
        market_records,
        forecasts.train_direction,
        forecasts.forecast_direction,
    ),
    "volatility": (
        ticker_records,
        forecasts.train_volatility,
        forecasts.forecast_volatility,
    ),
}

OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--landing": {"required": True, "help": "data folder with the payload tables"},
    "--data": {"required": True, "help": "data folder with the input tables"},
    "--folder": {"required": True, "help": "folder of JSON files"},
    "--history": {
        "help": "data folder whose record tables are read in place of the lake's raw layer"
    },
    "--from": {
        "dest": "first",
        "type": date.fromisoformat,
        "help": "first UTC date (default: the earliest)",
    },
    "--to": {
        "dest": "last",
        "type": date.fromisoformat,
        "help": "last UTC date (default: the latest)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's clock; repeat it to restart (default: now)",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave rows that landed at or after this time for later",
    },
    "--watched": {
        "action": "store_true",
        "help": "collect the landing folder's watched pairs, not all USDT pairs",
    },
    "--require-fresh": {
        "action": "store_true",
        "help": "fail if the snapshot is older than the run's date",
    },
    "--strict": {"action": "store_true", "help": "fail if any payload is faulty"},
    "--output": {
        "help": "new folder to write the result to as Parquet (default: show the first rows)"
    },
    "--url": {
        "required": True,
        "help": "address of the feed; {page} stands for the page number",
    },
    "--pages": {
        "type": int,
        "default": Endpoint.pages,
        "help": "number of pages to ask for",
    },
    "--page-size": {
        "type": int,
        "default": ListingRequest.page_size,
        "help": "coins per page of the listing",
    },
    "--calls-per-minute": {
        "type": float,
        "default": Endpoint.calls_per_minute,
        "help": "the feed's rate limit",
    },
    "--connections": {
        "type": int,
        "default": Endpoint.connections,
        "help": "number of tasks that ask side by side",
    },
    "--model": {"required": True, "help": "folder of the model and its evaluation"},
    "--root": {"required": True, "help": "folder of the live table and its checkpoint"},
    "--inbox": {
        "required": True,
        "help": "data folder in whose tables new files arrive",
    },
    "--every": {
        "help": "keep running with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
}


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.first, args.last)


def _get_run_time(args: Namespace) -> datetime:
    return as_utc(args.run_time or datetime.now(UTC))


def _read_watched_pairs(lake: Lake, args: Namespace) -> DataFrame | None:
    return (
        read_input(lake.spark, args.landing, "watched_pairs") if args.watched else None
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def daily(lake: Lake, args: Namespace) -> dict:
    """Load, clean, publish and validate."""
    options = {
        "watched": _read_watched_pairs(lake, args),
        "require_fresh": args.require_fresh,
    }
    return run_daily(
        lake, args.landing, _get_run_time(args), _get_date_range(args), **options
    )


def bronze(lake: Lake, args: Namespace) -> dict:
    """Load the three payload tables into the raw layer."""
    with exclusive_run(lake):
        written = run_bronze(
            lake, args.landing, _get_date_range(args), _read_watched_pairs(lake, args)
        )
    return {feed: result.rows for feed, result in written.items()}


def silver(lake: Lake, args: Namespace) -> dict:
    """Rebuild a date range of the clean tables, then the unified snapshot."""
    with exclusive_run(lake):
        return run_silver(lake, _get_date_range(args), args.history)


def gold(lake: Lake, args: Namespace) -> dict:
    """Publish the three gold tables from the unified snapshot."""
    with exclusive_run(lake):
        return run_gold(lake, _get_run_time(args))


def validate(lake: Lake, args: Namespace) -> None:
    """Fail unless all gold tables hold data."""
    build_validation_report(lake).show()
    validate_gold_tables(
        lake, fresh_on=_get_run_time(args).date() if args.require_fresh else None
    )


def dashboard(lake: Lake, args: Namespace) -> dict:
    """Print the data of every dashboard panel."""
    return {
        name: [row.asDict() for row in panel.toLocalIterator()]
        for name, panel in panels(lake).items()
    }


def quarantine(lake: Lake, args: Namespace) -> dict:
    """Quarantine the faulty payloads without loading the others."""
    with exclusive_run(lake):
        return quarantine_payloads(
            lake, args.landing, _get_date_range(args), args.strict
        )


def load_responses(lake: Lake, args: Namespace) -> dict:
    """Load responses saved as <run second>-<number>.json into a raw table."""
    with exclusive_run(lake):
        payloads = read_response_files(lake.spark, args.folder)
        return {args.feed: load_feed(lake, FEEDS_BY_NAME[args.feed], payloads).rows}


def backfill(lake: Lake, args: Namespace) -> dict:
    """Load dated folders of JSON Lines into a raw table."""
    with exclusive_run(lake):
        return {
            args.feed: backfill_archive(
                lake, FEEDS_BY_NAME[args.feed], args.folder, _get_date_range(args)
            ).rows
        }


def catch_up_prices(lake: Lake, args: Namespace) -> dict:
    """Add newly landed market records to the price table, and revise the summaries of their dates."""
    with exclusive_run(lake):
        added = load_new_prices(
            lake, market_records(lake.spark, args.data), args.until, summarise=True
        )
    return {day.isoformat(): rows for day, rows in sorted(added.items())}


def merge_coins(lake: Lake, args: Namespace) -> dict:
    """Merge a batch of market records into the current prices and the history of symbols and names."""
    batch = market_records(lake.spark, args.data)
    with exclusive_run(lake):
        return {
            "latest_prices": merge_latest_prices(lake, batch),
            "identity_history": merge_identities(lake, batch, args.batch_id),
        }


def compact(lake: Lake, args: Namespace) -> list[date]:
    """Merge the small files of a raw table, on all dates but the last, and list the dates that were rewritten."""
    with exclusive_run(lake):
        return sorted(compaction.compact(lake.bronze[args.feed]))


def superseded(lake: Lake, args: Namespace) -> list[str]:
    """List the folders of replaced publications, which may be deleted."""
    return lake.superseded()


def poll(spark: SparkSession, args: Namespace) -> dict:
    """Ask a feed for its pages and append the answers to its payload table."""
    parameters = (
        ListingRequest(page_size=args.page_size).parameters()
        if args.feed == MARKETS.name
        else {}
    )
    endpoint = Endpoint(
        args.url,
        args.pages,
        args.calls_per_minute,
        args.connections,
        parameters=parameters,
    )
    answered = ingest_feed(
        spark, args.landing, FEEDS_BY_NAME[args.feed], endpoint, _get_run_time(args)
    )
    if answered < args.pages:
        raise FaultyPayloads(
            f"Only {answered} of {args.pages} pages of {args.feed} were answered"
        )
    return {args.feed: answered}


def append_records(spark: SparkSession, args: Namespace) -> None:
    """Append the records of newly landed payloads to the record history."""
    history.append_records(
        spark, args.data, FEEDS_BY_NAME[args.feed], args.every
    ).awaitTermination()


def job(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a data folder."""
    _write_or_show(JOBS[args.name](spark, args.data), args)


def train(spark: SparkSession, args: Namespace) -> dict:
    """Fit a next-day model, save it to a new folder and print its evaluation."""
    read, fit, _ = FORECASTS[args.name]
    fit(read(spark, args.data), args.model)
    forecasts.require_model(spark, args.model)
    return forecasts.read_evaluation(spark, args.model)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved next-day model to the latest date."""
    read, _, apply = FORECASTS[args.name]
    forecasts.require_model(spark, args.model)
    _write_or_show(apply(read(spark, args.data), args.model), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current, resuming from its checkpoint."""
    LIVE_TABLES[args.name](spark, args.root).start(
        args.inbox, args.every
    ).awaitTermination()


def read_stream(spark: SparkSession, args: Namespace) -> None:
    """Read a live table as its last batch left it."""
    _write_or_show(LIVE_TABLES[args.name](spark, args.root).read(), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coinassay", description="A Spark lakehouse for coin market data."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or else local)"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    polling = command(
        poll,
        "--landing",
        "--url",
        "--pages",
        "--calls-per-minute",
        "--connections",
        "--run-time",
    )
    polling.add_argument("feed", choices=FEEDS_BY_NAME)
    polling.add_argument("--page-size", **OPTIONS["--page-size"])
    command(append_records, "--data", "--every").add_argument(
        "feed", choices=LIST_FEEDS
    )
    command(
        daily,
        "--lake",
        "--landing",
        "--run-time",
        "--from",
        "--to",
        "--watched",
        "--require-fresh",
    )
    command(bronze, "--lake", "--landing", "--from", "--to", "--watched")
    command(silver, "--lake", "--from", "--to", "--history")
    command(gold, "--lake", "--run-time")
    command(validate, "--lake", "--run-time", "--require-fresh")
    command(dashboard, "--lake")
    command(quarantine, "--lake", "--landing", "--from", "--to", "--strict")
    command(load_responses, "--lake", "--folder").add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    command(backfill, "--lake", "--folder", "--from", "--to").add_argument(
        "feed", choices=LIST_FEEDS
    )
    command(catch_up_prices, "--lake", "--data", "--until")
    command(merge_coins, "--lake", "--data").add_argument(
        "batch_id", type=int, help="repeat it to replay the batch"
    )
    command(compact, "--lake").add_argument("feed", choices=FEEDS_BY_NAME)
    command(superseded, "--lake")
    command(train, "--data", "--model").add_argument("name", choices=FORECASTS)
    command(forecast, "--data", "--model", "--output").add_argument(
        "name", choices=FORECASTS
    )
    command(job, "--data", "--output").add_argument(
        "name", choices=JOBS, metavar="name", help="see the jobs command"
    )
    command(stream, "--root", "--inbox", "--every").add_argument(
        "name", choices=LIVE_TABLES
    )
    command(read_stream, "--root", "--output").add_argument("name", choices=LIVE_TABLES)
    commands.add_parser("jobs", help="List the jobs and what they do.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, function in JOBS.items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coinassay").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        outcome = args.action(Lake(spark, args.lake) if "lake" in args else spark, args)
    except (ValidationError, RunInProgress, FaultyPayloads, forecasts.NoModel) as error:
        print(error, file=sys.stderr)
        return 1
    if outcome is not None:
        print(json.dumps(outcome, default=str))
    return 0

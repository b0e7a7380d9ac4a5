"""Daily pipeline: process landed API responses through bronze, silver and gold, then validate the output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from coinassay.functions.times import ALL_DATES, DateRange, as_utc
from coinassay.operators.frames import union_all
from coinassay.plans.bronze import run_bronze
from coinassay.plans.gold import run_gold
from coinassay.plans.silver import load_prices, load_tickers, load_unified
from coinassay.plans.validation import ValidationError, validate_gold_tables
from coinassay.storage.lake import Lake
from coinassay.storage.runs import RunCheckpoint, exclusive_run

log = logging.getLogger(__name__)


def _get_run_checkpoint(lake: Lake, run_time: datetime) -> RunCheckpoint:
    return RunCheckpoint(lake, f"daily/{as_utc(run_time):%Y%m%dT%H%M%S.%f}")


def get_run_status(lake: Lake, run_time: datetime) -> str | None:
    """Return ``unfinished``, ``rejected`` (failed validation) or ``complete``, or ``None`` if no step has finished."""
    return _get_run_checkpoint(lake, run_time).load().get("status")


def run_daily(
    lake: Lake,
    landing: str,
    run_time: datetime,
    dates: DateRange = ALL_DATES,
    *,
    watched: DataFrame | None = None,
    require_fresh: bool = False,
    after_step: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Run the pipeline on the payloads for ``dates`` and return the number of rows written per table.

    Each step reads stored upstream output, and only the dates loaded into bronze are reprocessed in
    silver. Every step is idempotent. An interrupted run resumes after its last completed step when
    called with the same ``run_time`` and input; any other call starts from the beginning.

    The run fails if ``top_coins`` is empty or, with ``require_fresh``, older than the run date. An empty
    volatility ranking is allowed, so the listing can still be published during an exchange outage.
    ``after_step`` is called with the name of each completed step, for example to send a notification.
    """
    checkpoint = _get_run_checkpoint(lake, run_time)
    request_key = f"{landing} from {dates.first} to {dates.last}"

    with exclusive_run(lake) as renew_lease:
        state = checkpoint.load()
        if (state.get("status"), state.get("request")) != ("unfinished", request_key):
            state = {
                "status": "unfinished",
                "request": request_key,
                "steps": [],
                "rows": {},
                "loaded": {},
            }

        def run_bronze_step() -> dict[str, int]:
            write_results = run_bronze(lake, landing, dates, watched)
            state["loaded"] = {
                feed: sorted(map(date.isoformat, result.dates))
                for feed, result in write_results.items()
            }
            return {
                f"bronze_{feed}": result.rows for feed, result in write_results.items()
            }

        def get_loaded_dates(feed: str) -> set[date]:
            return set(map(date.fromisoformat, state["loaded"][feed]))

        steps = {
            "bronze": run_bronze_step,
            "prices": lambda: {
                "prices": load_prices(lake, get_loaded_dates("markets")).rows
            },
            "tickers": lambda: {
                "tickers": load_tickers(lake, get_loaded_dates("tickers")).rows
            },
            "unified": lambda: {"unified": load_unified(lake)},
            "gold": lambda: run_gold(lake, run_time),
        }
        for name, step in steps.items():
            if name in state["steps"]:
                continue
            renew_lease()
            state["rows"] |= step()
            state["steps"].append(name)
            checkpoint.save(state)
            if after_step:
                after_step(name)

        try:
            validate_gold_tables(
                lake, ["top_coins"], as_utc(run_time).date() if require_fresh else None
            )
        except ValidationError:
            checkpoint.save(state | {"status": "rejected"})
            raise
        checkpoint.save(state | {"status": "complete"})

    log.info("The run of %s is complete; rows written: %s", run_time, state["rows"])
    return state["rows"]


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the row count of each of the nine tables written by the daily run."""
    tables = {
        **{f"bronze_{feed}": table for feed, table in lake.bronze.items()},
        "prices": lake.prices,
        "tickers": lake.tickers,
        "unified": lake.unified,
        "top_coins": lake.top_coins,
        "market_sentiment": lake.market_sentiment,
        "volatility_ranking": lake.volatility_ranking,
    }
    all_tables_df = union_all(
        table.read().select(lit(name).alias("table_name"))
        for name, table in tables.items()
    )
    counts_df = all_tables_df.agg(
        *[count_if(col("table_name") == name).alias(name) for name in tables]
    )
    return counts_df.unpivot([], list(tables), "table_name", "row_count")


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on all landed payloads and return the published top coins."""
    lake = Lake.scratch(spark)
    run_daily(lake, data_dir, datetime.now(UTC))
    return lake.top_coins.read()

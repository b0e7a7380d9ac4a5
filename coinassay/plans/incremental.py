"""Incremental batch loads that handle late-arriving data."""

from __future__ import annotations

from collections.abc import Container, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    upper,
)

from coinassay.functions.times import (
    ALL_DATES,
    DateRange,
    as_utc,
    lookup_date_count,
    from_micros,
    start_of_day,
    utc_date,
)
from coinassay.operators.frames import POLL_ORDER
from coinassay.operators.timeline import Timeline, preceding_count, first_non_null_after
from coinassay.plans.gold import sentiment_aggregates
from coinassay.plans.silver import clean_prices, get_latest_prices
from coinassay.records import select_priced_listings
from coinassay.session import materialize
from coinassay.storage.lake import Lake
from coinassay.storage.runs import RunCheckpoint
from coinassay.storage.tables import WriteResult


def load_new_prices(
    lake: Lake,
    market_records: DataFrame,
    until: datetime | None = None,
    summarise: bool = False,
) -> dict[date, int]:
    """Load the records that landed after the last checkpoint and before ``until`` into the price table.

    Only date partitions with new rows are overwritten. Each is rebuilt from all its raw rows, so late
    rows are merged with existing ones. The checkpoint is saved last, so a failed load is safe to retry.
    With ``summarise``, those dates' market summaries are updated too. Returns the rows added per date.

    If the input is still being written, pass an ``until`` that all writers have already passed.
    """
    checkpoint = RunCheckpoint(lake, "prices")
    new_records = market_records
    if "read_through" in (state := checkpoint.load()):
        new_records = new_records.filter(
            col("landed_at") > from_micros(state["read_through"])
        )
    if until:
        new_records = new_records.filter(col("landed_at") < as_utc(until))
    # Safe to collect: one row per date.
    date_stats = (
        select_priced_listings(new_records, "date", "landed_at")
        .groupBy("date")
        .agg(count("*").alias("rows"), unix_micros(F.max("landed_at")).alias("landed"))
        .collect()
    )
    if not date_stats:
        return {}
    added_by_date = {row.date: row.rows for row in date_stats}
    high_watermark = max(row.landed for row in date_stats)
    affected_records = market_records.filter(
        DateRange(min(added_by_date), max(added_by_date)).covers("ingestion_timestamp")
        & (col("landed_at") <= from_micros(high_watermark))
    )
    lake.prices.replace(
        clean_prices(affected_records).filter(col("date").isin(list(added_by_date)))
    )
    if summarise:
        upsert_sentiment_history(lake, added_by_date)
    checkpoint.save({"read_through": high_watermark})
    return added_by_date


def summarize_price_partitions(
    lake: Lake, added_by_date: Mapping[date, int]
) -> DataFrame:
    """Return the row count, coin count and number of added rows for each price table partition."""
    added_rows = lookup_date_count(added_by_date)
    prices_by_date = lake.prices.read().groupBy("date")
    counts = prices_by_date.agg(
        count("*").alias("row_count"), count_distinct("coin_id").alias("coins")
    )
    return counts.withColumns({"added_rows": added_rows, "rewritten": added_rows > 0})


def daily_sentiment(prices: DataFrame) -> DataFrame:
    """Aggregate cleaned prices into one market summary per date, timestamped with that date's last poll."""
    last_poll = F.max("ingestion_timestamp").alias("snapshot_timestamp")
    return (
        get_latest_prices(prices, "date")
        .groupBy("date")
        .agg(*sentiment_aggregates(), last_poll)
    )


def upsert_sentiment_history(
    lake: Lake, dates: Container[date] = ALL_DATES, prices: DataFrame | None = None
) -> WriteResult:
    """Upsert the market summaries for ``dates`` into the history, leaving other dates unchanged.

    Reads cleaned prices from the lake unless ``prices`` is provided.
    """
    return lake.sentiment_history.replace(
        daily_sentiment(lake.prices.read(dates) if prices is None else prices)
    )


def merge_latest_prices(lake: Lake, batch: DataFrame) -> int:
    """Merge raw listings into the table holding each coin's latest price.

    Keeps the most recently polled row, so the merge is idempotent and independent of batch order.
    """
    updates = select_priced_listings(batch, "symbol", "name", "market_cap")
    candidates = lake.latest_prices.read().unionByName(
        updates.withColumn("first_seen", col("ingestion_timestamp"))
    )
    row = struct("symbol", "name", "price_usd", "market_cap", *POLL_ORDER)
    merged = candidates.groupBy("coin_id").agg(
        max_by(row, struct(*POLL_ORDER)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
    )
    return lake.latest_prices.replace(
        merged.select("coin_id", "latest.*", "first_seen")
    )


def identity_periods(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each coin's symbol and name, with no gaps or overlaps between periods."""
    runs = (
        Timeline.of(observations, ["coin_id"])
        .corrected()
        .equal_runs(["symbol", "name"])
    )
    period_starts, metrics = materialize(
        runs.select("coin_id", "symbol", "name", col("first_at").alias("valid_from"))
    )
    timeline = Timeline.of(
        period_starts, ["coin_id"], ["valid_from"], size=metrics["rows"]
    )
    periods = timeline.with_running(
        earlier=preceding_count(), valid_to=first_non_null_after("valid_from")
    )
    return periods.withColumns(
        {"version": (col("earlier") + 1).cast("int"), "is_current": isnull("valid_to")}
    )


def merge_identities(lake: Lake, batch: DataFrame, batch_id: int) -> int | None:
    """Merge raw listings into the symbol and name history. A replayed batch must reuse its ``batch_id``.

    A late row can split a period, and the surrounding observations are needed to find where that period
    resumes, so observations are stored too. Only those from the batch's first date onward are reread;
    earlier ones are represented by their stored periods. Returns the history's row count, or ``None``
    if the batch has no row with both a symbol and a name.
    """
    observations = batch.filter(isnotnull("symbol") & isnotnull("name")).select(
        col("id").alias("coin_id"),
        upper("symbol").alias("symbol"),
        "name",
        *POLL_ORDER,
        utc_date("ingestion_timestamp").alias("date"),
        lit(batch_id).alias("batch_id"),
    )
    write_result = lake.identity_sightings.replace(observations)
    if not write_result.dates:
        return None
    start_date = min(write_result.dates)
    prior_periods = (
        lake.identity_history.read()
        .filter(col("valid_from") < start_of_day(start_date))
        .select(
            "coin_id", "symbol", "name", col("valid_from").alias("ingestion_timestamp")
        )
        .withColumn("record_id", lit(0))
    )
    recent_observations = lake.identity_sightings.read(
        DateRange(first=start_date)
    ).drop("date", "batch_id")
    return lake.identity_history.replace(
        identity_periods(recent_observations.unionByName(prior_periods))
    )

"""Post-publish checks that must pass for a run to complete. They validate the stored tables, not the inputs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, count, lit, max_by

from coinassay.operators.frames import union_all
from coinassay.plans.gold import build_unified_lake, run_gold
from coinassay.storage.lake import Lake

GOLD_TABLES = ("top_coins", "market_sentiment", "volatility_ranking")


class ValidationError(RuntimeError):
    """Raised when the published tables fail validation."""


def build_validation_report(
    lake: Lake, tables: Collection[str] = GOLD_TABLES
) -> DataFrame:
    """Return the row count and validation result for each gold table.

    The market summary has a row even for empty input, so its latest row must also track at least one coin.
    """
    has_rows = count("*") > 0
    tracks_coins = coalesce(
        max_by("total_coins_tracked", "snapshot_timestamp") > 0, lit(False)
    )
    checks = {
        "top_coins": (lake.top_coins, has_rows),
        "market_sentiment": (lake.market_sentiment, tracks_coins),
        "volatility_ranking": (lake.volatility_ranking, has_rows),
    }
    report = union_all(
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            passed.alias("passed"),
        )
        for name, (table, passed) in checks.items()
        if name in tables
    )
    return report.withColumn(
        "run_passed", bool_and("passed").over(Window.partitionBy())
    )


def validate_gold_tables(
    lake: Lake, tables: Collection[str] = GOLD_TABLES, fresh_on: date | None = None
) -> None:
    """Raise ``ValidationError`` if any of ``tables`` is empty or the snapshot is older than ``fresh_on``."""
    failed_tables = [
        row.table_name
        for row in build_validation_report(lake, tables).collect()
        if not row.passed
    ]
    if failed_tables:
        raise ValidationError(
            f"No data in {', '.join(sorted(failed_tables))} of {lake.root}"
        )
    if fresh_on:
        snapshot_date = lake.unified.read().agg(F.max("date")).first()[0]
        if snapshot_date is None or snapshot_date < fresh_on:
            raise ValidationError(
                f"The snapshot in {lake.root} is from {snapshot_date}, not from {fresh_on}"
            )


def gold_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables and report whether each contains data."""
    lake = build_unified_lake(spark, data_dir)
    run_gold(lake, datetime.now(UTC))
    return build_validation_report(lake)

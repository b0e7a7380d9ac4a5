"""Query plan tests: scan pruning, shuffle counts, and the absence of expensive or redundant operations."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from coinassay.catalog import JOBS
from coinassay.plans import bronze
from coinassay.plans.bronze import (
    backfill_archive,
    history_to_bronze,
    load_feed,
    reload_markets,
    run_bronze,
)
from coinassay.plans.silver import load_prices
from coinassay.session import cached
from coinassay.sources import payloads
from coinassay.sources.feeds import MARKETS, TICKERS
from coinassay.storage.tables import DatePartitionedTable
from tests.support import make_input_df, listing, payload, sample_data_dir

# Expected shuffle count for each job that runs as a single query plan from scan to result.
SHUFFLES_BY_JOB = {
    "all_time_high_breaks": 1,
    "approx_heavy_pairs": 1,
    "approx_volatility_quantiles": 1,
    "cleaning_audit": 2,
    "daily_price_gap_fill": 2,
    "frozen_price_runs": 1,
    "global_raw_reprocess": 0,
    "market_universe_daily": 2,
    "max_drawdown": 1,
    "nearest_quote_comparison": 1,
    "price_candles": 3,
    "rolling_price_stats": 2,
    "smoothed_price_trend": 2,
    "symbol_match_coverage": 3,
    "time_weighted_price": 1,
    "top_movers_daily": 2,
    "volume_change_regression": 2,
    "volume_spikes": 2,
}


@pytest.fixture
def plan(spark, capsys):
    def explain_job(name: str) -> str:
        result: DataFrame = JOBS[name](spark, sample_data_dir("sf0.001"))
        result.explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimised plan of each write to a date-partitioned table, keyed by table path."""
    original_replace = DatePartitionedTable.replace
    plans = {}

    def replace_spy(table, df, **options):
        plans[table.path] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_replace(table, df, **options)

    monkeypatch.setattr(DatePartitionedTable, "replace", replace_spy)
    return plans


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("name", SHUFFLES_BY_JOB)
def test_job_has_expected_shuffle_count_and_no_expensive_operators(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators.count("Exchange") == SHUFFLES_BY_JOB[name]
    assert not [
        op
        for op in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", op)
    ]


def test_daily_close_scan_prunes_columns_and_pushes_down_price_filter(plan):
    plan_text = plan("rolling_price_stats")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", schema) == [
        "record_id",
        "id",
        "current_price",
        "ingestion_timestamp",
    ]
    assert re.search(r"PushedFilters: .*GreaterThan\(current_price,0.0\)", plan_text)


@pytest.mark.parametrize("name", ["market_universe_daily", "top_movers_daily"])
def test_daily_top_n_applies_group_limit_before_shuffle(plan, name):
    operators = parse_plan_operators(plan(name))
    assert ("WindowGroupLimit", "Exchange") in zip(operators, operators[1:])


def test_payload_is_parsed_once(plan):
    assert plan("global_raw_reprocess").count("parseJson") == 1
    assert plan("watched_pairs_ingest").count("parseJson") == 1


def test_load_feed_parses_once_for_bronze_and_quarantine(spark, lake, monkeypatch):
    original_parse, calls = payloads._parse, []
    monkeypatch.setattr(
        payloads, "_parse", lambda df: calls.append(df) or original_parse(df)
    )
    load_feed(
        lake,
        MARKETS,
        make_input_df(
            spark, "market_payloads", [payload(1, "03-01 00:00", [{"id": "a"}, 7])]
        ),
    )
    assert (
        len(calls),
        lake.bronze["markets"].read().count(),
        lake.quarantine["markets"].read().count(),
    ) == (1, 1, 1)


def test_concurrent_feed_loads_write_bronze_and_quarantine_from_cache(
    spark, lake, written_plans
):
    # Spark only compares a plan at caching time if the cache already has another entry.
    with cached(spark.range(1)):
        run_bronze(lake, sample_data_dir("sf0.001"))
    assert len(written_plans) == 6
    assert [
        path for path, plan in written_plans.items() if "InMemoryRelation" not in plan
    ] == []


def test_cached_df_is_computed_eagerly_and_only_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: udf_calls.add(1) or value, "bigint")
    with cached(
        spark.range(6, numPartitions=3).select(counting_udf("id").alias("id"))
    ) as df:
        assert udf_calls.value == 6
        assert df.join(df.distinct(), "id").count() == 6
    assert udf_calls.value == 6 and not df.is_cached


def test_reload_counts_existing_rows_only_in_replaced_partitions(
    spark, lake, monkeypatch
):
    history_df = make_input_df(
        spark,
        "market_records",
        [listing(day, "a", f"03-0{day} 00:00") for day in (1, 2, 3)],
    )
    lake.bronze["markets"].replace(history_to_bronze(history_df, MARKETS))
    count_rows = bronze.rows_per_date
    scanned_files = []
    monkeypatch.setattr(
        bronze,
        "rows_per_date",
        lambda df, by: scanned_files.extend(df.inputFiles()) or count_rows(df, by),
    )
    new_payloads = [
        payload(1, "03-02 09:00", [{"id": "b"}]),
        payload(2, "03-03 09:00", []),
    ]
    reload_markets(lake, make_input_df(spark, "market_payloads", new_payloads))
    assert [file.split("/")[-2] for file in scanned_files] == [
        "ingestion_date=2024-03-02"
    ]


@pytest.mark.parametrize("feed", [MARKETS, TICKERS], ids=lambda feed: feed.name)
def test_backfill_parses_each_line_once(lake, tmp_path, written_plans, feed):
    (tmp_path / "archive/ingestion_date=2024-03-01").mkdir(parents=True)
    (tmp_path / "archive/ingestion_date=2024-03-01/lines.json").write_text(
        '{"record_id": 1, "symbol": "AUSDT"}'
    )
    assert backfill_archive(lake, feed, f"{tmp_path}/archive").rows == 1
    assert written_plans[lake.bronze[feed.name].path].count("from_json(") == 1


@pytest.mark.parametrize("name", ["source_freshness", "listing_churn_daily"])
def test_calendar_uses_materialized_aggregate_without_rescanning_source(plan, name):
    assert "_records.parquet" not in plan(name)


def test_load_prices_runs_in_single_stage(spark, lake):
    history_df = make_input_df(
        spark, "market_records", [listing(1, "a", "03-01 00:00")]
    )
    lake.bronze["markets"].replace(history_to_bronze(history_df, MARKETS))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup("cleaning", "")
    try:
        load_prices(lake)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("cleaning")
    ] == [1]


def test_price_is_parsed_once(plan):
    assert plan("price_candles").count("RLIKE") == 1

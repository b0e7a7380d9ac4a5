"""Registry of the jobs and live tables that can be started by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinassay.analytics import (
    coins,
    currencies,
    discrepancies,
    estimates,
    exchange,
    market,
    pairs,
)
from coinassay.models import anomalies, forecasts, movement, profiles
from coinassay.plans import (
    bronze,
    daily,
    dashboard,
    drills,
    gold,
    lineage,
    silver,
    validation,
)
from coinassay.quality import cleaning, payloads, plausibility, symbols
from coinassay.streaming import cross_check, listings, tickers
from coinassay.streaming.live import LiveTable

# A job takes a SparkSession and a data directory. Any tables it writes go to the shared directory.
Job = Callable[[SparkSession, str], DataFrame]

_JOBS: tuple[Job, ...] = (
    bronze.bronze_markets_ingest,
    bronze.bronze_tickers_ingest,
    bronze.bronze_global_ingest,
    bronze.bronze_stage_run,
    bronze.watched_pairs_ingest,
    silver.silver_prices,
    silver.silver_tickers,
    silver.silver_unified,
    silver.silver_stage_run,
    silver.unified_history_backfill,
    gold.gold_top_coins,
    gold.gold_market_sentiment,
    gold.gold_volatility_ranking,
    validation.gold_validation_gate,
    daily.daily_run_end_to_end,
    drills.gold_stage_run,
    drills.daily_run_restart,
    drills.bronze_partition_overwrite,
    drills.silver_incremental_load,
    drills.sentiment_history_append,
    drills.latest_prices_upsert,
    drills.coin_identity_history,
    lineage.gold_row_lineage,
    dashboard.dashboard_kpi_tiles,
    dashboard.dashboard_top_coins_table,
    dashboard.dashboard_cap_shares,
    dashboard.dashboard_volatility_bars,
    dashboard.dashboard_volume_scatter,
    market.market_universe_daily,
    market.most_volatile_coin_daily,
    market.market_breadth_daily,
    market.top_coins_rank_moves,
    market.top_movers_daily,
    market.cap_tier_sentiment,
    market.market_concentration_daily,
    market.volume_change_correlation,
    market.cap_weighted_index,
    market.listing_churn_daily,
    currencies.listing_in_currencies,
    discrepancies.exchange_volume_share,
    discrepancies.price_discrepancy_flags,
    discrepancies.nearest_quote_comparison,
    discrepancies.discrepancy_episodes,
    payloads.payload_quarantine,
    payloads.feed_run_completeness,
    payloads.listing_request_check,
    payloads.payload_schema_drift,
    payloads.global_raw_reprocess,
    cleaning.cleaning_audit,
    cleaning.silver_quality_checks,
    cleaning.source_freshness,
    cleaning.landing_delay_profile,
    cleaning.sentiment_restatements,
    symbols.symbol_collisions,
    symbols.ticker_key_conflicts,
    symbols.symbol_match_coverage,
    symbols.coin_alias_groups,
    symbols.ticker_coin_resolution,
    plausibility.global_total_reconciliation,
    plausibility.frozen_price_runs,
    plausibility.reported_change_audit,
    pairs.price_candles,
    pairs.time_weighted_price,
    pairs.max_drawdown,
    coins.daily_price_gap_fill,
    coins.rolling_price_stats,
    coins.all_time_high_breaks,
    coins.volume_spikes,
    coins.market_beta,
    coins.top_coin_correlations,
    coins.smoothed_price_trend,
    exchange.cross_rate_arbitrage,
    exchange.usdt_conversion_routes,
    exchange.arbitrage_cycle_search,
    tickers.stream_payload_ingest,
    tickers.stream_sliding_volatility,
    tickers.stream_price_jump_alerts,
    tickers.stream_feed_sessions,
    listings.stream_silver_prices,
    listings.stream_top_coins,
    listings.stream_hourly_sentiment,
    cross_check.stream_source_discrepancy,
    estimates.approx_volatility_quantiles,
    estimates.approx_active_pairs,
    estimates.approx_heavy_pairs,
    movement.approx_similar_coins,
    movement.volume_change_regression,
    movement.market_return_factors,
    forecasts.next_day_direction_model,
    forecasts.volatility_forecast_model,
    profiles.coin_behaviour_clusters,
    anomalies.quote_anomaly_model,
)

JOBS = {job.__name__: job for job in _JOBS}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "prices": listings.LivePrices,
    "top_coins": listings.LiveTopCoins,
    "hourly_sentiment": listings.LiveHourlySentiment,
    "tickers": tickers.LiveTickers,
    "volatility": tickers.LiveVolatility,
    "jump_alerts": tickers.LiveJumpAlerts,
    "feed_sessions": tickers.LiveFeedSessions,
    "discrepancy": cross_check.LiveDiscrepancy,
}

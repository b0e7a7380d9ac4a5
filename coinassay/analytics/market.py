"""Daily market-wide analytics.

Every job starts from the daily closes. The number of coins per date is unbounded, so large dates are
never sorted in a single task; unpartitioned windows only run over one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    ln,
    min_by,
    product,
    struct,
    when,
)

from coinassay.functions.market import volatility_pct
from coinassay.functions.numbers import (
    correlation,
    finite_or_null,
    is_positive,
    zero_if_null,
    percent,
    positive_or_null,
    truncate_to_long,
)
from coinassay.functions.times import utc_date
from coinassay.operators.frames import POLL_ORDER, get_latest_values
from coinassay.operators.ranking import (
    get_top_n_per_group,
    compute_medians,
    with_rank_stats,
    with_top_rank,
)
from coinassay.operators.skew import skew_join
from coinassay.plans.gold import TOP_COINS_LIMIT
from coinassay.records import (
    daily_window,
    get_daily_closes,
    get_next_dates,
    find_hot_symbols,
    get_latest_quotes,
    select_priced_listings,
)
from coinassay.session import materialize
from coinassay.sources.inputs import market_records, ticker_records

UNIVERSE_SIZE = 100
HORIZONS = ("1h", "24h", "7d")


def select_tracked_universe(
    markets: DataFrame, top_n: int = UNIVERSE_SIZE
) -> DataFrame:
    """Select each date's ``top_n`` coins by market cap at their last poll, even if its price is invalid."""
    polls = markets.select(
        utc_date("ingestion_timestamp").alias("date"),
        col("id").alias("coin_id"),
        "symbol",
        finite_or_null("market_cap").alias("market_cap"),
        finite_or_null("current_price").alias("current_price"),
        *POLL_ORDER,
    )
    last_polls = get_latest_values(polls, ["coin_id", "date"])
    top_coins = get_top_n_per_group(
        last_polls, top_n, [desc_nulls_last("market_cap"), "coin_id"], ["date"]
    )
    return top_coins.select(
        "date", "position", "coin_id", "symbol", "market_cap", "current_price"
    )


def find_most_volatile_coins(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Find each date's coin with the widest 24-hour range in its last quote, and count the coins compared."""
    ranges = get_latest_quotes(tickers, "date", "high_24h", "low_24h")
    ranges = ranges.select(
        "symbol", "date", volatility_pct().alias("volatility_pct")
    ).dropna()
    closes = get_daily_closes(markets, "symbol", "name")
    joined = skew_join(
        closes,
        ranges,
        ["symbol", "date"],
        ["coin_id"],
        "inner",
        hot=find_hot_symbols(markets, "date"),
    )
    sort_key = struct(-col("volatility_pct"), "coin_id")
    most_volatile = min_by(
        struct("coin_id", "symbol", "name", "volatility_pct"), sort_key
    )
    per_date = joined.groupBy("date").agg(
        most_volatile.alias("winner"), count("*").alias("coins_compared")
    )
    return per_date.select("date", "winner.*", "coins_compared")


def compute_market_breadth(markets: DataFrame) -> DataFrame:
    """Compute up, down and flat percentages, the median change and the advance-decline line per date and horizon."""
    closes = get_daily_closes(markets, *[f"change_{horizon}" for horizon in HORIZONS])
    change_cols = [
        zero_if_null(f"change_{horizon}").alias(horizon) for horizon in HORIZONS
    ]
    wide_changes, stats = materialize(closes.select("date", "coin_id", *change_cols))
    changes = wide_changes.unpivot(
        ["date", "coin_id"], list(HORIZONS), "horizon", "change"
    )
    change = col("change")
    group_keys = ["date", "horizon"]
    directions = {"up": change > 0, "down": change < 0, "flat": change == 0}
    counts = changes.groupBy(*group_keys).agg(
        count("*").alias("coins"),
        *[
            count_if(condition).alias(direction)
            for direction, condition in directions.items()
        ],
    )
    daily_stats = counts.join(
        compute_medians(changes, "change", ["coin_id"], group_keys, stats["rows"]),
        group_keys,
    )
    cumulative_window = Window.partitionBy("horizon").orderBy("date")
    return daily_stats.select(
        *group_keys,
        "coins",
        *[
            percent(direction, "coins").alias(f"pct_{direction}")
            for direction in directions
        ],
        col("median").alias("median_change_pct"),
        F.sum(col("up") - col("down"))
        .over(cumulative_window)
        .alias("advance_decline_line"),
    )


def compute_rank_changes(markets: DataFrame, top_n: int = TOP_COINS_LIMIT) -> DataFrame:
    """Compare current and previous overall ranks for coins in the ``top_n`` on either date."""
    closes = get_daily_closes(markets, "market_cap")
    caps, stats = materialize(
        closes.select(
            "date", "coin_id", truncate_to_long("market_cap").alias("cap")
        ).dropna()
    )
    top_coin_ids = with_top_rank(caps, "cap", top_n, ["date"]).select("coin_id")
    ranked = (
        with_rank_stats(
            caps, "cap", ["coin_id"], ["date"], size=stats["rows"], needed=top_coin_ids
        )
        .join(top_coin_ids, "coin_id", "left_semi")
        .join(broadcast(get_next_dates(caps)), "date")
    )
    # Emit each rank twice: for its own date, and as the previous rank for the next date.
    rank = (col("ahead") + 1).cast("int")
    null_rank = lit(None).cast("int")
    entries = array(
        struct("date", rank.alias("rank"), null_rank.alias("previous_rank")),
        struct(
            col("next_date").alias("date"),
            null_rank.alias("rank"),
            rank.alias("previous_rank"),
        ),
    )
    rank_pairs = (
        ranked.select("coin_id", inline(entries))
        .filter(isnotnull("date"))
        .groupBy("date", "coin_id")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
    )
    is_top_n, was_top_n = (
        coalesce(col(name) <= top_n, lit(False)) for name in ("rank", "previous_rank")
    )
    move = (
        when(~was_top_n, "entered")
        .when(~is_top_n, "left")
        .when(col("rank") < col("previous_rank"), "up")
        .when(col("rank") > col("previous_rank"), "down")
        .otherwise("same")
    )
    return rank_pairs.filter(is_top_n | was_top_n).withColumn("move", move)


def find_top_movers(markets: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each date's ``top_n`` gainers and ``top_n`` losers by 24-hour price change."""
    change = col("change_24h")
    movers = get_daily_closes(markets, "symbol", "change_24h").filter(change != 0)
    labelled = movers.withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    top_movers = get_top_n_per_group(
        labelled, top_n, [F.abs(change).desc(), "coin_id"], ["date", "side"]
    )
    return top_movers.select(
        "date",
        "side",
        "position",
        "coin_id",
        "symbol",
        "price_usd",
        change.alias("change_24h_pct"),
    )


def aggregate_sentiment_by_tier(markets: DataFrame) -> DataFrame:
    """Aggregate market cap and sentiment by date and market cap tier. The ``all`` tier is a rollup of the others."""
    metric_cols = positive_or_null("market_cap").alias("cap"), zero_if_null(
        "change_24h"
    ).alias("change")
    closes, _ = materialize(
        get_daily_closes(markets, "market_cap", "change_24h").select(
            "date", *metric_cols
        )
    )
    tier = (
        when(isnull("cap"), "no_cap")
        .when(col("rank") <= TOP_COINS_LIMIT, "top_20")
        .when(col("rank") <= UNIVERSE_SIZE, "top_100")
        .otherwise("rest")
    )
    aggregations = {
        "coins": count("*"),
        "risers": count_if(col("change") > 0),
        "cap": F.sum("cap"),
        "change": F.sum("change"),
        "weighted_change": F.sum(col("change") * col("cap")),
    }
    tiers = (
        with_top_rank(closes, "cap", UNIVERSE_SIZE, ["date"], "left")
        .groupBy("date", tier.alias("tier"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    with_totals = (
        tiers.withColumn("tier", explode(array("tier", lit("all"))))
        .groupBy("date", "tier")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )
    total_market_cap = F.max(when(col("tier") == "all", col("cap"))).over(
        Window.partitionBy("date")
    )
    return with_totals.select(
        "date",
        "tier",
        "coins",
        col("cap").alias("market_cap_usd"),
        percent("cap", total_market_cap).alias("cap_share_pct"),
        percent("risers", "coins").alias("pct_coins_up"),
        (col("change") / col("coins")).alias("avg_change_pct"),
        (col("weighted_change") / col("cap")).alias("weighted_change_pct"),
    )


def compute_market_concentration(markets: DataFrame) -> DataFrame:
    """Compute daily top-1 and top-10 shares, the Herfindahl index and the coin count covering 90% of market cap.

    Only the largest coins and those near the 90% threshold need to be sorted.
    """
    closes = get_daily_closes(markets, "market_cap").filter(is_positive("market_cap"))
    caps, stats = materialize(closes.select("date", "coin_id", "market_cap"))
    cap = col("market_cap")
    tie_count = col("ties")
    preceding_count = col("ahead")
    # The tolerance lets nine of ten equal shares reach 90% despite floating-point error in the sums.
    remaining_cap = col("total_sum") * (0.9 - 1e-12) - col("ahead_sum")
    needs_ranking = (preceding_count < 10) | remaining_cap.between(
        0, col("ties_sum") * (1 + 1e-9)
    )
    # Coins tied on market cap share the remaining top-10 positions equally.
    top_ten_weight = (
        greatest(least(tie_count, 10 - preceding_count), lit(0)) / tie_count
    )
    coins_needed = when(
        remaining_cap > 0, preceding_count + ceil(least(remaining_cap / cap, tie_count))
    )
    daily_stats = (
        with_rank_stats(
            caps,
            "market_cap",
            ["coin_id"],
            ["date"],
            size=stats["rows"],
            wanted=needs_ranking,
        )
        .groupBy("date")
        .agg(
            F.max("total_sum").alias("total_sum"),
            F.sum(cap * top_ten_weight).alias("ten_largest"),
            F.max(coins_needed).alias("coins_needed"),
        )
    )
    # The daily stats have one row per date, so they are small enough to broadcast.
    return (
        caps.join(broadcast(daily_stats), "date")
        .groupBy("date")
        .agg(
            count("*").alias("coins"),
            F.max(percent(cap, "total_sum")).alias("largest_share_pct"),
            F.max(percent("ten_largest", "total_sum")).alias("ten_largest_share_pct"),
            F.sum((cap / col("total_sum")) ** 2).alias("herfindahl"),
            F.max("coins_needed").alias("coins_for_90_pct"),
        )
    )


def compute_volume_move_correlations(markets: DataFrame) -> DataFrame:
    """Compute daily Pearson (log volume) and Spearman correlations between volume and absolute price change."""
    closes = get_daily_closes(markets, "total_volume", "change_24h").filter(
        is_positive("total_volume")
    )
    measures = {
        "volume": col("total_volume"),
        "move": F.abs(zero_if_null("change_24h")),
    }
    coins, stats = materialize(
        closes.withColumns(measures).select("date", "coin_id", *measures)
    )
    mean_rank = col("ahead") + (col("ties") + 1) / 2
    for name in measures:
        ranked = with_rank_stats(coins, name, ["coin_id"], ["date"], size=stats["rows"])
        coins = ranked.select(*coins.columns, mean_rank.alias(f"{name}_rank"))
    return coins.groupBy("date").agg(
        count("*").alias("coins"),
        correlation(ln("volume"), "move").alias("pearson"),
        correlation("volume_rank", "move_rank").alias("spearman"),
    )


def compute_price_index(markets: DataFrame, top_n: int = TOP_COINS_LIMIT) -> DataFrame:
    """Compute a cap-weighted index of the ``top_n`` coins, with base value 100, rebalanced at every close."""
    closes, _ = materialize(get_daily_closes(markets, "market_cap"))
    calendar = get_next_dates(closes)
    holdings = (
        with_top_rank(
            closes.filter(is_positive("market_cap")), "market_cap", top_n, ["date"]
        )
        .join(broadcast(calendar), "date")
        .select(
            "coin_id",
            col("next_date").alias("date"),
            col("market_cap").alias("weight"),
            col("price_usd").alias("bought_at"),
        )
    )
    growth = F.sum(col("weight") * (col("price_usd") / col("bought_at"))) / F.sum(
        "weight"
    )
    constituents = closes.join(holdings, ["coin_id", "date"])
    daily_growth = constituents.groupBy("date").agg(
        count("*").alias("members"), growth.alias("growth")
    )
    return (
        calendar.select("date")
        .join(daily_growth, "date", "left")
        .fillna({"members": 0, "growth": 1.0})
        .withColumn("index_level", product("growth").over(Window.orderBy("date")) * 100)
    )


def compute_listing_churn(markets: DataFrame) -> DataFrame:
    """Count listed, new, returning and dropped coins per date.

    Only dates with closes are compared, so a full-day feed outage does not count as churn.
    """
    closes, _ = materialize(
        select_priced_listings(markets, "date").select("coin_id", "date").distinct()
    )
    with_next_date = closes.join(broadcast(get_next_dates(closes)), "date")
    is_new = isnull(lag("date").over(daily_window()))
    is_returning = coalesce(
        lag("next_date").over(daily_window()) != col("date"), lit(False)
    )
    is_dropped = ~lead("date").over(daily_window()).eqNullSafe(col("next_date"))
    daily_counts = (
        with_next_date.select(
            "date",
            is_new.alias("is_new"),
            is_returning.alias("is_back"),
            is_dropped.alias("is_gone"),
        )
        .groupBy("date")
        .agg(
            count("*").alias("coins"),
            count_if("is_new").alias("new_coins"),
            count_if("is_back").alias("returned_coins"),
            count_if("is_gone").alias("dropped_coins"),
        )
    )
    return daily_counts.withColumn(
        "dropped_coins", lag("dropped_coins", default=0).over(Window.orderBy("date"))
    )


def market_universe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 largest coins before cleaning, equivalent to the listing's first page."""
    return select_tracked_universe(market_records(spark, data_dir))


def most_volatile_coin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin with the widest 24-hour range on the exchange for each day."""
    return find_most_volatile_coins(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of rising, falling and flat coins over three horizons, with the exact median change."""
    return compute_market_breadth(market_records(spark, data_dir))


def top_coins_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-20 entries, exits and rank changes since the previous ranked date."""
    return compute_rank_changes(market_records(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 gainers and top 10 losers."""
    return find_top_movers(market_records(spark, data_dir))


def cap_tier_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment for the top 20, the rest of the top 100, all other coins and the whole market."""
    return aggregate_sentiment_by_tier(market_records(spark, data_dir))


def market_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest coins' share of each day's market cap and the number of coins that make up 90% of it."""
    return compute_market_concentration(market_records(spark, data_dir))


def volume_change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily Pearson and Spearman correlations between trading volume and absolute price change."""
    return compute_volume_move_correlations(market_records(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cap-weighted index of the top 20 coins, with base value 100, rebalanced at every close."""
    return compute_price_index(market_records(spark, data_dir))


def listing_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, returning and dropped coins, which change market totals without any trading."""
    return compute_listing_churn(market_records(spark, data_dir))

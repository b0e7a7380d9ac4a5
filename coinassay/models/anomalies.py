"""Anomaly detection that distinguishes data errors from real price moves.

Each poll has up to three reference prices (``witness`` in the schema): the previous poll, the next poll,
and the other source in the same hour. A real move persists or appears in the other source, so at least
one reference confirms it, whereas an error deviates from all of them. The model learns a baseline distance
per source, reference type and time gap. A poll's score is its minimum baseline-normalised distance to
any reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    log,
    max_by,
    percentile_approx,
    struct,
    when,
)

from coinassay.functions.numbers import zero_if_null
from coinassay.functions.times import MICROS_PER_MINUTE, micros_between, utc_hour
from coinassay.operators.frames import POLL_ORDER
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.operators.timeline import (
    Timeline,
    first_non_null_after,
    last_non_null_before,
)
from coinassay.records import select_priced_listings, select_quotes
from coinassay.session import materialize, new_scratch_path
from coinassay.sources.inputs import market_records, ticker_records

PRICE_REFERENCES = ("previous", "next", "other_source")
POLL_COLUMNS = ("feed", "record_id", "series", "ingestion_timestamp", "price")
MODEL_SCHEMA = (
    "feed string, witness string, gap int, usual_distance double, examples bigint"
)

# Quantile used as the baseline distance. It is robust to errors and to symbols shared by unrelated coins.
BASELINE_QUANTILE = 0.75
# Without this floor, the smallest tick in a pegged or frozen price would look anomalous.
MIN_BASELINE_DISTANCE = 0.002
ERROR_SCORE_THRESHOLD = 8.0


def compute_reference_distances(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the priced polls from both sources, with distance and time gap columns for each reference.

    ``<reference>_distance`` is the absolute difference between the two log prices. ``<reference>_gap``
    is the time between the two polls in minutes, bucketed on a base-4 log scale.
    """
    market_polls = select_priced_listings(markets, "symbol", "market_cap").select(
        lit("markets").alias("feed"),
        col("coin_id").alias("series"),
        "symbol",
        *POLL_ORDER,
        col("price_usd").alias("price"),
        "market_cap",
    )
    ticker_polls = select_quotes(tickers).select(
        lit("tickers"), "symbol", "symbol", *POLL_ORDER, "exchange_price_usd", lit(None)
    )
    polls = market_polls.union(ticker_polls)
    poll = struct("ingestion_timestamp", "price")
    hour_column = {"hour_start": utc_hour("ingestion_timestamp")}
    timeline = Timeline.of(polls, ["series", "feed"]).without_copies()
    with_neighbours = timeline.with_running(
        previous=last_non_null_before(poll), next=first_non_null_after(poll)
    ).withColumns(hour_column)

    join_keys = ["symbol", "hour_start", "feed"]
    # When coins share a symbol, assume the exchange trades the one with the largest market cap.
    other_source_prices = (
        polls.filter(isnotnull("symbol"))
        .withColumns(
            {
                "feed": when(col("feed") == "markets", "tickers").otherwise("markets"),
                **hour_column,
            }
        )
        .groupBy(*join_keys)
        .agg(max_by(poll, struct("market_cap", *POLL_ORDER)).alias("other_source"))
    )
    hot_keys = detect_hot_keys(polls.withColumns(hour_column), join_keys)
    features = []
    for reference in PRICE_REFERENCES:
        minutes = (
            F.abs(
                micros_between(
                    "ingestion_timestamp", f"{reference}.ingestion_timestamp"
                )
            )
            / MICROS_PER_MINUTE
        )
        features += [
            log(4.0, minutes + 1).cast("int").alias(f"{reference}_gap"),
            F.abs(ln("price") - ln(f"{reference}.price")).alias(
                f"{reference}_distance"
            ),
        ]
    return skew_join(
        with_neighbours, other_source_prices, join_keys, ["record_id"], hot=hot_keys
    ).select(*POLL_COLUMNS, *features)


def fit_baseline_distances(polls: DataFrame, model_path: str) -> None:
    """Fit and save the model. Time gaps are bucketed by powers of four, so it has at most a few dozen rows."""
    distances = polls.select(
        "feed", inline(array(*map(_build_reference_struct, PRICE_REFERENCES)))
    ).filter(isnotnull("gap"))
    baseline = greatest(
        percentile_approx("distance", BASELINE_QUANTILE), lit(MIN_BASELINE_DISTANCE)
    )
    grouped = distances.groupBy("feed", "witness", "gap")
    grouped.agg(
        baseline.alias("usual_distance"), count("*").alias("examples")
    ).write.parquet(model_path)


def _build_reference_struct(witness: str) -> Column:
    fields = [col(f"{witness}_{name}").alias(name) for name in ("gap", "distance")]
    return struct(lit(witness).alias("witness"), *fields)


def score_polls(
    polls: DataFrame, model_path: str, error_threshold: float = ERROR_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_error``. Errors need two references, as with one either poll could be wrong."""
    model = polls.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path).collect()

    def normalise_distance(witness: str) -> Column:
        gap = col(f"{witness}_gap")
        baseline = when(gap.isNull(), lit(None).cast("double"))
        for row in model:
            if row.witness == witness:
                baseline = baseline.when(
                    (gap == row.gap) & (col("feed") == row.feed), row.usual_distance
                )
        return col(f"{witness}_distance") / baseline

    reference_count = sum(
        isnotnull(reference).cast("int") for reference in PRICE_REFERENCES
    )
    return (
        polls.select(
            *POLL_COLUMNS,
            *[
                normalise_distance(reference).alias(reference)
                for reference in PRICE_REFERENCES
            ],
        )
        .withColumns(
            {
                "witnesses": reference_count,
                "anomaly_score": zero_if_null(least(*PRICE_REFERENCES)),
            }
        )
        .withColumn(
            "is_error",
            (col("witnesses") > 1) & (col("anomaly_score") > error_threshold),
        )
        .drop(*PRICE_REFERENCES)
    )


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every priced poll from both sources and flag likely data errors."""
    polls, _ = materialize(
        compute_reference_distances(
            market_records(spark, data_dir), ticker_records(spark, data_dir)
        )
    )
    model_path = new_scratch_path(spark, "anomaly-model")
    fit_baseline_distances(polls, model_path)
    return score_polls(polls, model_path)

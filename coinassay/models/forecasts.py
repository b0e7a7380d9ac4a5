"""Next-day forecast models, trained on historical data and evaluated on the last week.

Features use only data from the row's date or earlier, which prevents look-ahead bias. Each model is
saved and reloaded for scoring, so evaluation runs on the same artifact that would be deployed.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    datediff,
    expm1,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    ln,
    log1p,
    tanh,
    unix_date,
    when,
)

from coinassay.functions.market import pct_change
from coinassay.functions.numbers import finite_or_null, zero_if_null
from coinassay.operators.frames import with_pushdown_barrier, get_latest_values
from coinassay.records import daily_window, get_daily_closes, select_quotes
from coinassay.session import materialize, new_scratch_path
from coinassay.sources.inputs import market_records, ticker_records
from coinassay.storage import files

log = logging.getLogger(__name__)

TEST_DAYS = 7
# Floating-point sums depend on task completion order; rounding to this precision makes reruns reproducible.
DECIMALS = 6
# Typical percentage change per period. Larger changes saturate under tanh, so outliers cannot dominate the fit.
CHANGE_SCALES = {"change_1h": 2.0, "change_24h": 10.0, "change_7d": 25.0}

IS_TRAIN = "split = 'train'"


class NoModel(RuntimeError):
    """Raised when a folder contains no trained model."""


def require_model(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, f"{folder}/model"):
        raise NoModel(
            f"{folder} has no model: fitting one takes examples on more than {TEST_DAYS} dates"
        )


def _next_day_value(column: str, key: str) -> Column:
    return when(
        datediff(lead("date").over(daily_window(key)), "date") == 1,
        lead(column).over(daily_window(key)),
    )


def _with_train_test_split(examples: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the examples and hold out the latest dates; also return whether any training data remains."""
    examples, stats = materialize(examples, days=collect_set(unix_date("date")))
    split = when(
        unix_date("date").isin(sorted(stats["days"])[-TEST_DAYS:]), "test"
    ).otherwise("train")
    return examples.withColumn("split", split), len(stats["days"]) > TEST_DAYS


def _save_evaluation(scored: DataFrame, folder: str, **metrics: Column) -> None:
    """Log the evaluation metrics per split and save them alongside the model."""
    metrics_df = scored.groupBy("split").agg(
        count("*").alias("rows"), *[m.alias(name) for name, m in metrics.items()]
    )
    report = {
        row.split: {name: row[name] for name in ("rows", *metrics)}
        for row in metrics_df.collect()
    }
    files.write_text(
        scored.sparkSession,
        f"{folder}/evaluation.json",
        json.dumps(report, indent=2, sort_keys=True),
    )
    log.info("Evaluation of %s: %s", folder, report)


def read_evaluation(spark: SparkSession, folder: str) -> dict[str, dict[str, float]]:
    """Read the per-split evaluation metrics saved when the model was trained."""
    return json.loads(files.read_text(spark, f"{folder}/evaluation.json"))


def build_direction_features(markets: DataFrame) -> DataFrame:
    """Build momentum ``features`` for each daily close, with a ``went_up`` label where the next day is known."""
    momentum = [
        tanh(zero_if_null(name) / scale) for name, scale in CHANGE_SCALES.items()
    ]
    return get_daily_closes(markets, *CHANGE_SCALES).select(
        "coin_id",
        "date",
        array_to_vector(array(*momentum)).alias("features"),
        (_next_day_value("change_24h", "coin_id") > 0).alias("went_up"),
    )


def score_direction(df: DataFrame, folder: str) -> DataFrame:
    """Add ``probability_up``, strictly between 0 and 1, using the model saved in ``folder``."""
    probability = F.round(vector_to_array("probability")[1], DECIMALS)
    clipped = greatest(
        least(probability, lit(1 - 10.0**-DECIMALS)), lit(10.0**-DECIMALS)
    )
    model = LogisticRegressionModel.load(f"{folder}/model")
    return model.transform(df).select(*df.columns, clipped.alias("probability_up"))


def train_direction(markets: DataFrame, folder: str) -> DataFrame:
    """Train, save and evaluate the model, returning its predictions. Predict 0.5 given a week of examples or less."""
    examples, can_train = _with_train_test_split(
        build_direction_features(markets).filter(isnotnull("went_up"))
    )
    scored = examples.withColumn("probability_up", lit(0.5))
    up_rate = 0.5
    if can_train:
        train_df = examples.filter(IS_TRAIN).withColumn(
            "label", col("went_up").cast("double")
        )
        LogisticRegression(family="binomial", regParam=0.01, maxIter=50).fit(
            train_df
        ).save(f"{folder}/model")
        scored = score_direction(examples, folder)
        up_rate = train_df.agg(avg("label")).first()[0]

    def log_loss(probability: Column) -> Column:
        return avg(-ln(when(col("went_up"), probability).otherwise(1 - probability)))

    _save_evaluation(
        scored,
        folder,
        log_loss=log_loss(col("probability_up")),
        constant_log_loss=log_loss(lit(up_rate)),
    )
    return scored.select("coin_id", "date", "split", "went_up", "probability_up")


def build_volatility_features(tickers: DataFrame) -> DataFrame:
    """Return each pair's daily range, its moving averages as ``features``, and the next day's range where known.

    The model works in log space, where ranges are roughly symmetric: least squares then approximates
    the median, which minimizes absolute error.
    """
    quotes = with_pushdown_barrier(
        select_quotes(tickers, "date", "high_24h", "low_24h").drop("exchange_price_usd")
    )
    valid_quotes = quotes.filter(
        (col("high_24h") >= col("low_24h")) & (col("low_24h") > 0)
    )
    daily_df = get_latest_values(valid_quotes, ["symbol", "date"]).withColumn(
        "volatility_pct", pct_change("low_24h", "high_24h")
    )
    log_range = log1p(finite_or_null("volatility_pct"))
    moving_avgs = [
        zero_if_null(
            avg(log_range).over(daily_window("symbol").rangeBetween(1 - days, 0))
        )
        for days in (1, 3, 10, 60)
    ]
    return daily_df.select(
        "symbol",
        "date",
        "volatility_pct",
        _next_day_value("volatility_pct", "symbol").alias("next_volatility_pct"),
        array_to_vector(array(*moving_avgs)).alias("features"),
    )


def score_volatility(df: DataFrame, folder: str) -> DataFrame:
    """Add a finite, non-negative ``forecast_pct`` using the model saved in ``folder``."""
    forecast = F.round(
        greatest(finite_or_null(expm1("prediction")), lit(0.0)), DECIMALS
    )
    model = LinearRegressionModel.load(f"{folder}/model")
    return model.transform(df).select(*df.columns, forecast.alias("forecast_pct"))


def train_volatility(tickers: DataFrame, folder: str) -> DataFrame:
    """Train, save and evaluate the model, returning its predictions. Repeat the day's range given a week of examples or less."""
    examples, can_train = _with_train_test_split(
        build_volatility_features(tickers).filter(isnotnull("next_volatility_pct"))
    )
    scored = examples.withColumn(
        "forecast_pct", zero_if_null(finite_or_null("volatility_pct"))
    )
    if can_train:
        label = log1p(finite_or_null("next_volatility_pct"))
        train_df = (
            examples.filter(IS_TRAIN).withColumn("label", label).dropna(subset="label")
        )
        LinearRegression(solver="normal", regParam=0.001).fit(train_df).save(
            f"{folder}/model"
        )
        scored = score_volatility(examples, folder)

    def mae(forecast_col: str) -> Column:
        return avg(F.abs(col("next_volatility_pct") - col(forecast_col)))

    _save_evaluation(
        scored,
        folder,
        mean_absolute_error=mae("forecast_pct"),
        repeat_error=mae("volatility_pct"),
    )
    return scored.select(
        "symbol",
        "date",
        "split",
        "volatility_pct",
        "next_volatility_pct",
        "forecast_pct",
    )


def _filter_latest_day(df: DataFrame) -> DataFrame:
    return df.filter(col("date") == df.agg(F.max("date")).scalar())


def forecast_direction(markets: DataFrame, folder: str) -> DataFrame:
    """Predict the probability of a next-day price increase for each coin on the latest date."""
    return score_direction(
        _filter_latest_day(build_direction_features(markets)), folder
    ).select("coin_id", "date", "probability_up")


def forecast_volatility(tickers: DataFrame, folder: str) -> DataFrame:
    """Predict the next-day price range for each pair on the latest date."""
    return score_volatility(
        _filter_latest_day(build_volatility_features(tickers)), folder
    ).select("symbol", "date", "forecast_pct")


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each coin's probability of a next-day price increase using logistic regression on momentum."""
    return train_direction(
        market_records(spark, data_dir), new_scratch_path(spark, "direction-model")
    )


def volatility_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's next-day 24-hour range using linear regression on moving averages of its range."""
    return train_volatility(
        ticker_records(spark, data_dir), new_scratch_path(spark, "volatility-model")
    )

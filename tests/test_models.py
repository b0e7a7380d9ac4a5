"""Tests that validate the models against exact linear algebra results, baselines and held-out data."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from coinassay.models.anomalies import (
    fit_baseline_distances,
    score_polls,
    compute_reference_distances,
)
from coinassay.models.forecasts import (
    read_evaluation,
    train_direction,
    train_volatility,
)
from coinassay.models.movement import (
    fit_move_size,
    compute_return_factors,
    find_similar_coins,
)
from coinassay.models.profiles import FEATURE_COLUMNS, cluster_coins, coin_traits
from coinassay.sources.inputs import market_records, ticker_records
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_input_df,
    listing,
    records,
    sample_data_dir,
    run_named_sql,
    ticker,
    to_sorted_tuples,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request):
    return sample_data_dir(request.param)


def build_change_matrix(data_dir):
    closes_pdf = run_named_sql(data_dir, "closes").to_pandas()
    return closes_pdf.pivot(
        index="coin_id", columns="date", values="change_24h"
    ).fillna(0)


def make_changes_df(spark, changes: dict[str, list[float | None]], **overrides):
    observations = [
        (coin, day, change)
        for coin, series in changes.items()
        for day, change in enumerate(series, start=1)
    ]
    rows = [
        listing(
            record_id,
            coin,
            f"03-{day:02} 00:00",
            price_change_percentage_24h=change,
            **overrides,
        )
        for record_id, (coin, day, change) in enumerate(observations)
    ]
    return make_input_df(spark, "market_records", rows)


def test_return_factors_match_svd(spark, data_dir):
    matrix = build_change_matrix(data_dir)
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    actual = compute_return_factors(market_records(spark, data_dir)).toPandas()
    loadings = actual.pivot(index="factor", columns="date", values="loading").to_numpy()
    expected = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:3]
    ]
    np.testing.assert_allclose(loadings, expected, atol=1e-8)
    np.testing.assert_allclose(
        actual.groupby("factor").explained_share.max(),
        (singular_values**2 / sum(singular_values**2))[:3],
    )


def test_zero_variance_factors_are_dropped(spark):
    factors_df = compute_return_factors(
        make_changes_df(
            spark, {"a": [1, -1, None], "b": [-1, 1, math.nan], "c": [3, -3, 0]}
        )
    )
    loadings = [row["loading"] for row in records(factors_df)]
    assert loadings == pytest.approx([math.sqrt(0.5), -math.sqrt(0.5), 0])
    assert compute_return_factors(
        make_changes_df(spark, {coin: [0.1, 0, 0, 0, 0.7] for coin in "abcdefg"})
    ).isEmpty()


def test_similar_coins_approximate_exact_nearest_neighbours(spark, data_dir):
    matrix = build_change_matrix(data_dir)
    active_pdf = matrix[(matrix != 0).sum(axis=1) >= 14]
    unit_vectors = active_pdf.div(np.linalg.norm(active_pdf, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    actual = (
        find_similar_coins(market_records(spark, data_dir))
        .toPandas()
        .sort_values(["coin_id", "position"])
    )
    assert actual.groupby(
        "coin_id"
    ).similar_coin_id.nunique().to_dict() == dict.fromkeys(active_pdf.index, 5)
    assert actual.groupby("coin_id").similarity.is_monotonic_decreasing.all()
    expected = [
        cosines.at[coin, neighbour]
        for coin, neighbour in zip(actual.coin_id, actual.similar_coin_id)
    ]
    np.testing.assert_allclose(actual.similarity, expected, atol=1e-9)
    assert actual.similarity.mean() >= np.sort(cosines)[:, -5:].mean() - 0.03


def test_regression_returns_nulls_for_collinear_features(spark):
    samples = [(3.0, 1.0), (30.0, 2.0), (7.0, 4.0), (11.0, 3.0)]
    rows = [
        listing(
            n,
            f"c{n}",
            "03-01 00:00",
            market_cap=cap,
            total_volume=cap * 0.3,
            price_change_percentage_24h=change,
        )
        for n, (cap, change) in enumerate(samples)
    ]
    assert to_sorted_tuples(
        fit_move_size(make_input_df(spark, "market_records", rows))
    ) == [(4, None, None, None, None)]


def test_clusters_are_compact_deterministic_and_persisted(spark, data_dir, tmp_path):
    markets_df = market_records(spark, data_dir)
    clustered_df = cluster_coins(coin_traits(markets_df), f"{tmp_path}/centres")
    coins_pdf = clustered_df.toPandas()
    points = (
        (coins_pdf[list(FEATURE_COLUMNS)] - coins_pdf[list(FEATURE_COLUMNS)].mean())
        / coins_pdf[list(FEATURE_COLUMNS)].std()
    ).to_numpy()
    centroids = np.array(
        [points[coins_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == coins_pdf.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(coins_pdf)), coins_pdf.cluster].sum()
        <= 0.55 * (points**2).sum()
    )
    stored_centroids = (
        spark.read.parquet(f"{tmp_path}/centres")
        .toPandas()
        .set_index("cluster")
        .sort_index()
    )
    np.testing.assert_allclose(
        stored_centroids,
        coins_pdf.groupby("cluster")[list(FEATURE_COLUMNS)].mean(),
        atol=0.1,
        rtol=0.05,
    )
    assert_same_rows(
        cluster_coins(coin_traits(markets_df.repartition(5)), f"{tmp_path}/again"),
        clustered_df,
    )


def test_fewer_distinct_coins_than_clusters(spark, tmp_path):
    features_df = make_df(
        spark,
        f"coin_id string, {' double, '.join(FEATURE_COLUMNS)} double",
        [(coin, 1, 2, 3) for coin in "abc"],
    )
    assert to_sorted_tuples(
        cluster_coins(features_df, f"{tmp_path}/centres").select("cluster").distinct()
    ) == [(0,)]


def test_direction_model_beats_constant_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    markets_df = market_records(spark, data_dir)
    scored_df = train_direction(markets_df, f"{tmp_path}/a")
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.probability_up.between(0, 1, inclusive="neither").all()
    up_rate = scored_pdf[scored_pdf.split == "train"].went_up.mean()
    report = read_evaluation(spark, f"{tmp_path}/a")
    for split, tolerance in (("train", 0), ("test", 0.02)):
        split_pdf = scored_pdf[scored_pdf.split == split]
        loss, baseline_loss = (
            -np.log(np.where(split_pdf.went_up, p, 1 - p)).mean()
            for p in (split_pdf.probability_up, up_rate)
        )
        assert loss < baseline_loss + tolerance
        assert (
            report[split]["log_loss"],
            report[split]["constant_log_loss"],
        ) == pytest.approx((loss, baseline_loss))

    change = col("price_change_percentage_24h")
    flipped_change = when(
        col("ingestion_timestamp") >= at("03-12 00:00"), -change
    ).otherwise(change)
    rescored_df = train_direction(
        markets_df.withColumn("price_change_percentage_24h", flipped_change),
        f"{tmp_path}/b",
    )
    assert_same_rows(
        rescored_df.where("split = 'train'"), scored_df.where("split = 'train'")
    )


def test_direction_probability_stays_in_bounds_with_only_positive_labels(
    spark, tmp_path
):
    scored_df = train_direction(
        make_changes_df(spark, {"a": [1.0] * 12, "b": [2.0] * 12}), str(tmp_path)
    )
    assert all(0.5 < row["probability_up"] < 1 for row in records(scored_df))


def test_volatility_forecast_beats_naive_baseline(spark, data_dir, tmp_path):
    tickers_df = ticker_records(spark, data_dir)
    scored_df = train_volatility(tickers_df, f"{tmp_path}/a")
    test_pdf = scored_df.where("split = 'test'").toPandas()
    mae, baseline_mae = (
        (test_pdf.next_volatility_pct - test_pdf[name]).abs().mean()
        for name in test_pdf.columns[[5, 3]]
    )
    assert mae <= 0.95 * baseline_mae
    assert read_evaluation(spark, f"{tmp_path}/a")["test"][
        "mean_absolute_error"
    ] == pytest.approx(mae)
    assert_same_rows(
        train_volatility(tickers_df.repartition(5), f"{tmp_path}/b"), scored_df
    )


def simulate_polls(spark, seed):
    """Simulate random-walk prices for both feeds, with persistent level shifts and tenfold errors in single polls."""
    rng = random.Random(seed)
    markets, tickers, injected_errors = [], [], set()
    for coin in range(30):
        price = math.exp(rng.uniform(-5, 5))
        for hour in range(60):
            price *= math.exp(rng.gauss(0, 0.01)) * (
                rng.choice([0.5, 2]) if rng.random() < 0.02 else 1
            )
            timestamp = f"{at('03-01 00:00') + timedelta(hours=hour):%m-%d %H:%M}"
            for feed, rows in (("markets", markets), ("tickers", tickers))[
                : 1 + coin % 2
            ]:
                observed_price = price * math.exp(rng.gauss(0, 0.002))
                if 0 < hour < 59 and rng.random() < 0.02:
                    observed_price *= rng.choice([0.1, 10])
                    injected_errors.add((feed, len(rows)))
                make_row, name = (
                    (listing, f"c{coin}")
                    if feed == "markets"
                    else (ticker, f"C{coin}USDT")
                )
                rows.append(make_row(len(rows), name, timestamp, observed_price))
    markets = make_input_df(spark, "market_records", markets)
    tickers = make_input_df(spark, "ticker_records", tickers)
    return compute_reference_distances(markets, tickers), injected_errors


def test_anomaly_model_distinguishes_errors_from_level_shifts_on_unseen_data(
    spark, tmp_path
):
    train_df, _ = simulate_polls(spark, seed=1)
    fit_baseline_distances(train_df, f"{tmp_path}/model")
    test_df, injected_errors = simulate_polls(spark, seed=2)
    flagged = set(
        to_sorted_tuples(
            score_polls(test_df, f"{tmp_path}/model")
            .where("is_error")
            .select("feed", "record_id")
        )
    )
    assert len(injected_errors) > 30
    assert len(flagged & injected_errors) >= 0.9 * len(injected_errors)
    assert len(flagged & injected_errors) >= 0.9 * len(flagged)

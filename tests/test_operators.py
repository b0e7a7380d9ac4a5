"""Tests that compare the operators with brute-force results, with skew thresholds lowered to force key splitting."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from coinassay.operators import neighbours, skew
from coinassay.operators.components import connected_components
from coinassay.operators.frames import flatten_structs
from coinassay.operators.neighbours import find_nearest_neighbours
from coinassay.operators.ranking import compute_medians, with_rank_stats, with_top_rank
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.operators.timeline import (
    Timeline,
    preceding_count,
    preceding_max,
    first_non_null_after,
    last_non_null_before,
)
from tests.support import assert_same_rows, at, make_df, records, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"key-{rng.randrange(40)}"]) for _ in range(600)]
    return make_df(spark, "id int, key string", enumerate(keys))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("table_rows", [None, 0, 30])
def test_skew_join_matches_plain_join(spark, as_if_large, skewed, how, table_rows):
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", -1), (None, -2), *((f"key-{n}", n) for n in range(28))],
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], ["id"], how, table_rows=table_rows),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("most", [2, 70])
def test_hot_keys_are_most_frequent_keys_above_threshold_including_null(
    as_if_large, monkeypatch, skewed, most
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most)
    hot_keys = detect_hot_keys(skewed, ["key"])
    counts = Counter(row["key"] for row in records(skewed))
    buckets_per_key = dict(
        to_sorted_tuples(
            skewed.filter(hot_keys.include(["key"]))
            .select("key", hot_keys.pieces_of(["key"]))
            .distinct()
        )
    )
    assert buckets_per_key == {
        key: math.ceil(count / 3)
        for key, count in counts.most_common(most)
        if count > 3
    }
    assert min(buckets_per_key["hot"], buckets_per_key[None]) > 50


def test_detects_hot_key_in_highly_compressed_files(spark, tmp_path):
    keys_df = spark.range(2_000_000, numPartitions=2).selectExpr(
        "if(id < 9, 'cold', 'hot') AS key"
    )
    keys_df.write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    assert sum(path.stat().st_size for path in tmp_path.glob("t/*.parquet")) < 100_000
    buckets_per_key = dict(
        to_sorted_tuples(
            df.distinct().select("key", detect_hot_keys(df, ["key"]).pieces_of(["key"]))
        )
    )
    assert buckets_per_key == {"cold": 1, "hot": pytest.approx(20, abs=3)}


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_large, skewed):
    lookup_df = make_df(spark, "key string, value int", [("hot", 1)]).hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_join(skewed, lookup_df, ["key"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        partition_ids = [
            row["task"] for row in records(joined_df) if row["key"] == "hot"
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.fixture
def valued():
    rng = random.Random(2)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e300,
        -1e300,
        None,
        1.0,
        math.nextafter(1.0, 2),
        1.00001,
    ]
    values = [
        rng.choice([rng.choice(edge_cases), round(rng.gauss(0, 3), 1)])
        for _ in range(400)
    ]
    return [(row_id, rng.choice("ab"), value) for row_id, value in enumerate(values)]


def brute_force_rank(rows, group, value):
    return (
        None
        if value is None
        else 1 + sum(g == group and v is not None and v > value for _, g, v in rows)
    )


def test_rank_stats_match_brute_force(spark, as_if_large, valued):
    valued += [(1000, "a", math.inf), (1001, "b", -math.inf)]
    ranked_df = with_rank_stats(
        make_df(spark, "id int, g string, v double", valued), "v", ["id"], ["g"]
    )
    ties = Counter((g, v) for _, g, v in valued)
    expected = {
        i: (brute_force_rank(valued, g, v), ties[g, v])
        for i, g, v in valued
        if v is not None
    }
    assert {
        row["id"]: (row["ahead"] + 1, row["ties"]) for row in records(ranked_df)
    } == expected


def test_top_ranks_keep_ties_at_cutoff(spark, valued):
    top_df = with_top_rank(
        make_df(spark, "id int, g string, v double", valued), "v", 20, ["g"]
    )
    expected = {
        i: rank
        for i, g, v in valued
        if (rank := brute_force_rank(valued, g, v)) and rank <= 20
    }
    assert {row["id"]: row["rank"] for row in records(top_df)} == expected


def test_dense_top_ranks_leave_no_gaps(spark):
    df = make_df(spark, "v bigint", [(9,), (9,), (7,), (5,), (None,)])
    assert to_sorted_tuples(with_top_rank(df, "v", 2, dense=True)) == [
        (7, 2),
        (9, 1),
        (9, 1),
    ]


def test_medians_are_exact(spark, at_any_size, valued):
    valued += [(1000, "even", 1.0), (1001, "even", 4.0), (1002, "single", 2.0)]
    medians_df = compute_medians(
        make_df(spark, "id int, g string, v double", valued), "v", ["id"], ["g"]
    )
    groups = {group for _, group, _ in valued}
    expected = {
        group: statistics.median(
            v for _, g, v in valued if g == group and v is not None
        )
        for group in groups
    }
    assert dict(to_sorted_tuples(medians_df)) == expected


@pytest.fixture
def polls():
    """Some minutes contain many polls for one key, so runs of equal values occur both within and across slices."""
    rng = random.Random(3)
    rows = []
    for record_id in rng.sample(range(10_000), 900):
        timestamp = at("03-01 00:00") + timedelta(seconds=rng.randrange(0, 1500, 20))
        key = rng.choice(["hot", f"key-{rng.randrange(12)}"])
        rows.append(
            (key, timestamp, record_id, rng.choice([1, 1, 1, 1, 1, 2, None, record_id]))
        )
    return rows


POLLS_SCHEMA = "key string, ingestion_timestamp timestamp, record_id bigint, v bigint"


def group_by_key(polls):
    return [
        list(rows)
        for _, rows in itertools.groupby(
            sorted(polls, key=lambda row: row[:3]), lambda row: row[0]
        )
    ]


@pytest.fixture(params=[1000, 100, 3], ids=["whole", "by minute", "within minutes"])
def timeline(request, spark, as_if_large, monkeypatch, polls):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", request.param)
    poll_timeline = Timeline.of(make_df(spark, POLLS_SCHEMA, polls), ["key"])
    assert (bool(poll_timeline.hot), poll_timeline.divides_instants) == (
        request.param < 1000,
        request.param < 100,
    )
    return poll_timeline


def test_hot_key_with_single_timestamp_is_still_split(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 50)
    rows = [
        ("hot", at("03-01 00:00"), record_id * 2**40, 1)
        for record_id in range(-1000, 1000)
    ]
    poll_timeline = Timeline.of(
        make_df(spark, POLLS_SCHEMA, rows + rows[:1] * 1000), ["key"]
    )
    slice_sizes = [
        size
        for (size,) in to_sorted_tuples(
            poll_timeline.rows.select(F.count("*").over(poll_timeline.same_slice))
        )
    ]
    assert len(slice_sizes) == len(rows) and max(slice_sizes) < len(rows) / 5


def test_corrections_keep_latest_record_per_key_and_timestamp(timeline, polls):
    latest_ids = {
        (key, timestamp): record_id
        for key, timestamp, record_id in sorted(row[:3] for row in polls)
    }
    assert sorted(
        row["record_id"] for row in records(timeline.corrected().rows)
    ) == sorted(latest_ids.values())


def test_running_aggregates_span_slice_boundaries(timeline, polls):
    aggregates = {
        "high": preceding_max("v"),
        "last": last_non_null_before("v"),
        "next": first_non_null_after("v"),
        "before": preceding_count(),
    }
    actual = timeline.with_running(**aggregates).select("record_id", *aggregates)
    expected = {
        row[2]: (
            max((v for *_, v in rows[:index] if v is not None), default=None),
            next((v for *_, v in reversed(rows[:index]) if v is not None), None),
            next((v for *_, v in rows[index + 1 :] if v is not None), None),
            index,
        )
        for rows in group_by_key(polls)
        for index, row in enumerate(rows)
    }
    assert {row[0]: row[1:] for row in to_sorted_tuples(actual)} == expected


def test_equal_runs_are_merged_across_slices(spark, timeline, polls):
    runs = [
        (rows, list(run))
        for rows in group_by_key(polls)
        for _, run in itertools.groupby(rows, lambda row: row[3])
    ]
    expected = [
        (run[0][0], run[0][3], run[0][1], run[-1][1], len(run), run[-1] is rows[-1])
        for rows, run in runs
    ]
    schema = "key string, v bigint, first_at timestamp, last_at timestamp, length bigint, is_last boolean"
    assert_same_rows(timeline.equal_runs(["v"]), make_df(spark, schema, expected))


def test_connected_components_on_long_chains_and_star_graphs(spark, at_any_size):
    shuffled_nodes = random.Random(4).sample(range(1000, 1300), 300)
    components = [
        list(range(600)),
        shuffled_nodes,
        list(range(2000, 2100)),
        [3000, 3001],
    ]
    chain_edges = [pair for chain in components[:2] for pair in zip(chain, chain[1:])]
    star_edges = [(2099, leaf) for leaf in range(2000, 2099)]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*chain_edges, *star_edges, (3001, 3000), (3000, 3001), (4000, 4000)],
    )
    expected = {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }
    assert sorted(to_sorted_tuples(connected_components(edges_df))) == sorted(
        expected.items()
    )


def compute_neighbours(spark, vectors):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = make_df(
        spark,
        "id string, vector array<double>",
        [(f"{n:05}", list(v)) for n, v in enumerate(vectors)],
    )
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    return (
        records(find_nearest_neighbours(points_df.repartition(3), 5, tolerance=0.015)),
        cosines,
    )


@pytest.mark.parametrize("copies", [0, 1000])
def test_approximate_neighbours_are_within_tolerance_of_exact_search(spark, copies):
    vectors = np.random.default_rng(5).normal(size=(3000, 24))
    vectors[:copies] = vectors[0]
    actual, cosines = compute_neighbours(spark, vectors)
    assert (
        len({(row["id"], row["neighbour"]) for row in actual})
        == len(actual)
        == 5 * len(vectors)
    )
    similarities = [row["similarity"] for row in actual]
    assert similarities == pytest.approx(
        [cosines[int(row["id"]), int(row["neighbour"])] for row in actual], abs=1e-9
    )
    assert np.mean(similarities) > np.sort(cosines)[:, -5:].mean() - 0.03


def test_neighbour_search_needs_at_most_one_extra_round_for_10x_points(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "LEAF_POINTS", 16)
    round_counts = []
    for size in (300, 3000):
        caplog.clear()
        with caplog.at_level("INFO", neighbours.__name__):
            actual, cosines = compute_neighbours(
                spark, np.random.default_rng(6).normal(size=(size, 12))
            )
        assert (
            np.mean([row["similarity"] for row in actual])
            > np.sort(cosines)[:, -5:].mean() - 0.03
        )
        round_counts.append(
            sum(record.name == neighbours.__name__ for record in caplog.records)
        )
    assert 2 <= round_counts[1] <= round_counts[0] + 1


@pytest.mark.parametrize("size", [1, 2, 6, 7])
def test_neighbour_count_is_capped_by_available_points(spark, size):
    actual, _ = compute_neighbours(
        spark, np.random.default_rng(size).normal(size=(size, 4))
    )
    assert len(actual) == size * min(5, size - 1)
    assert all(row["id"] != row["neighbour"] for row in actual)


def test_flattens_nested_structs_recursively(spark):
    df = make_df(
        spark,
        "a int, b struct<c: int, d: struct<`e.f`: int>>",
        [(1, {"d": {"e.f": 2}}), (3, None)],
    )
    assert records(flatten_structs(df)) == [
        {"a": 1, "b_c": None, "b_d_e.f": 2},
        {"a": 3, "b_c": None, "b_d_e.f": None},
    ]


def test_timeline_deduplication_drops_exact_duplicates_and_keeps_corrections(
    spark, at_any_size
):
    polls = [
        (key, at(f"03-01 12:{n // 2:02}"), n)
        for key, count in (("hot", 40), ("cold", 2))
        for n in range(count)
    ]
    df = make_df(
        spark,
        "key string, ingestion_timestamp timestamp, record_id bigint",
        polls + polls[::3] * 2,
    )
    deduplicated_df = (
        Timeline.of(df, ["key"])
        .without_copies()
        .with_running(before=last_non_null_before("record_id"))
    )
    actual = to_sorted_tuples(deduplicated_df.select("key", "record_id", "before"))
    assert Counter(actual) == Counter(
        (key, n, n - 1 if n else None) for key, _, n in polls
    )


@pytest.mark.parametrize("excess", [0, 1])
def test_skew_join_broadcasts_only_within_byte_threshold(spark, capsys, excess):
    size_bytes = skew.BROADCAST_BYTES + excess
    skew_join(
        spark.range(5),
        spark.range(2),
        ["id"],
        ["id"],
        table_rows=2,
        table_bytes=size_bytes,
    ).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == (not excess)

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coinassay.llm import linkage
from coinassay.llm.blocks import RaggedArray
from coinassay.llm.hamming_join import SignatureLayout, cluster_by_hamming_distance
from coinassay.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_clusters,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import make_df, records, to_sorted_tuples


def brute_force_components(num_nodes, is_linked):
    cluster_ids = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if cluster_ids[left] != cluster_ids[right] and is_linked(left, right):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "layout, radius",
    [(SignatureLayout(), 41), (SignatureLayout(4, 8, 4, chunk_errors=2), 11)],
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, layout, radius):
    rng = np.random.default_rng(1)
    symbols = np.repeat(
        rng.integers(2**layout.bits, size=(60, layout.symbols)), 2, axis=0
    )
    round_robin_positions = (
        np.arange(layout.symbols).reshape(layout.chunks, -1).T.ravel()
    )
    for pair in range(60):
        positions = (
            round_robin_positions if pair < 20 else rng.permutation(layout.symbols)
        )
        symbols[2 * pair, positions[: radius + pair % 2]] ^= 1
    rows = [
        (node, layout.pack(signature).tolist())
        for node, signature in enumerate(symbols)
    ]
    clusters_df = cluster_by_hamming_distance(
        make_df(spark, "node bigint, signature array<bigint>", rows), radius, layout
    )
    assert dict(to_sorted_tuples(clusters_df)) == {
        node: node - node % 2 for node in range(120) if node % 4 < 2
    }


def test_large_buckets_cluster_identically_with_and_without_skew_handling(
    spark, at_any_size
):
    layout = SignatureLayout()
    rng = np.random.default_rng(2)
    symbols = np.tile(rng.integers(2**layout.bits, size=layout.symbols), (80, 1))
    for node, signature in enumerate(symbols):
        signature[rng.permutation(layout.symbols)[:node]] = rng.integers(
            2**layout.bits, size=node
        )
    rows = [
        (node, layout.pack(signature).tolist())
        for node, signature in enumerate(symbols)
    ]
    cluster_ids = brute_force_components(
        len(rows), lambda left, right: (symbols[left] != symbols[right]).sum() <= 41
    )
    clusters_df = cluster_by_hamming_distance(
        make_df(spark, "node bigint, signature array<bigint>", rows), 41, layout
    )
    assert sorted(to_sorted_tuples(clusters_df)) == [
        (node, cluster_id)
        for node, cluster_id in enumerate(cluster_ids)
        if cluster_ids.count(cluster_id) > 1
    ]


def test_rejects_radius_beyond_layout_guarantee(spark):
    with pytest.raises(ValueError, match="cannot guarantee"):
        cluster_by_hamming_distance(spark.range(0), 64)


def test_signature_distances_match_binomial_distribution_assumed_by_radius():
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 189))
        for pair in range(300)
        for start in (0, 15)
    ]
    chunks = RaggedArray.of_lists(
        SimilarityConfig().sign(pa.array(texts)).field("signature")
    ).values
    distances = np.diagonal(SignatureLayout().distances(chunks), 1)[::2]
    assert distances.mean() == pytest.approx(
        128 * 0.15, abs=1
    ) and distances.std() == pytest.approx(4.04, abs=0.6)
    assert SimilarityConfig(0.85).radius == 41


def test_clusters_match_brute_force_when_groups_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK_NODES", 8)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(1, 150), seed, seed % 6) for seed in range(70)
    ]
    texts += [
        apply_random_edits(text, 100 + seed, 1) for seed, text in enumerate(texts[:30])
    ]
    texts += [" ".join(unique_words[n : n + 100]) for n in range(0, 60, 6)]
    # Jaccard similarity to the first of these texts is exactly 0.85 for the second and just below for the third.
    texts += [
        " ".join(unique_words[200:304]),
        " ".join(unique_words[200:289]),
        " ".join(unique_words[216:304]),
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(1000 + seed, 10 + seed)}"
        for seed in range(40)
    ]
    texts += [
        "Ka lo",
        "ka\tLO ",
        "ka lo mi",
        "Ä",
        "ä",
        apply_random_edits(LONG_TEXT, 1, 500),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
    ]
    random.Random(1).shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]

    def is_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= 85 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    expected = [
        (n, len(shingle_sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(brute_force_components(len(texts), is_linked))
    ]
    assert (
        sorted(
            to_sorted_tuples(
                assign_duplicate_clusters(
                    make_corpus(spark, texts), SimilarityConfig(0.85)
                )
            )
        )
        == expected
    )


def test_large_near_duplicate_group_uses_bounded_tiles_and_linear_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "BLOCK_NODES", 20)
    compared_nodes = spark.sparkContext.accumulator(0)

    def match_all_pairs(tile):
        assert len(tile.offsets) < 60
        compared_nodes.add(len(tile.offsets) - 1)
        return np.ones((len(tile), len(tile)), bool)

    nodes = spark.range(2000).selectExpr(
        "0L AS group", "id AS node", "1 AS size", "array(id) AS values"
    )
    clusters = to_sorted_tuples(
        linkage.cluster_by_single_linkage(
            nodes.drop("values"), nodes.select("node", "values"), match_all_pairs
        )
    )
    assert (
        sorted(clusters) == [(node, 0) for node in range(2000)]
        and compared_nodes.value < 2200
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, as_if_large):
    text_a = generate_text(1, 99)
    text_b = generate_text(2, 99)
    text_c = generate_text(3, 99)
    expected_rows = [
        (5, text_a),
        (7, text_b),
        (7, generate_text(4, 99)),
        (None, text_c),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (5, text_a),
        (None, text_a),
        (6, apply_random_edits(text_a, 1, 1)),
        (None, apply_random_edits(text_b, 1, 1)),
        (None, text_c),
    ]
    duplicate_rows += [(n, text_b) for n in range(10, 30)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"], row["key"]) for row in records(deduplicated_df)
    ) == Counter((*row, "own key") for row in expected_rows)


def test_empty_corpus_has_no_clusters(spark):
    assert assign_duplicate_clusters(make_corpus(spark, [])).isEmpty()


def test_skewed_empty_texts_are_salted_and_retained(spark, as_if_large, capsys):
    clusters_df = assign_duplicate_clusters(
        make_corpus(spark, [generate_text(1, 20)] * 2 + [None, ""] * 20)
    )
    clusters_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert [row["doc_id"] for row in records(clusters_df) if not row["kept"]] == [1]

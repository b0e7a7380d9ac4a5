from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coinassay.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    iter_text_blocks,
    iter_batch_slices,
    hash_shingles,
    hash_words,
)
from tests.llm.texts import EDGE_CASE_TEXTS, tokenize_words

TEXTS = st.lists(st.text("aAb \n\x00é😀", max_size=40), min_size=1, max_size=8)


def assert_same_partition(hashes, values):
    """Assert that two hashes are equal if and only if their input values are equal."""
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_are_hashed_one_to_one(texts, width):
    words = [tokenize_words(text) for text in texts]
    word_hashes = hash_words(pa.array(["sliced off", *texts])[1:])
    assert word_hashes.sizes.tolist() == [len(doc_words) for doc_words in words]
    assert_same_partition(word_hashes.values, sum(words, []))

    shingles = [
        [
            tuple(doc_words[n : n + width])
            for n in range(max(len(doc_words) - width + 1, bool(doc_words)))
        ]
        for doc_words in words
    ]
    assert_same_partition(hash_shingles(word_hashes, width).values, sum(shingles, []))
    distinct, counts = hash_shingles(word_hashes, width).distinct()
    assert distinct.sizes.tolist() == [
        len(set(doc_shingles)) for doc_shingles in shingles
    ]
    assert sorted(counts) == sorted(
        count for doc_shingles in shingles for count in Counter(doc_shingles).values()
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        *("a" * n + "c" + "a" * (30 - n) for n in range(31)),
    ]
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


def test_batch_slices_respect_size_limit_except_for_oversized_items():
    assert list(iter_batch_slices(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_blocks_respect_size_limits_without_splitting_texts():
    texts = [*EDGE_CASE_TEXTS, *[""] * (2 * BLOCK_ROWS)]
    blocks = [block.to_pylist() for block in iter_text_blocks(pa.array(texts))]
    assert sum(blocks, []) == [text or "" for text in texts]
    assert all(
        len(block) == 1
        or (len(block) <= BLOCK_ROWS and len("".join(block)) <= BLOCK_BYTES)
        for block in blocks
    )

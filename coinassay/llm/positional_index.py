"""A positional inverted index with phrase and proximity search.

The index is a document-partitioned table: each shard covers consecutive documents and has one row per term
with that term's posting list. Posting lists are bounded by the shard size even for common words, and the
index is built without a shuffle.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A term is the
64-bit hash of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from coinassay.llm.blocks import (
    GOLDEN_GAMMA,
    NON_ALPHANUMERIC,
    RaggedArray,
    hash_words_batched,
    byte_lengths,
    find_sorted_indices,
    release_unused_memory,
    iter_batch_slices,
    concat_ranges,
    hash_shingles,
    encode_utf8,
)
from coinassay.llm.corpus import text_or_empty
from coinassay.operators.frames import union_all
from coinassay.session import materialize

SHARD_BYTES = 8 * 2**20
# Queries are broadcast and searched in blocks of about this much text, with one index scan per block.
QUERY_BLOCK_BYTES = 16 * 2**20
# Number of query windows, and of candidate positions, that a task processes at a time.
_WINDOW_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**19
# Within a task, a position is bit-packed into one integer with its term or query index.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


def _build_posting_lists(words: np.ndarray) -> dict[str, pa.Array]:
    """Return each ``term`` with its positions delta-encoded as 32-bit ``gaps``, which compress well."""
    encoded = pc.dictionary_encode(words.view(np.int64))
    terms = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort((terms << _POSITION_BITS) | np.arange(len(terms))).astype("<u4")
    offsets = RaggedArray.of_sizes(positions, np.bincount(terms)).offsets
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(gaps)]
    return {
        "term": encoded.dictionary,
        "gaps": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
    }


def _index_shard(docs: pa.RecordBatch, shard_id: int) -> pa.Table:
    words = hash_words_batched(docs["text"], NON_ALPHANUMERIC)
    doc_rows = pa.table(
        {
            "slot": np.arange(len(words)),
            "doc_id": docs["doc_id"],
            "n_words": words.sizes,
        }
    )
    rows = pa.concat_tables(
        [doc_rows, pa.table(_build_posting_lists(words.values))],
        promote_options="default",
    )
    return rows.add_column(0, "shard", [np.full(len(rows), shard_id)])


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize an index of every word in ``text``. Write the result to a table to keep it.

    In addition to its term rows, a ``shard`` has one row per document: its ``slot`` in the shard, ``doc_id`` and
    ``n_words``. Shard and slot uniquely identify an input row even if ids are null or duplicated.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[chunk]
            for batch in batches
            for chunk in iter_batch_slices(byte_lengths(batch["text"]), shard_bytes)
        )
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield from _index_shard(shard, shard_id).to_batches()
        release_unused_memory()

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"shard bigint, slot bigint, doc_id {texts.dtypes[0][1]}, n_words bigint, term bigint, gaps binary"
    return materialize(texts.mapInArrow(index_partition, schema))[0]


def get_indexed_documents(index: DataFrame) -> DataFrame:
    return index.filter(isnotnull("slot")).select("shard", "slot", "doc_id", "n_words")


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


class _Shard:
    """One shard's documents and the decoded posting lists for a subset of its terms."""

    def __init__(self, rows: pa.Table) -> None:
        self.documents = rows.filter(rows["slot"].is_valid()).sort_by("slot")
        self.starts = np.concatenate(
            [[0], np.cumsum(self.documents["n_words"].to_numpy())]
        )
        posting_lists = rows.select(["term", "gaps"]).drop_null().sort_by("term")
        packed = encode_utf8(posting_lists["gaps"].combine_chunks())
        gaps = RaggedArray(packed.values.view("<u4"), packed.offsets // 4)
        prefix_sums = np.concatenate([[0], np.cumsum(gaps.values, dtype=np.int64)])
        bases = (np.arange(len(gaps)) << _POSITION_BITS) - prefix_sums[
            gaps.offsets[:-1]
        ]
        self.terms = posting_lists["term"].to_numpy()
        # One sorted array of packed (term index, position) values, plus a sentinel that keeps searches in bounds.
        self.postings = RaggedArray(
            np.append(prefix_sums[1:] + np.repeat(bases, gaps.sizes), 2**62),
            gaps.offsets,
        )

    def slot_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value far beyond the shard if none."""
        bases = terms << _POSITION_BITS
        postings = self.postings.values
        return (
            postings[
                np.searchsorted(postings, bases + np.clip(positions, 0, _POSITION_MASK))
            ]
            - bases
        )

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row, start and end of all matches in batches. Each row of ``terms`` is a phrase of term indices."""
        sizes, width = self.postings.sizes, terms.shape[1]
        rarest_first = np.argsort(sizes[terms], axis=1)
        rarest = terms[np.arange(len(terms)), rarest_first[:, 0]]
        for chunk in iter_batch_slices(sizes[rarest], _CANDIDATE_BATCH_SIZE):
            # Shift each posting list by its term's offset in the phrase. The intersection gives the phrase starts.
            rows = np.repeat(np.arange(chunk.start, chunk.stop), sizes[rarest[chunk]])
            anchors = self.postings.values[
                concat_ranges(
                    self.postings.offsets[rarest[chunk]], sizes[rarest[chunk]]
                )
            ]
            starts = (anchors & _POSITION_MASK) - rarest_first[rows, 0]
            for rank in range(1, width):
                offsets = rarest_first[rows, rank]
                within_slop = (
                    self._next(terms[rows, offsets], starts + offsets - slop)
                    <= starts + offsets + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]

            # With slop, the intersection only checks proximity, so also verify term order from each candidate start.
            rows = np.repeat(rows, slop + 1)
            starts = (starts[:, None] - np.arange(slop + 1)).ravel()
            is_match = self._next(terms[rows, 0], starts) == starts
            ends = starts + 1
            for offset in range(1, width):
                ends = self._next(terms[rows, offset], ends) + 1
            is_match &= (ends - starts <= width + slop) & (
                self.slot_of(starts) == self.slot_of(ends - 1)
            )
            yield rows[is_match], starts[is_match], ends[is_match]

    def passages(
        self, words: np.ndarray, windows: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged starts and ends of all window matches, each bit-packed with its query index."""
        terms, (queries, offsets, widths) = (
            find_sorted_indices(self.terms, words),
            windows,
        )
        missing_counts = np.concatenate([[0], np.cumsum(terms < 0)])
        has_all_terms = missing_counts[offsets + widths] == missing_counts[offsets]
        matches = [(np.zeros(0, np.int64),) * 2]
        for width in np.unique(widths[has_all_terms]):
            window_indices = np.flatnonzero(has_all_terms & (widths == width))
            for batch in np.array_split(
                window_indices, 1 + len(window_indices) // _WINDOW_BATCH_SIZE
            ):
                for rows, starts, ends in self.occurrences(
                    terms[offsets[batch, None] + np.arange(width)], slop
                ):
                    bases = queries[batch[rows]] << _POSITION_BITS
                    matches.append(
                        _merge_overlapping_ranges(bases + starts, bases + ends)
                    )
        return _merge_overlapping_ranges(*map(np.concatenate, zip(*matches)))


def _build_distinct_windows(words: RaggedArray, width: int) -> np.ndarray:
    """Return a 3-row array of each window's query index, first-word offset and width, deduplicated per query."""
    hashes = hash_shingles(words, width)
    queries = hashes.rows
    windows = np.stack(
        [
            queries,
            concat_ranges(words.offsets[:-1], hashes.sizes),
            np.minimum(words.sizes, width)[queries],
        ]
    )
    return windows[
        :,
        np.unique(
            hashes.values + queries.view(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1],
    ]


def _search_block(
    index: DataFrame, block: DataFrame, window: int, slop: int
) -> DataFrame:
    spark, items = index.sparkSession, block.toArrow()
    # Append an empty query so that an empty block needs no special handling.
    words = hash_words_batched(
        pa.array([*items["text"].to_pylist(), ""]), NON_ALPHANUMERIC
    )
    terms = words.values.view(np.int64)
    broadcast_queries = spark.sparkContext.broadcast(
        (items["item_id"], terms, _build_distinct_windows(words, window))
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        shard, (item_ids, query_terms, windows) = _Shard(rows), broadcast_queries.value
        starts, ends = shard.passages(query_terms, windows, slop)
        slots = shard.slot_of(starts & _POSITION_MASK)
        doc_offsets = [
            (positions & _POSITION_MASK) - shard.starts[slots]
            for positions in (starts, ends)
        ]
        documents = shard.documents.select(["shard", "slot", "doc_id"]).take(slots)
        column_names = [*documents.column_names, "item_id", "start", "end"]
        del shard
        release_unused_memory()
        return pa.table(
            [*documents.columns, item_ids.take(starts >> _POSITION_BITS), *doc_offsets],
            column_names,
        )

    term_lookup = broadcast(
        spark.createDataFrame(pa.table({"term": np.unique(terms)})).withColumn(
            "wanted", lit(True)
        )
    )
    pruned_index = (
        index.join(term_lookup, "term", "left")
        .filter(col("wanted") | isnotnull("slot"))
        .drop("wanted")
    )
    id_fields = f"doc_id {dict(index.dtypes)['doc_id']}, item_id {dict(block.dtypes)['item_id']}"
    schema = f"shard bigint, slot bigint, {id_fields}, start bigint, end bigint"
    return pruned_index.groupBy("shard").applyInArrow(search_shard, schema)


def search(
    index: DataFrame, items: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Find corpus passages that match ``window`` consecutive words of an item's ``text``.

    Shorter items must match in full, and items without words match nothing. Up to ``slop`` other words may
    appear within a match. Overlapping matches for an item are merged into one row: ``shard``, ``slot``,
    ``doc_id``, ``item_id``, and ``start`` and ``end`` as zero-based word offsets in the document.
    """
    distinct_items = (
        items.select("item_id", text_or_empty().alias("text"))
        .filter(col("text") != "")
        .distinct()
    )
    queries, metrics = materialize(distinct_items, size=F.sum(octet_length("text")))
    block_count = 1 + (metrics["size"] or 0) // QUERY_BLOCK_BYTES
    block_id = pmod(xxhash64("item_id", "text"), block_count)
    return union_all(
        _search_block(index, queries.filter(block_id == i), window, slop)
        for i in range(block_count)
    )

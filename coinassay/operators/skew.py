"""Hot key detection and salted joins for skewed data.

The set of hot keys only affects how work is partitioned. Every row is processed and the result is
the same whichever keys are selected, so a cheap estimate on the raw input is sufficient.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

# Target rows per split of a hot key. One task sorts or joins this many rows in well under a second.
ROWS_PER_PIECE = 100_000
MAX_SPLITS = 50_000
# A key is hot if it needs more than one split, regardless of its share of the table. Only this many of the
# largest keys are collected, so an omitted key accounts for less than 400 MB of a 100 TB table.
MAX_HOT_KEYS = 2**18
# Maximum number of range boundaries collected to the driver when splitting ordered rows.
MAX_SPLIT_POINTS = 8192
# Expected sample count for a key that fills one split, which gives an estimation error of about 10%.
SAMPLES_PER_SPLIT = 100
# A table with a known row count up to this threshold is broadcast instead of shuffled.
BROADCAST_ROWS = 200_000
# If row width is unbounded, the table's measured size must also be within this threshold.
BROADCAST_BYTES = 64 * 2**20
SEED = 1


@dataclass(frozen=True)
class HotKeys:
    """The number of splits for each hot key, indexed by key hash. Falsy if there are no hot keys."""

    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def include(self, keys: Sequence[Column | str]) -> Column:
        """Return whether a row's key is hot. Column types must match those used for detection."""
        return self.pieces_of(keys) > 1 if self else lit(False)

    def pieces_of(self, keys: Sequence[Column | str]) -> Column:
        """Return the split count for a row's key, or 1 if it is not hot. Uses a literal hash table for O(1) lookup."""
        buckets = [
            {"hashes": [], "pieces": []} for _ in range(1 + len(self.pieces) // 4)
        ]
        for key_hash, num_splits in self.pieces.items():
            buckets[key_hash % len(buckets)]["hashes"].append(key_hash)
            buckets[key_hash % len(buckets)]["pieces"].append(num_splits)
        hash_table = from_json(
            lit(json.dumps(buckets)),
            "array<struct<hashes: array<bigint>, pieces: array<int>>>",
        )
        hash_col = xxhash64(*keys)
        bucket = get(hash_table, pmod(hash_col, len(buckets)).cast("int"))
        return coalesce(
            get(
                bucket["pieces"],
                array_position(bucket["hashes"], hash_col).cast("int") - 1,
            ),
            lit(1),
        )


def detect_hot_keys_by_grouping(
    rows: DataFrame, *groupings: Sequence[Column | str], size: int | None = None
) -> list[HotKeys]:
    """Detect each grouping's hot keys, including nulls, in one sampling pass over only the key columns.

    ``size`` is a known upper bound on the rows per key, such as the table's row count. If it fits in
    one split, the scan is skipped.
    """
    if size is not None and size <= ROWS_PER_PIECE:
        return [HotKeys({}) for _ in groupings]
    fraction = min(1.0, SAMPLES_PER_SPLIT / ROWS_PER_PIECE)
    hot_key_rows = (
        rows.sample(fraction, SEED)
        .select(
            posexplode(array(*[xxhash64(*keys) for keys in groupings])).alias(
                "grouping", "hash"
            )
        )
        .groupBy("grouping", "hash")
        .agg((count("*") / (fraction * ROWS_PER_PIECE)).alias("pieces"))
        .filter(col("pieces") > 1)
        .orderBy(desc("pieces"))
        .limit(MAX_HOT_KEYS * len(groupings))
        .collect()
    )
    return [
        HotKeys(
            {
                row.hash: min(math.ceil(row.pieces), MAX_SPLITS)
                for row in hot_key_rows
                if row.grouping == index
            }
        )
        for index in range(len(groupings))
    ]


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[Column | str], size: int | None = None
) -> HotKeys:
    """Detect the hot keys of a single grouping."""
    return detect_hot_keys_by_grouping(rows, keys, size=size)[0]


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    table_rows: int | None = None,
    table_bytes: int = 0,
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, to a lookup ``table`` with one row per key.

    Rows with a hot key are salted by the hash of ``salt_columns``, and the lookup row is replicated for
    each salt value. This adds one replica per ``ROWS_PER_PIECE`` rows; other keys are not split. Null
    keys never match, but are still salted.

    If ``hot`` is omitted, detecting hot keys costs an extra scan; pass it unless ``rows`` is materialized.
    ``table_rows`` is a known upper bound on the table's row count, which lets a small table be broadcast.
    If the table has unbounded arrays or strings, also pass its measured size as ``table_bytes``.
    """
    if (
        table_rows is not None
        and table_rows <= BROADCAST_ROWS
        and table_bytes <= BROADCAST_BYTES
    ):
        return rows.join(broadcast(table), list(keys), how)
    if hot is None:
        hot = detect_hot_keys(rows, keys)
    if not hot:
        return rows.join(table, list(keys), how)
    # Cast first: equal keys of different types, such as int and bigint, hash differently.
    num_splits = hot.pieces_of(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_splits).cast("int")
    )
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_splits - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

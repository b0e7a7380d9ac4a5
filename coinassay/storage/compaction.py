"""Compact the small files that frequent appends create in a date-partitioned table."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql.functions import floor, rand

from coinassay.functions.times import lookup_date_count
from coinassay.storage import files
from coinassay.storage.tables import DatePartitionedTable

TARGET_BYTES = 128 * 2**20
# The total size of small files overestimates their compacted size, so one pass may still leave too many files.
MAX_PASSES = 4


@dataclass(frozen=True)
class PartitionStats:
    files: int
    size: int


def get_partition_stats(table: DatePartitionedTable) -> dict[date, PartitionStats]:
    """Return the data file count and size in bytes of each date partition, using only file system metadata."""
    spark, stats_by_date = table.spark, {}
    for day, path in table.folders():
        data_files = files.glob_paths(spark, f"{path}/part-*")
        previous = stats_by_date.get(day, PartitionStats(0, 0))
        stats_by_date[day] = PartitionStats(
            previous.files + len(data_files), previous.size + files.size(spark, path)
        )
    return stats_by_date


def compact(table: DatePartitionedTable, target_bytes: int = TARGET_BYTES) -> set[date]:
    """Rewrite partitions whose average file size is under half or over twice the target, and return their dates.

    The latest partition is skipped because it is still being loaded. Compaction is idempotent and leaves
    the data unchanged. There must be no concurrent writes to the other partitions.
    """
    compacted_dates: set[date] = set()
    for _ in range(MAX_PASSES):
        target_file_counts = {
            day: max(1, math.ceil(stats.size / target_bytes))
            for day, stats in sorted(get_partition_stats(table).items())[:-1]
            if not stats.size / (2 * target_bytes)
            <= stats.files
            <= 1 + 2 * stats.size / target_bytes
        }
        if not target_file_counts:
            break
        # Each task writes one file. Assign rows randomly rather than by hash, so duplicates are spread evenly too.
        partition_offset = lookup_date_count(
            dict(
                zip(
                    target_file_counts,
                    accumulate(target_file_counts.values(), initial=0),
                )
            ),
            table.date_column,
        )
        partition_id = partition_offset + floor(
            rand(0) * lookup_date_count(target_file_counts, table.date_column)
        )
        table.replace(
            table.read(target_file_counts).repartitionById(
                sum(target_file_counts.values()), partition_id.cast("int")
            ),
            regroup=False,
        )
        compacted_dates |= target_file_counts.keys()
    return compacted_dates

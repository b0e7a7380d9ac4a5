"""Append-only state storage for live tables. Each batch adds files without rewriting those of other batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from coinassay.functions.times import ALL_DATES, EPOCH, MICROS_PER_HOUR, period_number
from coinassay.storage import files
from coinassay.storage.tables import DatePartitionedTable, WriteResult

# Number of hash buckets for the keys in each clock hour.
BUCKETS_PER_HOUR = 64
# Maximum number of bucket ranges pushed down to a scan; the closest ranges are merged to fit.
MAX_RANGES = 32
# Up to this many dates, writing one file per task and date is cheaper than another shuffle.
FILES_PER_TASK = 5
# Compact a date's partial aggregates into one partition whenever this many batches have accumulated.
FOLD_EVERY = 32


def cell(key: str, timestamp: Column | str = "ingestion_timestamp") -> Column:
    """Compute a row's bucket ID from its clock hour and key hash. Duplicate rows map to the same bucket."""
    return period_number(timestamp, MICROS_PER_HOUR) * BUCKETS_PER_HOUR + pmod(
        xxhash64(key), BUCKETS_PER_HOUR
    )


@dataclass(frozen=True)
class BucketSet:
    """Sorted bucket IDs (``cell`` values). The size is bounded by the time range, not the data volume."""

    numbers: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame) -> BucketSet:
        return cls(sorted(rows.select("cell").distinct().toArrow()["cell"].to_pylist()))

    def shifted(self, hours: Iterable[int]) -> BucketSet:
        """Return the buckets for the same keys at the given hour offsets."""
        return BucketSet(
            sorted(
                {
                    bucket + offset * BUCKETS_PER_HOUR
                    for offset in hours
                    for bucket in self.numbers
                }
            )
        )

    @property
    def dates(self) -> set[date]:
        return {
            EPOCH.date() + timedelta(day)
            for day in {bucket // (24 * BUCKETS_PER_HOUR) for bucket in self.numbers}
        }

    def cover(self) -> Column:
        """Build a range predicate on these buckets for page skipping. It may also match buckets in between."""
        bucket_ids = self.numbers
        gap_indices = sorted(
            range(1, len(bucket_ids)), key=lambda i: bucket_ids[i - 1] - bucket_ids[i]
        )[: MAX_RANGES - 1]
        bounds = sorted(
            {
                0,
                len(bucket_ids),
                *(i for i in gap_indices if bucket_ids[i] > bucket_ids[i - 1] + 1),
            }
        )
        ranges = [
            f"cell >= {bucket_ids[a]}L AND cell <= {bucket_ids[b - 1]}L"
            for a, b in zip(bounds, bounds[1:])
        ]
        return expr(" OR ".join(ranges) or "false")


class BatchLog(DatePartitionedTable):
    """A log partitioned by date and batch ID, so a replayed batch overwrites only its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str = "date"
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, batch_id bigint", (date_column, "batch_id")
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        regroup: bool = False,
        sort_by: Sequence[str] = (),
    ) -> WriteResult:
        """Write a batch, overwriting any output from a previous attempt with the same batch ID.

        A newly arrived file spans few dates, so ``regroup`` is only needed after a shuffle.
        """
        return self.replace(
            rows.withColumn("batch_id", lit(batch_id)), regroup=regroup, sort_by=sort_by
        )

    def batches(self, dates: Container[date]) -> dict[date, list[int]]:
        """Return the stored batch IDs for each of the given dates."""
        date_glob = ",".join(str(day) for day in self.dates() if day in dates)
        batches_by_date = defaultdict(list)
        pattern = f"{self.path}/{self.date_column}={{{date_glob}}}/batch_id=*"
        for path in files.glob_paths(self.spark, pattern) if date_glob else ():
            day, batch_id = (
                segment.partition("=")[2] for segment in path.split("/")[-2:]
            )
            batches_by_date[date.fromisoformat(day)].append(int(batch_id))
        return batches_by_date

    def read_batches(self, batches: Iterable[tuple[date, int]]) -> DataFrame:
        return self.read_folders(
            [
                f"{self.path}/{self.date_column}={day}/batch_id={batch_id}"
                for day, batch_id in batches
            ]
        )


class RecordLog(BatchLog):
    """A deduplicated record log. Files are sorted by ``cell``, so a lookup scans a bucket instead of a whole date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str] = ("record_id",),
    ) -> None:
        super().__init__(spark, path, f"cell bigint, {schema}")
        self.identity = list(identity)

    def read_cells(self, buckets: BucketSet) -> DataFrame:
        """Read the records in ``buckets``. The result may include other complete buckets from the same dates."""
        return self.read(buckets.dates).filter(buckets.cover())

    def append_unseen(
        self, rows: DataFrame, batch_id: int, buckets: BucketSet
    ) -> DataFrame:
        """Append and return the distinct records not in any earlier batch. ``buckets`` must cover ``rows``."""
        existing = self.read_cells(buckets).filter(col("batch_id") < batch_id)
        new_records = rows.dropDuplicates(self.identity).join(
            existing, self.identity, "left_anti"
        )
        result = self.append(
            new_records,
            batch_id,
            regroup=len(buckets.dates) > FILES_PER_TASK,
            sort_by=["cell"],
        )
        return self.read_batches((day, batch_id) for day in result.dates).drop(
            "batch_id"
        )


class PartialAggregateLog:
    """A log of per-batch partial aggregates. ``merge`` reduces them to as few rows as possible per date.

    Reads merge each date's latest compaction with subsequent batches, of which there are fewer than ``FOLD_EVERY``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.added = BatchLog(spark, f"{path}/added", f"{schema}, date date")
        self.folded = BatchLog(spark, f"{path}/folded", f"{schema}, date date")
        self.merge = merge

    def _current(
        self, dates: Container[date]
    ) -> tuple[dict[date, int], dict[date, list[int]]]:
        compacted = {
            day: max(batches) for day, batches in self.folded.batches(dates).items()
        }
        added = self.added.batches(dates).items()
        return compacted, {
            day: [batch for batch in batches if batch > compacted.get(day, -1)]
            for day, batches in added
        }

    def read(self, dates: Container[date] = ALL_DATES) -> DataFrame:
        compacted, uncompacted = self._current(dates)
        recent_df = self.added.read_batches(
            (day, batch) for day, batches in uncompacted.items() for batch in batches
        )
        return self.merge(
            self.folded.read_batches(compacted.items())
            .union(recent_df)
            .drop("batch_id")
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        _, uncompacted = self._current(
            self.added.append(rows, batch_id, regroup=True).dates
        )
        if dates_to_compact := {
            day for day, batches in uncompacted.items() if len(batches) >= FOLD_EVERY
        }:
            self.folded.append(self.read(dates_to_compact), batch_id, regroup=True)

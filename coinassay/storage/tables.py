"""Date-partitioned tables (partition overwrite) and snapshot tables (full refresh)."""

from __future__ import annotations

import logging
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, unix_date
from pyspark.sql.types import DateType, StructType

from coinassay.functions.times import ALL_DATES, EPOCH
from coinassay.storage import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The row count and dates written, as observed by the write job itself."""

    rows: int
    dates: frozenset[date]


class Table:
    """A file-based table with an explicit schema. Reads as empty if it has never been written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.ddl = schema
        self.file_format = file_format

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def _reader(self):
        return self.spark.read.format(self.file_format).schema(self.ddl)


class DatePartitionedTable(Table):
    """A table partitioned by date and optionally other columns, written with dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: tuple[str, ...] = ("date",),
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, schema, file_format)
        self.partition_by = partition_by

    @cached_property
    def date_column(self) -> str:
        return next(
            name
            for name in self.partition_by
            if self.schema[name].dataType == DateType()
        )

    def folders(self) -> list[tuple[date, str]]:
        """Return a ``(date, path)`` pair for each date partition."""
        partition_cols = self.partition_by[
            : self.partition_by.index(self.date_column) + 1
        ]
        paths = files.glob_paths(
            self.spark, "/".join([self.path, *(f"{name}=*" for name in partition_cols)])
        )
        return [(date.fromisoformat(path.rpartition("=")[2]), path) for path in paths]

    def dates(self) -> list[date]:
        """Return the sorted partition dates, including those of truncated partitions."""
        return sorted({day for day, _ in self.folders()})

    def read(self, dates: Container[date] = ALL_DATES) -> DataFrame:
        """Read the given dates without listing the files in other partitions."""
        return self.read_folders([path for day, path in self.folders() if day in dates])

    def read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.empty()
        return (
            self._reader()
            .option("basePath", self.path)
            .load(paths)
            .select(*self.schema.names)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest non-empty date without a full table scan."""
        for day in reversed(self.dates()):
            df = self.read({day})
            if not df.isEmpty():
                return df
        return self.empty()

    def replace(
        self,
        rows: DataFrame,
        covering: Container[date] = (),
        regroup: bool = True,
        sort_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, leaving other partitions untouched.

        Existing dates in ``covering`` that receive no rows are truncated. Rows are first rebalanced on the
        partition columns to spread large dates across tasks and avoid many tiny files for small ones. Pass
        ``regroup=False`` to skip that shuffle when each task already holds few dates. ``sort_by`` sorts
        each file to enable data skipping for filters on those columns.
        """
        rows = rows.to(self.schema)
        if regroup:
            rows = rows.hint("rebalance", *self.partition_by)
        if sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *sort_by)
        observation = Observation()
        metric_exprs = count("*").alias("rows"), collect_set(
            unix_date(self.date_column)
        ).alias("days")
        (
            rows.observe(observation, *metric_exprs)
            .write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .save(self.path)
        )
        metrics = observation.get
        result = WriteResult(
            metrics["rows"],
            frozenset(EPOCH.date() + timedelta(days) for days in metrics["days"]),
        )
        for day, path in self.folders() if covering else ():
            if day in covering and day not in result.dates:
                self.empty().drop(*self.partition_by).write.format(
                    self.file_format
                ).mode("overwrite").save(path)
        log.info(
            "Wrote %d rows on %d dates to %s", result.rows, len(result.dates), self.path
        )
        return result


class SnapshotTable(Table):
    """A versioned table that is fully replaced on each write.

    Each version is written to a new directory and committed with a marker file. The switch is therefore
    atomic for readers, and a job can read the table it is about to replace.

    An instance that publishes repeatedly, as in a streaming query, retains the last ``VERSIONS_KEPT`` versions
    it wrote. Versions from earlier runs are never deleted; ``superseded`` lists them.
    """

    MARKER = "_PUBLISHED"
    VERSIONS_KEPT = 3

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path, schema, file_format)
        self._own_versions: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _versions(self) -> list[int]:
        paths = files.glob_paths(self.spark, f"{self.path}/version=*")
        return sorted((int(path.rpartition("=")[2]) for path in paths), reverse=True)

    def version(self) -> int | None:
        """Return the latest published version, or None if nothing has been published."""
        published = (
            n
            for n in self._versions()
            if files.exists(self.spark, f"{self._folder(n)}/{self.MARKER}")
        )
        return next(published, None)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which can be deleted once in-flight reads finish."""
        current = self.version() or 0
        return [
            self._folder(version) for version in self._versions() if version < current
        ]

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it after a newer version is published."""
        version = self.version()
        return (
            self.empty()
            if version is None
            else self._reader().load(self._folder(version))
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Publish ``rows`` as the next version, or as an explicit newer ``version``, and return the row count."""
        if version is None:
            version = max(self._versions(), default=-1) + 1
        elif (current := self.version()) is not None and version <= current:
            raise ValueError(
                f"Version {current} of {self.path} is published; {version} cannot follow it"
            )
        observation = Observation()
        observed_df = rows.to(self.schema).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.format(self.file_format).mode("overwrite").save(
            self._folder(version)
        )
        files.write_text(self.spark, f"{self._folder(version)}/{self.MARKER}")
        self._own_versions.append(version)
        if len(self._own_versions) > self.VERSIONS_KEPT:
            files.remove(self.spark, self._folder(self._own_versions.pop(0)))
        row_count = observation.get["rows"]
        log.info("Published %d rows as version %d of %s", row_count, version, self.path)
        return row_count

"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    create_map,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_element_at,
    unix_micros,
    zeroifnull,
)

from coinassay.functions.numbers import as_column

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the timestamp's period index: its epoch microseconds floor-divided by ``period_micros``."""
    micros = unix_micros(instant)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(instant: Column | str, period_micros: int) -> Column:
    return timestamp_micros(period_number(instant, period_micros) * period_micros)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return period_start(instant, MICROS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def collect_distinct_dates(
    rows: DataFrame, column: Column | str = "date"
) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def get_max_date(rows: DataFrame, instant: str = "ingestion_timestamp") -> date | None:
    """Return the latest UTC date, or None if there are no rows."""
    return rows.agg(utc_date(F.max(instant))).first()[0]


def rows_per_date(rows: DataFrame, column: str = "date") -> dict[date, int]:
    """Return the row count for each date."""
    return dict(rows.groupBy(column).count().collect())


def lookup_date_count(counts: Mapping[date, int], column: str = "date") -> Column:
    """Look up each row's date in ``counts``, defaulting to 0."""
    count_map = create_map(
        *[lit(item) for entry in counts.items() for item in entry]
    ).cast("map<date, bigint>")
    return zeroifnull(try_element_at(count_map, column))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates. Omitting a bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, instant: Column | str) -> Column:
        """Build a range filter on a timestamp column, using plain comparisons to allow predicate pushdown."""
        in_range = lit(True)
        if self.first:
            in_range &= as_column(instant) >= start_of_day(self.first)
        if self.last:
            in_range &= as_column(instant) < start_of_day(self.last + timedelta(days=1))
        return in_range


ALL_DATES = DateRange()

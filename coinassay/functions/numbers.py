"""Safe numeric parsing and arithmetic that never fail a job on malformed feed values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

# Spark's cast validates numeric syntax, but also accepts "NaN", "Infinity", "1d" and hexadecimal strings,
# which are invalid in a feed. A character allowlist rejects those at a third of the cost of a full regex.
NUMERIC_TEXT = r"^[0123456789.eE+ -]+\z"
INTEGER_TEXT = r"^[0123456789+ -]+\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and positive, in a form that supports predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), as_column(value))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0.0))


def parse_double(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double. Returns infinity on overflow and null for invalid text."""
    text = as_column(text)
    return when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double. Returns null on overflow or invalid text."""
    number = parse_double(text)
    # Zero times infinity is NaN. Unlike a conditional, this lets Spark parse once for both references.
    return nanvl(number + number * 0, lit(None))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer string as a bigint. Returns null on overflow or invalid text."""
    text = as_column(text)
    return when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def truncate_to_long(value: Column | str) -> Column:
    """Truncate the value toward zero, returning null if it overflows a bigint."""
    value = as_column(value)
    return when(value < 2.0**63, value.try_cast("bigint"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def correlation(x: Column | str, y: Column | str) -> Column:
    """Build a Pearson correlation aggregate that is null if either series is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))

"""Near-linear-time column expressions for arrays and long texts, where naive implementations are quadratic."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
)

_PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for each array element that ``body`` visits."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array (a cumulative sum by default). Each pass doubles the stride."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(initial: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    """Build a span struct with zero-based code point offsets. ``end`` is exclusive."""
    return build_struct(start=start, end=end, **extra_fields)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text from fixed-size pages, since locating a code point in UTF-8 takes a linear scan."""

    def extract_substring(pages: Column, start: Column, end: Column) -> Column:
        page_indices = sequence(
            (start / _PAGE_CHARS).cast("int"), (end / _PAGE_CHARS).cast("int")
        )
        joined_pages = array_join(transform(page_indices, lambda i: get(pages, i)), "")
        return substr(joined_pages, start % _PAGE_CHARS + 1, end - start)

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return let(
        text_pages,
        lambda pages: transform(
            spans, lambda s: extract_substring(pages, s["start"], s["end"])
        ),
    )

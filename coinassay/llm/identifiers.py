"""Detect identifiers in text by their format and redact them, using only Spark expressions.

All functions work on arrays of spans: ``start`` and ``end`` in code points, the ``kind``, and the ``value``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from coinassay.llm.expressions import (
    extract_span_texts,
    let,
    build_struct,
    prefix_scan,
    span,
)

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"


@dataclass(frozen=True)
class IdentifierFormat:
    """A Java regex and a validator for its leftmost non-overlapping matches. Each must contain a digit or an @."""

    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(13, 19), has_valid_checksum
    ).otherwise(False)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# PII that can be detected by format alone. The lookbehinds and possessive quantifiers do not change the
# matches; they keep a long run of letters or digits from taking quadratic time or overflowing the stack.
PII_FORMATS = {
    "email": IdentifierFormat(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": IdentifierFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": IdentifierFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers: six or more characters of joined words and numbers, containing a digit or an @.
CANDIDATE_FORMAT = IdentifierFormat(
    r"(?<![\p{L}\p{N}_])(?=[\p{L}_./+-]{0,64}+[0-9@])[\p{L}\p{N}_]++"
    r"(?:(?:[./@+-]|(?<=[0-9]) (?=[0-9]))[\p{L}\p{N}_]++)*+",
    lambda value: (length(value) >= 6) & value.rlike("[0-9@]"),
)


def may_have_identifier(text: Column) -> Column:
    """Check for a digit or an @. This cheap prefilter lets most prose skip the other patterns."""
    return text.rlike("[0-9@]")


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def _find_match_spans(text: Column, kind: str | None, fmt: IdentifierFormat) -> Column:
    """Return the spans of valid matches. Spark does not expose match offsets, so match and gap lengths are summed."""

    def build_span_if_valid(value: Column, end: Column) -> Column:
        match_span = span(
            end - length(value), end, kind=lit(kind).cast("string"), value=value
        )
        return when(fmt.is_valid(value), match_span)

    def build_spans(matches: Column) -> Column:
        lengths = zip_with(
            split(text, fmt.pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return when(
            size(matches) > 0,
            array_compact(zip_with(matches, prefix_scan(lengths), build_span_if_valid)),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(fmt.pattern), 0), build_spans), empty_spans()
    )


def find_format_spans(
    text: Column, formats: Mapping[str | None, IdentifierFormat] = PII_FORMATS
) -> Column:
    """Return matching spans, ordered by format and then by position. Spans of different kinds may overlap."""
    spans = concat(
        *[_find_match_spans(text, kind, fmt) for kind, fmt in formats.items()]
    )
    return when(may_have_identifier(text), spans).otherwise(empty_spans())


def drop_overlapping_spans(spans: Column, reserved_spans: Column) -> Column:
    """Drop spans that overlap any of ``reserved_spans``, using a single sweep-line pass."""

    def build_events(group: Column, offset_field: str, is_reserved: bool) -> Column:
        return transform(
            group,
            lambda s: build_struct(at=s[offset_field], taken=lit(is_reserved), span=s),
        )

    def keep_if_disjoint(event: Column, max_reserved_end: Column) -> Column:
        return when(
            ~event["taken"] & (max_reserved_end <= event["span"]["start"]),
            event["span"],
        )

    def sweep(sorted_events: Column) -> Column:
        ends = transform(
            sorted_events,
            lambda event: when(event["taken"], event["span"]["end"]).otherwise(0),
        )
        return array_compact(
            zip_with(sorted_events, prefix_scan(ends, greatest), keep_if_disjoint)
        )

    return let(
        sort_array(
            concat(
                build_events(spans, "end", False),
                build_events(reserved_spans, "start", True),
            )
        ),
        sweep,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``<email>``. Overlapping spans share the first span's tag."""

    def build_gap(previous_end: Column, next_span: Column) -> Column:
        next_start = coalesce(next_span["start"], length(text))
        tag = when(
            next_start >= previous_end, concat(lit("<"), next_span["kind"], lit(">"))
        )
        return span(previous_end, greatest(previous_end, next_start), tag=tag)

    def concat_gaps_and_tags(gaps: Column) -> Column:
        parts = zip_with(
            extract_span_texts(text, gaps),
            gaps["tag"],
            lambda gap_text, tag: concat_ws("", gap_text, tag),
        )
        return array_join(parts, "")

    def build_redacted_text(sorted_spans: Column) -> Column:
        gaps = zip_with(
            concat(array(lit(0)), prefix_scan(sorted_spans["end"], greatest)),
            sorted_spans,
            build_gap,
        )
        return when(size(sorted_spans) > 0, let(gaps, concat_gaps_and_tags)).otherwise(
            text
        )

    return let(sort_array(spans), build_redacted_text)

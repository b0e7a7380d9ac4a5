"""PII detection by bootstrapped pattern extraction, using only DataFrame operations.

Identifiers in a known format are the seeds. Their context words, such as ``write to _``, become patterns.
Confidence is propagated over the bipartite graph of patterns and identifiers, as in Agichtein and Gravano,
"Snowball" (2000): a pattern is scored by the identifiers it matches, and an identifier by the patterns that
match it. Any candidate matched by a trusted pattern is also treated as PII, even if its format is unknown.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    product,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from coinassay.llm.corpus import (
    documents,
    pack,
    text_hash,
    unpack_columns,
    text_or_empty,
)
from coinassay.llm.expressions import extract_span_texts, let, build_struct, span
from coinassay.llm.identifiers import (
    CANDIDATE_FORMAT,
    PII_FORMATS,
    drop_overlapping_spans,
    may_have_identifier,
    empty_spans,
    redact,
    find_format_spans,
)
from coinassay.operators.skew import skew_join
from coinassay.session import materialize, materialize_small

CONTEXT_CHARS = 64
# Phrases are prefiltered by a broadcast list of hash buckets. This caps its size regardless of the pattern count.
_PHRASE_SLOTS = 2**22
# Access keys are mostly long hexadecimal numbers.
_KEY_SEEDS = {"key": "^(?=.*[a-f])[0-9a-f]{32,}$"}


@dataclass(frozen=True)
class BootstrapConfig:
    # Extra seeds, as full-value regexes by kind. Training only: a value is reported only where a pattern matches it.
    seeds: Mapping[str, str] = field(default_factory=_KEY_SEEDS.copy)
    # Minimum number of distinct identifiers a pattern must match.
    min_support: int = 3
    # Minimum fraction of a phrase's occurrences that are adjacent to an identifier, which rules out "the _".
    min_selectivity: float = 0.05
    # Minimum confidence, for a single kind, for a pattern to be trusted.
    min_confidence: float = 0.5
    # Maximum number of bootstrap iterations. More iterations increase both recall and semantic drift.
    rounds: int = 4


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Extract the last word and last two words ``before`` an identifier and the first ``after``, without quotes."""

    def build_patterns(preceding_words: Column) -> Column:
        phrases = [
            ("before", get(preceding_words, 0)),
            (
                "before",
                concat_ws(" ", get(preceding_words, 1), get(preceding_words, 0)),
            ),
            ("after", regexp_extract(after, r"""^[\s"')>\]]*+(\S*)""", 1)),
        ]
        patterns = [
            when(words.rlike(r"\p{L}"), build_struct(side=lit(side), words=words))
            for side, words in phrases
        ]
        return array_distinct(array_compact(array(*patterns)))

    return let(
        reverse(split(regexp_replace(before, r"""^\s+|[\s"'(<\[]+\z""", ""), r"\s+")),
        build_patterns,
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier and context pattern. ``kind`` is null unless the format is known."""
    text = col("text")

    def add_candidates(known_spans: Column) -> Column:
        return concat(
            known_spans,
            drop_overlapping_spans(
                find_format_spans(text, {None: CANDIDATE_FORMAT}), known_spans
            ),
        )

    def attach_patterns(spans: Column) -> Column:
        before = transform(
            spans,
            lambda s: span(greatest(s["start"] - CONTEXT_CHARS, lit(0)), s["start"]),
        )
        after = transform(spans, lambda s: span(s["end"], s["end"] + CONTEXT_CHARS))
        patterns = zip_with(
            extract_span_texts(text, before),
            extract_span_texts(text, after),
            _extract_context_patterns,
        )
        return zip_with(
            spans,
            patterns,
            lambda s, span_patterns: build_struct(span=s, patterns=span_patterns),
        )

    lowercased = translate("words", string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select(text_or_empty().alias("text"))
        .filter(may_have_identifier(text))
        .withColumn("key", text_hash())
        .select(
            "key",
            inline(let(let(find_format_spans(text), add_candidates), attach_patterns)),
        )
        .select("key", "span.*", inline("patterns"))
        .withColumn("pattern", concat_ws(" ", "side", lowercased))
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of each ``phrase`` (a unigram or bigram hash) and of any others in the same bucket."""
    next_word = coalesce(get("words", col("pos") + 1), lit(" "))
    bucket = pmod("phrase", lit(_PHRASE_SLOTS))
    return (
        docs.select(split(text_or_empty(), r"\s+").alias("words"))
        .select("words", posexplode_outer("words"))
        .select(
            stack(lit(2), xxhash64("col"), xxhash64("col", next_word)).alias("phrase")
        )
        .join(
            broadcast(phrases.select(bucket.alias("slot")).distinct()),
            bucket == col("slot"),
            "left_semi",
        )
        .groupBy("phrase")
        .count()
    )


def _select_candidate_patterns(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, int]:
    """Return the patterns that meet the ``support`` and selectivity thresholds, and their count."""
    support = count_distinct("value").alias("support")
    pattern_counts = mentions.groupBy("pattern").agg(
        support, count("*").alias("mentions")
    )
    supported, metrics = materialize_small(
        pattern_counts.filter(col("support") >= config.min_support)
    )

    words = split("words", " ")
    case_variants = (
        skew_join(
            mentions,
            supported,
            ["pattern"],
            ["key"],
            "inner",
            table_rows=metrics["rows"],
        )
        .select(*supported.columns, xxhash64(words[0], get(words, 1)).alias("phrase"))
        .distinct()
    )
    candidates, metrics = materialize_small(
        case_variants.join(_count_phrases(docs, case_variants), "phrase", "left")
        .groupBy(*supported.columns)
        .agg(zeroifnull(F.sum("count")).alias("uses"))
        .filter(col("mentions") >= config.min_selectivity * col("uses"))
        .select("pattern", "support")
    )
    return candidates, metrics["rows"]


def _select_most_likely_kind(scored: DataFrame, *keys: str) -> DataFrame:
    """Select the highest-``confidence`` ``kind`` per key. Ties go to the kind that sorts last."""
    return (
        scored.groupBy(*keys)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.*")
    )


def _bootstrap_trusted_patterns(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, int]:
    candidates, candidate_count = _select_candidate_patterns(docs, mentions, config)
    extra_seeds = [
        when(col("value").rlike(regex), kind) for kind, regex in config.seeds.items()
    ]
    # An identifier can be as long as its document, so hash it to bound the row size in the graph.
    edges, edge_metrics = materialize_small(
        skew_join(
            mentions,
            candidates,
            ["pattern"],
            ["key"],
            "inner",
            table_rows=candidate_count,
        )
        .groupBy("pattern", "support", xxhash64("value").alias("value"))
        .agg(F.max(coalesce("kind", *extra_seeds)).alias("seed"))
    )
    seeds = edges.select(
        "value", col("seed").alias("kind"), lit(1.0).alias("confidence")
    ).dropna()

    value_scores, trusted_count = seeds, 0
    for _ in range(max(1, config.rounds)):
        # Smooth by assuming one extra non-PII identifier, which lowers the confidence of low-support patterns.
        confident_patterns = (
            skew_join(
                edges,
                _select_most_likely_kind(value_scores, "value"),
                ["value"],
                ["pattern"],
                "inner",
                table_rows=edge_metrics["rows"],
            )
            .groupBy("pattern", "support", "kind")
            .agg(
                F.round(F.sum("confidence") / (col("support") + 1), 9).alias(
                    "confidence"
                )
            )
            .filter(col("confidence") >= config.min_confidence)
        )
        trusted, metrics = materialize_small(
            _select_most_likely_kind(confident_patterns, "pattern")
        )
        if metrics["rows"] == trusted_count:
            break
        trusted_count = metrics["rows"]
        # Noisy-OR: an identifier is non-PII only if every pattern that matches it is wrong.
        matches = skew_join(
            edges, trusted, ["pattern"], ["value"], "inner", table_rows=trusted_count
        )
        value_scores = seeds.union(
            matches.groupBy("value", "kind").agg(1 - product(1 - col("confidence")))
        )
    return trusted, metrics["rows"]


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """For review: each trusted ``pattern``, such as ``before write to``, with its ``confidence`` and ``kind``."""
    return _bootstrap_trusted_patterns(
        docs, materialize(_extract_mentions(docs))[0], config
    )[0]


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the packed rows with format-matched (``shaped``) and pattern-matched (``discovered``) spans."""
    mentions, _ = materialize(_extract_mentions(docs))
    trusted, trusted_count = _bootstrap_trusted_patterns(docs, mentions, config)
    unclassified = mentions.filter(isnull("kind")).drop("kind")
    matches = skew_join(
        unclassified, trusted, ["pattern"], ["key"], "inner", table_rows=trusted_count
    )
    discovered, metrics = materialize_small(
        _select_most_likely_kind(matches, "key", "start", "end", "value")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end", "kind", "value"))).alias(
                "discovered"
            )
        ),
        bytes=zeroifnull(F.sum(octet_length(to_json("discovered")))),
    )
    packed = pack(
        docs,
        doc_id=col("doc_id"),
        key=text_hash(),
        shaped=find_format_spans(text_or_empty()),
    )
    joined = skew_join(
        packed,
        discovered,
        ["key"],
        ["doc_id"],
        table_rows=metrics["rows"],
        table_bytes=metrics["bytes"],
    )
    return joined.withColumn("discovered", coalesce("discovered", empty_spans()))


def with_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add two arrays of PII spans to every row, replacing any columns with the same names.

    ``shaped`` holds email addresses, IP addresses, card numbers and phone numbers. ``discovered`` holds further
    matches from patterns learned on the same documents; these never overlap a ``shaped`` span. Null text has no spans.
    Identical texts get identical spans regardless of id, and duplicates do not increase a pattern's support.
    """
    return unpack_columns(
        _with_spans(docs, config), shaped=col("shaped"), discovered=col("discovered")
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<email>``, preserving all rows, columns and nulls."""
    redacted = redact(col("row.text").cast("string"), concat("shaped", "discovered"))
    return unpack_columns(
        _with_spans(docs, config).select(
            col("row").withField("text", redacted).alias("row")
        )
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``PII_FORMATS`` order, then other kinds by name."""

    def build_sort_key(pii_span: Column) -> Column:
        rank = array_position(lit(list(PII_FORMATS)), pii_span["kind"])
        return build_struct(
            other=rank == 0,
            place=rank,
            kind=pii_span["kind"],
            start=pii_span["start"],
            end=pii_span["end"],
        )

    sorted_spans = sort_array(transform(spans, build_sort_key))
    return array_join(
        transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, with a SHA-256 digest of the format-matched spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("shaped", lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return with_personal_data(
        documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, PII_FORMATS),
        sha2(_format_spans(col("shaped")), 256).alias("base_sha256"),
        _format_spans(concat("shaped", "discovered")).alias("spans"),
        size("discovered").cast("bigint").alias("n_discovered"),
    )

"""Synthetic texts and DataFrames for tests. All words, names and numbers are fictitious."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu")
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key node size label score count _salt shard block epoch shaped a.b".split()
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\x00 \x00\x00",
    "ÄÖ İ ß 😀 😀  ",
    "y" * 300_000,
    LONG_TEXT,
]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus with edge-case texts, a duplicated row, a null ID and the conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50, 30)),
        (50, generate_text(50, 30)),
        (None, generate_text(51, 30)),
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

"""Detect and remove documents that contain benchmark text, using the positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from coinassay.llm.corpus import documents, pack, read_table, text_hash, unpack_columns
from coinassay.llm.positional_index import build_index, get_indexed_documents, search
from coinassay.operators.skew import skew_join
from coinassay.session import materialize_small


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A match is an occurrence of ``window`` words of a benchmark item with at most ``slop`` other words in between.
    A document is contaminated if it has matches and they cover at least ``min_percent`` of its words.
    """

    window: int = 13
    slop: int = 0
    min_percent: int = 5


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted matched ids) and ``contaminated`` per indexed row.

    A null document or item text has no words. Duplicate documents each get a row, and duplicate items count
    once. An item with a null id counts towards ``n_hit`` but is omitted from ``items``. Other columns are ignored.
    """
    row_keys = ["shard", "slot"]
    preceding_window = (
        Window.partitionBy(*row_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        search(index, benchmark, rule.window, rule.slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy(*row_keys)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    n_hit = zeroifnull("n_hit")
    joined = get_indexed_documents(index).join(hits, row_keys, "left")
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("items", array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows are matched by text, regardless of their id."""
    contamination = compute_contamination(
        build_index(docs.select(text_hash().alias("doc_id"), "text")), benchmark, rule
    )
    contaminated_keys, metrics = materialize_small(
        contamination.filter("contaminated")
        .select(col("doc_id").alias("key"))
        .distinct()
    )
    packed_df = pack(docs, doc_id=col("doc_id"), key=text_hash())
    return unpack_columns(
        skew_join(
            packed_df,
            contaminated_keys,
            ["key"],
            ["doc_id"],
            "left_anti",
            table_rows=metrics["rows"],
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    contamination = compute_contamination(
        build_index(documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    item_columns = size("items").cast("bigint").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )

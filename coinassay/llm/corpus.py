"""Readers for the text corpus tables, and helpers shared by their operators.

==================  =============================================================
``documents``       ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``          ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset
``benchmark``       ``item_id``, ``text``: test items that must not be trained on
``conversations``   ``conv_id``, ``turn``, ``role``, ``text``
==================  =============================================================
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    create_map,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from coinassay.session import materialize_small
from coinassay.sources.inputs import input_path
from coinassay.storage import files

# A Parquet file of up to this size is usually one row group, which a single task would read.
ROW_GROUP_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A single small file is repartitioned, as downstream work costs far more than the read."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and files.size(spark, input_path(data_dir, "documents")) <= ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return a 128-bit content hash. Unlike an id, it is never null and in practice unique to each distinct text."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and append ``results``, which replace any columns of the same name."""
    original_columns = [
        col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *original_columns, *[column.alias(name) for name, column in results.items()]
    )


def prepare_binary_labels(
    labels: DataFrame, column: str
) -> tuple[DataFrame, dict[bool, int]]:
    """Return one ``label`` per ``doc_id`` and the class counts. Nulls are dropped; conflicts resolve to true."""
    valid_labels = labels.select(
        "doc_id", col(column).cast("boolean").alias("label")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    materialized, metrics = materialize_small(deduplicated, ones=count_if("label"))
    return materialized, {
        True: metrics["ones"],
        False: metrics["rows"] - metrics["ones"],
    }


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, class_sizes: Mapping[Hashable, int], limit: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` labelled documents, returning ``doc_id``, ``label`` and ``text``.

    A document's sampling probability is inversely proportional to the size given for its label. Pass the true
    class sizes for a balanced sample, or their total for every label for a uniform sample.
    """
    size_by_label = create_map(
        *[
            lit(part)
            for label, size in class_sizes.items()
            for part in (label, float(size))
        ]
    )
    sample_key = (xxhash64("doc_id") / 2.0**64 + 0.5) * size_by_label[col("label")]
    candidates = labels.select("doc_id", "label", sample_key.alias("draw")).filter(
        col("draw") <= 2 * limit
    )
    sampled = candidates.orderBy("draw", "doc_id", "label").limit(limit)
    first_record = F.min(struct("label", text_or_empty().alias("text"))).alias("first")
    joined = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return joined.groupBy("doc_id").agg(first_record).select("doc_id", "first.*")

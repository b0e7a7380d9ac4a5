"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so executor loss does not recompute earlier stages.

Every stage handles nulls in any column, duplicate rows, extra columns and empty input. All stages except the
last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from coinassay.llm.corpus import documents, read_table
from coinassay.llm.decontamination import drop_contaminated
from coinassay.llm.mixing import mix_sources
from coinassay.llm.near_duplicates import drop_near_duplicates
from coinassay.llm.personal_data import redact_personal_data
from coinassay.llm.toxicity import drop_toxic, fit_toxicity
from coinassay.session import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 7 MB unless already configured, as the JVM and Python each buffer several batches."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "7m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is scored as empty."""
    _configure_arrow_batch_size(spark)
    return drop_toxic(
        docs,
        fit_toxicity(documents(spark, sf_dir), read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping the lowest-ID row per cluster. Documents with no words are retained."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are retained."""
    _configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped; rows with null text are unchanged."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources, using the remaining word count as the budget.

    Returns one row per sampled copy of a document. Documents with no words are excluded.
    """
    _configure_arrow_batch_size(spark)
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Order the result by ``position`` for training."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir))
    return docs

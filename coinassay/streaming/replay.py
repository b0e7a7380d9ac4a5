"""Backfill a live table by replaying stored history in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coinassay.session import run_in_parallel, new_scratch_path
from coinassay.sources.inputs import split_by_arrival_time, input_path, read_input
from coinassay.streaming.live import LiveTable

DEFAULT_REPLAY_BATCHES = 3


def replay_history(
    table: LiveTable,
    data_dir: str,
    landing_dir: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Write the history to ``landing_dir`` in batches. After each one, the stream resumes, catches up and stops."""
    batches = {
        name: split_by_arrival_time(
            read_input(table.spark, data_dir, name), num_batches
        )
        for name in table.inputs
    }

    def write_batch(name: str, index: int) -> None:
        batches[name][index].select(*table.inputs[name]).write.mode("append").parquet(
            input_path(landing_dir, name)
        )

    for index in range(num_batches):
        run_in_parallel(
            table.spark, *[partial(write_batch, name, index) for name in table.inputs]
        )
        table.catch_up(landing_dir)


def replay_and_read(
    spark: SparkSession, data_dir: str, table_cls: type[LiveTable]
) -> DataFrame:
    """Replay the full history in ``data_dir`` into a new ``table_cls`` instance and return its contents."""
    root = new_scratch_path(spark, "stream")
    table = table_cls(spark, root)
    replay_history(table, data_dir, f"{root}/inbox")
    return table.read()

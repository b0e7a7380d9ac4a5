"""Run coordination: a lease-based write lock and progress checkpoints for runs and loads."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from coinassay.storage import files
from coinassay.storage.lake import Lake

DEFAULT_LEASE = timedelta(hours=6)


class RunInProgress(RuntimeError):
    """Raised when another run holds the lake's write lock."""


@contextmanager
def exclusive_run(
    lake: Lake, lease: timedelta = DEFAULT_LEASE
) -> Iterator[Callable[[], None]]:
    """Acquire the lake's write lock for one run and yield a function that renews the lease.

    Locks are numbered sequentially. The next lock can be acquired once the previous one is released
    or has not been renewed within ``lease``, e.g. because its process was killed. If two runs race
    for the same lock, the file system lets only one create the lock file.
    """
    spark = lake.spark
    lock_dir = f"{lake.root}/_runs/turns"
    lock_ids = [
        int(path.rpartition("/")[2].removesuffix(".held"))
        for path in files.glob_paths(spark, f"{lock_dir}/*.held")
    ]
    last_id = max(lock_ids, default=0)
    if last_id and not files.exists(spark, f"{lock_dir}/{last_id}.released"):
        idle_time = timedelta(
            seconds=time.time()
            - files.get_modification_time(spark, f"{lock_dir}/{last_id}.held")
        )
        if idle_time < lease:
            raise RunInProgress(
                f"{lake.root} is held by a run that was last active {idle_time} ago"
            )
    lock_path = f"{lock_dir}/{last_id + 1}.held"
    try:
        files.write_text(
            spark, lock_path, spark.sparkContext.applicationId, overwrite=False
        )
    except FileExistsError:
        raise RunInProgress(f"Another run has just taken {lake.root}") from None

    def renew_lease() -> None:
        if files.exists(spark, f"{lock_dir}/{last_id + 2}.held"):
            raise RunInProgress(
                f"This run's lease ran out and another run has taken {lake.root}"
            )
        files.write_text(spark, lock_path, spark.sparkContext.applicationId)

    try:
        yield renew_lease
    finally:
        files.write_text(spark, f"{lock_dir}/{last_id + 1}.released")


class RunCheckpoint:
    """A small JSON checkpoint in the lake. Steps are idempotent, so a file corrupted by a crash is ignored."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.spark = lake.spark
        self.path = f"{lake.root}/_runs/{name}.json"

    def load(self) -> dict[str, Any]:
        if not files.exists(self.spark, self.path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, self.path))
        except (json.JSONDecodeError, files.CorruptFileError):
            return {}

    def save(self, state: dict[str, Any]) -> None:
        files.write_text(self.spark, self.path, json.dumps(state, indent=2))

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from coinassay.functions.times import ALL_DATES, DateRange
from coinassay.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    drop_materialized,
    get_shared_dir,
)
from coinassay.storage.compaction import compact, get_partition_stats
from coinassay.storage.runs import RunCheckpoint, RunInProgress, exclusive_run
from coinassay.storage.tables import DatePartitionedTable, SnapshotTable, WriteResult
from tests.support import get_file_mtimes, make_df, to_sorted_tuples

MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))
SCHEMA = "value int, date date"


@pytest.fixture(params=["parquet", "orc"])
def dated(request, spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, file_format=request.param
    )
    assert table.replace(
        make_df(spark, SCHEMA, [(1, MON), (2, TUE), (3, WED)])
    ) == WriteResult(3, {MON, TUE, WED})
    return table


def test_replace_overwrites_only_partitions_in_input(spark, dated):
    monday_mtimes = get_file_mtimes(f"{dated.path}/date={MON}")
    dated.replace(make_df(spark, SCHEMA, [(8, TUE), (9, TUE)]))
    assert to_sorted_tuples(dated.read()) == [(1, MON), (3, WED), (8, TUE), (9, TUE)]
    assert (
        monday_mtimes and get_file_mtimes(f"{dated.path}/date={MON}") == monday_mtimes
    )


def test_covered_partition_without_new_rows_is_cleared_and_skipped_by_read_latest(
    spark, dated
):
    dated.replace(make_df(spark, SCHEMA, [(8, TUE)]), covering=DateRange(first=TUE))
    assert to_sorted_tuples(dated.read()) == [(1, MON), (8, TUE)]
    assert to_sorted_tuples(dated.read_latest()) == [(8, TUE)]


def test_read_prunes_partitions_by_date(dated):
    assert [Path(file).parent.name for file in dated.read({TUE}).inputFiles()] == [
        f"date={TUE}"
    ]


def test_unwritten_tables_read_as_empty(spark, tmp_path):
    partitioned = DatePartitionedTable(spark, f"{tmp_path}/a", SCHEMA)
    snapshot = SnapshotTable(spark, f"{tmp_path}/b", SCHEMA)
    assert partitioned.replace(partitioned.empty(), covering=ALL_DATES).rows == 0
    for df in (partitioned.read(), partitioned.read_latest(), snapshot.read()):
        assert df.dtypes == [("value", "int"), ("date", "date")] and df.isEmpty()


def test_failed_snapshot_write_is_not_visible_to_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    previous_df = table.read()
    failing_expr = when(col("id") < 7, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(spark.range(8).select(failing_expr.alias("id")))
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    assert table.replace(table.read().filter("id = 1")) == 1
    assert to_sorted_tuples(table.read()) == [(1,)]
    assert to_sorted_tuples(previous_df) == [(0,), (1,)]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1), version=4)
    with pytest.raises(ValueError, match="cannot follow"):
        table.replace(spark.range(2), version=4)


def test_retention_keeps_recent_versions_and_versions_from_earlier_runs(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for row_count in range(1, 7):
        previous_df = table.read()
        table.replace(spark.range(row_count, numPartitions=1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={n}" for n in (0, 4, 5, 6)
    ]
    assert previous_df.count() == 5


def test_drop_materialized_only_deletes_dataframes_returned_by_materialize(
    spark, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/own")
    materialized_df, _ = materialize(spark.range(1))
    paths = [Path(path.removeprefix("file:")) for path in materialized_df.inputFiles()]
    drop_materialized(
        spark.read.parquet(f"{tmp_path}/own"), materialized_df.filter("id = 0")
    )
    assert get_file_mtimes(tmp_path) and all(path.exists() for path in paths)
    drop_materialized(materialized_df)
    assert not any(path.exists() for path in paths)


def test_compacts_closed_partitions_to_target_file_size_and_preserves_rows(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    target_bytes = 40_000
    date_col = (
        when(col("id") % 100 == 0, MON).when(col("id") % 100 == 1, WED).otherwise(TUE)
    )
    df = spark.range(40_000, numPartitions=16).select(
        F.hash(col("id") % 39_000).alias("value"), date_col.alias("date")
    )
    table.replace(df, regroup=False)
    open_partition_mtimes = get_file_mtimes(tmp_path / f"date={WED}")

    assert compact(table, target_bytes) == {MON, TUE}
    assert {day: stats.files for day, stats in get_partition_stats(table).items()} == {
        MON: 1,
        TUE: 5,
        WED: 16,
    }
    assert (
        to_sorted_tuples(table.read()) == to_sorted_tuples(df)
        and get_file_mtimes(tmp_path / f"date={WED}") == open_partition_mtimes
    )
    compacted_mtimes = get_file_mtimes(tmp_path)
    assert (
        compact(table, target_bytes) == set()
        and get_file_mtimes(tmp_path) == compacted_mtimes
    )


def test_run_lock_is_exclusive_and_released_on_failure(lake):
    with pytest.raises(ZeroDivisionError), exclusive_run(lake):
        with pytest.raises(RunInProgress), exclusive_run(lake):
            pass
        raise ZeroDivisionError
    with exclusive_run(lake) as renew_lease:
        renew_lease()


def test_expired_lease_cannot_be_renewed_after_takeover(lake):
    with exclusive_run(lake) as renew_lease, exclusive_run(lake, lease=timedelta(0)):
        with pytest.raises(RunInProgress, match="lease ran out"):
            renew_lease()


def test_truncated_checkpoint_loads_as_empty(lake):
    checkpoint = RunCheckpoint(lake, "load")
    checkpoint.save({"read_through": 7})
    assert checkpoint.load() == {"read_through": 7}
    # Deliberately truncated JSON, simulating a crash mid-write.
    Path(checkpoint.path).write_text('{"read_thr')
    assert checkpoint.load() == {}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df, metrics = materialize(spark.range(5), total=F.sum("id"))
    assert metrics == {"rows": 5, "total": 10}
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file for file in df.inputFiles()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(cluster_session)

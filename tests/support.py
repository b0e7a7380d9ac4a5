"""Helpers for comparing Spark results with reference SQL and writing small input tables."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinassay import definitions
from coinassay.sources.inputs import INPUT_SCHEMAS, input_path


def sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    """Parse a string such as ``03-01 12:30`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables as Parquet. Omitted tables are empty and omitted columns are null. Requires a SparkSession."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL queries in DuckDB."""
    return run_sql(data_dir, definitions.build_query(name))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamp columns cast to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates small floating-point differences."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is None, str(value))
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return [
            exact_key,
            [
                f"{value:.6e}" if isinstance(value, float) else str(value is None)
                for value in row
            ],
        ]

    return sorted((tuple(row.values()) for row in records(data)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    mismatches = [
        pair
        for pair in zip(to_sorted_tuples(actual), to_sorted_tuples(expected))
        if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {actual.num_rows} rows differ; first actual and expected: {mismatches[0]}"


def submit_selected_jobs(
    request, jobs: Mapping[str, Callable], *args
) -> Iterator[dict[str, Future]]:
    """Submit the jobs named by the module's selected tests. They run concurrently because each mostly waits."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.callspec.params
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(*args).toArrow(), jobs[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).glob("**/part-*")
    }


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def listing(
    record_id: int, coin: str, when: str, price: float | None = 1.0, **more
) -> dict:
    """Build a market record ingested and landed at ``when``. Fields in ``more`` override the defaults."""
    fields = {
        "record_id": record_id,
        "id": coin,
        "symbol": coin,
        "name": coin.title(),
        "current_price": price,
    }
    return (
        fields
        | {"ingestion_timestamp": at(when), "landed_at": at(when), "source": "markets"}
        | more
    )


def ticker(record_id: int, pair: str, when: str, price: object = 1, **more) -> dict:
    """Build a ticker record ingested and landed at ``when``. Fields in ``more`` override the defaults."""
    fields = {"record_id": record_id, "symbol": pair, "last_price": str(price)}
    return (
        fields
        | {
            "ingestion_timestamp": at(when),
            "landed_at": at(when),
            "source": "ticker_24h",
        }
        | more
    )


def payload(
    payload_id: int, when: str, body: object, http_status: int | None = 200
) -> dict:
    """Build a landed API response. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "run_at": at(when),
        "page": 1,
        "http_status": http_status,
        "body": text,
    }


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return make_df(spark, INPUT_SCHEMAS[table_name], rows)

"""Poll a feed's pages and land every response as received. Validation happens in the raw stage."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, unix_seconds
from pyspark.sql.types import StructType

from coinassay.functions.times import as_utc
from coinassay.sources.feeds import Feed
from coinassay.sources.inputs import INPUT_SCHEMAS, input_path

# A payload ID combines the run's epoch second with the request index in that run, so later payloads get higher IDs.
CALLS_PER_RUN = 2**15

# Pickle this module by value so that executors can run its task functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint with rate limit and retry settings. ``{page}`` in ``url`` is the 1-based page number.

    ``parameters`` are appended to the query string; those already present in the URL take precedence.
    """

    url: str
    pages: int = 1
    calls_per_minute: float = 60
    connections: int = 1
    tries: int = 3
    timeout_seconds: float = 30
    parameters: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.pages > 1 and self.address(1) == self.address(2):
            raise ValueError("To ask for several pages, put {page} in the URL")
        if self.pages * self.tries > CALLS_PER_RUN:
            raise ValueError(f"A run can make {CALLS_PER_RUN} calls at most")

    def address(self, page: int) -> str:
        parts = urlsplit(self.url.replace("{page}", str(page)))
        url_params = dict(parse_qsl(parts.query, keep_blank_values=True))
        extra_params = {
            key: value.replace("{page}", str(page))
            for key, value in self.parameters.items()
            if key not in url_params
        }
        return parts._replace(
            query="&".join(filter(None, [parts.query, urlencode(extra_params)]))
        ).geturl()

    def ask(self, page: int) -> Iterator[tuple[int | None, str | None]]:
        """Fetch a page, yielding each attempt's status and body. Retry network errors, 429 and 5xx with backoff."""
        for attempt in range(self.tries):
            sleep(2**attempt * self.connections * 60 / self.calls_per_minute)
            status, body = self._get(self.address(page))
            yield status, body
            if status is not None and status != 429 and status < 500:
                return

    def _get(self, url: str) -> tuple[int | None, str | None]:
        try:
            try:
                response = urlopen(url, timeout=self.timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                # A file: URL has no status code.
                return response.status or 200, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


def poll(spark: SparkSession, endpoint: Endpoint, run_time: datetime) -> DataFrame:
    """Return one payload row per page and attempt.

    Requests run on the executors, one connection per task, every time the DataFrame is evaluated.
    """

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_type = pa.struct(
            {
                "page": pa.int32(),
                "attempt": pa.int32(),
                "http_status": pa.int32(),
                "body": pa.string(),
            }
        )
        for page in (page for batch in batches for page in batch["id"].to_pylist()):
            attempts = [
                (page, attempt, *result)
                for attempt, result in enumerate(endpoint.ask(page))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(attempts, response_type))

    pages = spark.range(1, endpoint.pages + 1, numPartitions=endpoint.connections)
    run_at = lit(as_utc(run_time))
    payload_id = (
        unix_seconds(run_at) * CALLS_PER_RUN
        + (col("page") - 1) * endpoint.tries
        + col("attempt")
    )
    responses = pages.mapInArrow(
        fetch_pages, "page int, attempt int, http_status int, body string"
    )
    return responses.select(
        payload_id.alias("payload_id"),
        run_at.alias("run_at"),
        "page",
        "http_status",
        "body",
    )


def ingest_feed(
    spark: SparkSession,
    landing: str,
    feed: Feed,
    endpoint: Endpoint,
    run_time: datetime,
) -> int:
    """Poll a feed, append the responses to its payload table, and return the number of pages fetched successfully."""
    observation = Observation()
    success_count = count_if(col("http_status").between(200, 299)).alias("answered")
    payloads = poll(spark, endpoint, run_time).to(
        StructType.fromDDL(INPUT_SCHEMAS[feed.payload_table])
    )
    payloads.observe(observation, success_count).write.mode("append").parquet(
        input_path(landing, feed.payload_table)
    )
    return observation.get["answered"]

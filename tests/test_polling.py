"""Tests for feed polling, using local files and mocked HTTP responses."""

from __future__ import annotations

import io
import json
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from coinassay.plans.bronze import load_feed
from coinassay.sources import polling
from coinassay.sources.feeds import MARKETS, ListingRequest
from coinassay.sources.payloads import read_payloads
from coinassay.sources.polling import Endpoint, ingest_feed
from tests.support import at, to_sorted_tuples


def test_ingestion_loads_pages_and_quarantines_failures(spark, lake, tmp_path):
    for page in (1, 3):
        (tmp_path / f"{page}.json").write_text(json.dumps([{"id": f"coin-{page}"}]))
    endpoint = Endpoint(
        f"{tmp_path.as_uri()}/{{page}}.json",
        pages=3,
        calls_per_minute=1e6,
        connections=2,
        tries=2,
    )
    for run_time in (at("03-01 00:00"), at("03-01 00:00:01")):
        assert (
            ingest_feed(spark, f"{tmp_path}/landing", MARKETS, endpoint, run_time) == 2
        )
    payloads_df = read_payloads(spark, f"{tmp_path}/landing", MARKETS)
    assert (
        payloads_df.select("payload_id").distinct().count() == payloads_df.count() == 8
    )

    load_feed(lake, MARKETS, payloads_df)
    bronze_df = lake.bronze["markets"].read().select("id", "ingestion_timestamp")
    assert to_sorted_tuples(bronze_df) == [("coin-1", run_time), ("coin-3", run_time)]
    assert (
        to_sorted_tuples(lake.quarantine["markets"].read().select("reason"))
        == [("http_error",)] * 4
    )


@pytest.mark.parametrize(
    ("statuses", "tried"),
    [
        ([200, 200], 1),
        ([404, 200], 1),
        ([429, None, 200], 3),
        ([503, 503, 503, 200], 3),
    ],
)
def test_retries_only_transient_failures_with_exponential_backoff(
    monkeypatch, statuses, tried
):
    status_iter, delays = iter(statuses), []

    def fake_urlopen(url, timeout):
        status = next(status_iter)
        body = io.BytesIO(b"body")
        if status == 200:
            return addinfourl(body, {}, url, status)
        raise HTTPError(url, status, "refused", {}, body) if status else TimeoutError()

    monkeypatch.setattr(polling, "urlopen", fake_urlopen)
    monkeypatch.setattr(polling, "sleep", delays.append)
    responses = list(Endpoint("https://feed.invalid", calls_per_minute=30).ask(1))
    assert responses == [(status, status and "body") for status in statuses[:tried]]
    assert delays == [2, 4, 8][:tried]


def test_pagination_requires_page_placeholder_in_url():
    with pytest.raises(ValueError, match="page"):
        Endpoint("https://feed.invalid", pages=2)


def test_listing_requests_all_change_windows_and_url_params_take_precedence():
    endpoint = Endpoint(
        "https://feed.invalid/coins?per_page=50",
        pages=2,
        parameters=ListingRequest().parameters(),
    )
    assert endpoint.address(2) == (
        "https://feed.invalid/coins?per_page=50&vs_currency=usd&order=market_cap_desc&page=2"
        "&price_change_percentage=1h%2C24h%2C7d"
    )

"""HTTP and recorded response sources for requests to a venue or a chat service.

A source takes one row per request, with a ``url``, and adds fetched_at, http_status and payload.
Payloads are returned unparsed. Failed requests also produce rows, which are handled when decoded.
"""

import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from marketscreen.operators.ranking import keep_first_per_key

Source = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = "fetched_at bigint, http_status int, payload string"
_URL_SAFE_CHARS = "%/:=&?~+!$,;@()*[]"


def recorded_source(recorded_df: DataFrame) -> Source:
    """Create a source that returns each candle request's latest recorded response, or nulls."""
    join_keys = ["symbol", "request_limit"]
    latest_df = keep_first_per_key(
        recorded_df, join_keys, [desc("fetched_at"), desc("response_id")]
    )
    responses_df = latest_df.select(*join_keys, "fetched_at", "http_status", "payload")
    return lambda requests_df: requests_df.join(responses_df, join_keys, "left")


def http_source(
    connections: int = 8,
    *,
    prefix: str = "",
    lane: str = "url",
    attempts: int = 3,
    pause: float = 1.0,
    timeout: float = 10.0,
    open_url: Callable = urlopen,
) -> Source:
    """Create a source that sends HTTP requests from the executors.

    Concurrency is capped at ``connections`` to respect rate limits. Connection failures, 5xx and
    429 responses are retried with exponential backoff, starting at ``pause`` seconds. Requests with
    the same value in the ``lane`` column share a partition and are sent sequentially, sorted by all
    columns. ``prefix`` is prepended to every URL; secrets in it do not appear in query plans or
    event logs.

    Requests with a ``body`` use POST. If the first column is ``series``, requests in a series depend
    on one another: once one fails to return 200, the rest are skipped and produce no rows.
    """
    if connections < 1 or attempts < 1:
        raise ValueError("connections and attempts must be at least 1")

    def send_request(request: dict) -> tuple[int | None, str | None]:
        url = quote(prefix + request["url"], safe=_URL_SAFE_CHARS)
        body_kwargs = {"data": request["body"].encode()} if "body" in request else {}
        try:
            try:
                response = open_url(url, timeout=timeout, **body_kwargs)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None

    def send_with_retries(request: dict) -> dict[str, object]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            status, payload = send_request(request)
            if payload is not None and status != 429 and (status or 0) < 500:
                break
        return {
            "fetched_at": time.time_ns() // 10**6,
            "http_status": status,
            "payload": payload,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = {
            "fetched_at": pa.int64(),
            "http_status": pa.int32(),
            "payload": pa.string(),
        }
        failed_series = []
        for batch in batches:
            schema = pa.schema([*batch.schema, *response_fields.items()])
            for request in batch.to_pylist():
                if request.get("series") in failed_series:
                    continue
                response_row = request | send_with_retries(request)
                if "series" in request and response_row["http_status"] != 200:
                    failed_series = [request["series"]]
                yield pa.RecordBatch.from_pylist([response_row], schema)

    def fetch_responses(requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        partitioned_df = requests_df.repartition(
            connections, lane
        ).sortWithinPartitions(requests_df.columns)
        return partitioned_df.mapInArrow(fetch_partition, schema)

    return fetch_responses

"""Client for calling an external scoring service from the executors."""

import os
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched, groupby
from operator import itemgetter
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Status code and body. Both are None if no response was received.
Response = tuple[int | None, str | None]
# Sends one request, given the conversion type and request body.
Endpoint = Callable[[str, str], Response]

API_KEY_HEADER = "x-api-key"
# Connection failures, rate limiting and server errors may be transient; other client errors are not.
RETRYABLE_STATUS_CODES = (None, 429, 500, 502, 503, 504)

_RESPONSE_BATCH_SIZE = 100
_RESPONSE_SCHEMA = (
    "batch_id BIGINT, status_code INT, body STRING, received_at TIMESTAMP_NTZ"
)


def http_endpoint(
    url: str, api_key_env_var: str | None = None, timeout_seconds: float = 60
) -> Endpoint:
    """Return an endpoint that POSTs JSON to ``url``, with the conversion type as the ``conv_type_id`` query parameter.

    The API key is read from ``api_key_env_var`` in the executor environment, keeping it out of query plans and logs.
    """
    if parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"{url!r} is not an HTTP address")

    def post(conversion_type: str, body: str) -> Response:
        request_url = f"{url}{'&' if '?' in url else '?'}{parse.urlencode({'conv_type_id': conversion_type})}"
        http_request = request.Request(
            request_url, body.encode(), {"Content-Type": "application/json"}
        )
        if api_key_env_var:
            http_request.add_unredirected_header(
                API_KEY_HEADER, os.environ[api_key_env_var]
            )
        try:
            try:
                response = request.urlopen(http_request, timeout=timeout_seconds)
            except error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    return post


def with_retries(
    endpoint: Endpoint, attempts: int, pause_seconds: float = 1
) -> Endpoint:
    """Wrap ``endpoint`` to retry transient failures with exponential backoff and return the last response."""

    def call_with_retries(conversion_type: str, body: str) -> Response:
        status_code, response_body = endpoint(conversion_type, body)
        for retry in range(attempts - 1):
            if status_code not in RETRYABLE_STATUS_CODES:
                break
            time.sleep(pause_seconds * 2**retry)
            status_code, response_body = endpoint(conversion_type, body)
        return status_code, response_body

    return call_with_retries


def fetch_responses(
    requests_df: DataFrame, endpoint: Endpoint, max_connections: int
) -> DataFrame:
    """Fetch the response to each request, with at most ``max_connections`` concurrent calls.

    Every evaluation resends the requests, so write the result before using it. A retried task also resends its requests.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        responses = (
            send_request(*key, group)
            for key, group in groupby(parts, itemgetter("batch_id", "conv_type_id"))
        )
        for response_batch in batched(responses, _RESPONSE_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(response_batch), schema)

    def send_request(batch_id: int, conv_type_id: str, parts: Iterator[dict]) -> dict:
        response = endpoint(conv_type_id, "".join(part["body"] for part in parts))
        return dict(
            zip(
                schema.names,
                (batch_id, *response, datetime.now(UTC).replace(tzinfo=None)),
            )
        )

    partitioned_df = requests_df.repartitionById(
        max_connections, (F.col("batch_id") % max_connections).cast("int")
    )
    return partitioned_df.sortWithinPartitions("batch_id", "part").mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )

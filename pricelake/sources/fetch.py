"""Parallel, fault-isolated calls to the price provider.

Each planned endpoint is fetched once inside a Spark task (``mapInPandas``);
the partition count bounds the number of concurrent calls.  A failed call
never fails the job: it becomes a row with a NULL or error status and the
error text, so failures are counted and reported instead of skipped.

The transport is injected: any picklable callable ``endpoint -> (status_code,
body)`` that raises on transport errors.  ``HttpTransport`` is the real one.
``plans.refresh.land_payloads`` writes the responses once; without it every
action fetches again.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.ranking import dense_codes

FETCH_SCHEMA = "payload_id long, endpoint string, fetched_at timestamp_ntz, status_code int, body string, error string"

# Responses that a task holds before it hands them on.
HELD = 500

Transport = Callable[[str], tuple]


class HttpTransport:
    """GET ``{base_url}/{endpoint}`` with key and host headers and a timeout."""

    def __init__(self, base_url: str, api_key: str, host: str | None = None, timeout: float = 30.0):
        if not api_key:
            raise ValueError("an API key is required")
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.host = host
        self.timeout = timeout

    def __call__(self, endpoint: str) -> tuple:
        request = urllib.request.Request(f"{self.base_url}/{endpoint}")
        request.add_header("x-rapidapi-key", self.api_key)
        if self.host:
            request.add_header("x-rapidapi-host", self.host)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch[low : low + HELD] for batch in batches for low in range(0, len(batch), HELD)):
            out = []
            for payload_id, endpoint in zip(part["payload_id"], part["endpoint"], strict=True):
                fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(endpoint)
                    error = None if status == 200 else f"HTTP {status} for {endpoint}"
                except Exception as exc:  # a failed call is a row, never a failed task
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((payload_id, endpoint, fetched_at, status, body, error))
            yield pd.DataFrame(out, columns=["payload_id", "endpoint", "fetched_at", "status_code", "body", "error"]).astype(
                {"status_code": "Int32"}
            )

    return run


def fetch_payloads(plan: DataFrame, transport: Transport, concurrency: int = 8, first_id: int = 0) -> DataFrame:
    """Fetch every endpoint of ``plan`` once; one row per call with status, body and error.

    ``payload_id`` numbers the calls from ``first_id`` in endpoint order.
    """
    numbered = dense_codes(plan, "endpoint").select((F.col("code") + F.lit(first_id)).alias("payload_id"), "endpoint")
    return numbered.repartition(concurrency, "endpoint").mapInPandas(_fetch_partition(transport), FETCH_SCHEMA)

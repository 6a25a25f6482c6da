"""HTTP source: one GET per planned period, run on the executors.

``fetch_periods`` spreads the plan over ``parallelism`` tasks, which caps the
number of concurrent requests the API sees.  Each task sends its requests with a
timeout.  Transient failures (timeouts, resets, resolver errors, responses cut short, 429 and
5xx) are sent again in rounds: each round waits once, longer every time, and then sends only what failed
in the one before, so an outage costs a task a few waits and not one per period.  Every attempt becomes one output
row, so failures are data for the triage and the audit rather than exceptions that end the run.

A *transport* is any picklable callable ``transport(url, timeout) -> (status,
body)`` that raises ``OSError`` or ``HTTPException`` when no whole response arrives; the default uses
``urllib``.  Tests pass a transport that serves fixture bodies.
"""

from __future__ import annotations

import datetime
import http.client
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = (
    "series string, year int, url string, attempt int, requested_at timestamp_ntz, "
    "status int, body string, error string"
)


# Characters of bodies that a task holds before it hands them on.
HELD_CHARS = 8_000_000


def _decoded(response) -> str:
    """The body as text: by its declared character set, else UTF-8, else one character a byte."""
    body = response.read()
    for charset in (response.headers.get_content_charset(), "utf-8"):
        try:
            return body.decode(charset)
        except (LookupError, TypeError, UnicodeDecodeError):
            continue
    return body.decode("latin-1")


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, _decoded(resp)
    except urllib.error.HTTPError as e:
        return e.code, _decoded(e)


def _retryable_status(status: int) -> bool:
    return status == 429 or 500 <= status < 600


def _fetch_partition(
    transport: Callable[[str, float], tuple[int, str]],
    timeout: float,
    max_attempts: int,
    backoff: float,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def table(rows: list[tuple]) -> pd.DataFrame:
        columns = ["series", "year", "url", "attempt", "requested_at", "status", "body", "error"]
        return pd.DataFrame(rows, columns=columns).astype({"status": "Int32", "year": "int32", "attempt": "int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plan in batches:
            rows, held = [], 0
            due = list(zip(plan["series"], plan["year"], plan["url"]))
            for attempt in range(1, max_attempts + 1):
                if attempt > 1:
                    time.sleep(backoff * 2 ** (attempt - 2))
                failed = []
                for series, year, url in due:
                    at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                    status, body, error = None, None, None
                    try:
                        status, body = transport(url, timeout)
                    except (OSError, http.client.HTTPException) as exc:
                        error = str(getattr(exc, "reason", exc)) or type(exc).__name__
                    rows.append((series, int(year), url, attempt, at, status, body, error))
                    if status is None or _retryable_status(status):
                        failed.append((series, year, url))
                    held += len(body or "")
                    if held > HELD_CHARS:
                        yield table(rows)
                        rows, held = [], 0
                due = failed
                if not due:
                    break
            yield table(rows)

    return run


def _ship_by_value(transport) -> None:
    """Pickle this module and the transport's module by value, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    for name in {__name__, getattr(transport, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name not in ("builtins", "__main__"):
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass


def fetch_periods(
    plan: DataFrame,
    transport: Callable[[str, float], tuple[int, str]] = urllib_transport,
    parallelism: int = 8,
    timeout: float = 30.0,
    max_attempts: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """``series, year, url, attempt, requested_at, status, body, error`` per attempt.

    ``request_id`` names the attempt and differs between runs, so their logs can be read together.

    Requests are side effects: write the result once (for example with
    ``checkpoint`` or to a staging table) before using it twice.
    """
    _ship_by_value(transport)
    fn = _fetch_partition(transport, timeout, max_attempts, backoff)
    return (
        plan.select("series", "year", "url")
        .repartition(parallelism)
        .mapInPandas(fn, ATTEMPT_SCHEMA)
        .withColumn("request_id", F.xxhash64(F.lit(uuid.uuid4().hex), "series", "year", "attempt"))
    )


def fetch_to_table(plan: DataFrame, path: str, **options) -> DataFrame:
    """Fetch once and keep the attempts as a new table at ``path``; returns the table.

    Reading the table instead of the fetch plan means a second use, or a task
    retried after an executor loss downstream, never sends the requests again.
    """
    fetch_periods(plan, **options).write.parquet(path)
    return plan.sparkSession.read.parquet(path)

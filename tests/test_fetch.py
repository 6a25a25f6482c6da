"""Fetching with an injected transport, then triage and ingest."""

import http.client
import os
import time
from almanac.operators.periods import request_plan
from almanac.sources.http import fetch_periods


def fixture_transport(url, timeout):
    """Serves made-up bodies: 1994 is empty, 2002 fails, 1999 is unreachable, others hold a record."""
    year = url.rsplit("/", 1)[-1][-4:]
    if year == "1994":
        return 200, "[]"
    if year == "2002":
        return 500, '{"error": "upstream"}'
    if year == "1999":
        raise OSError("connection reset by peer")
    return 200, f'[{{"data": "01/01/{year}", "valor": "1.{year}"}}]'


def catalog(spark):
    return spark.createDataFrame(
        [("a", "11", "a_", "t_a", "daily"), ("b", "433", "b_", "t_b", "monthly")],
        "series string, series_id string, file_prefix string, table_name string, grain string",
    )


def test_a_resolver_error_is_retried(spark, workdir):
    marker = os.path.join(workdir, "looked-up")

    def transport(url, timeout):
        """Fails the first lookup only, as a resolver that is busy does."""
        if os.path.exists(marker):
            return 200, "[]"
        open(marker, "w").close()
        raise OSError("[Errno -3] Temporary failure in name resolution")

    attempts = fetch_periods(request_plan(catalog(spark), 2015, 2020), transport, parallelism=1, backoff=0.0).collect()
    assert len(attempts) == 13
    assert sorted(r.attempt for r in attempts if r.status is None or r.attempt > 1) == [1, 2]


def test_a_response_cut_short_is_a_failed_attempt(spark):
    def transport(url, timeout):
        raise http.client.IncompleteRead(b"[1,")

    attempts = fetch_periods(request_plan(catalog(spark), 2020, 2020), transport, max_attempts=2, backoff=0.0).collect()
    assert len(attempts) == 4 and all(r.status is None and "IncompleteRead" in r.error for r in attempts)


def test_attempt_ids_differ_between_runs(spark):
    def transport(url, timeout):
        return 200, "[]"

    ids = lambda: {r.request_id for r in fetch_periods(request_plan(catalog(spark), 2015, 2020), transport).collect()}
    first, second = ids(), ids()
    assert len(first) == len(second) == 12 and not first & second


def test_an_outage_costs_one_wait_a_round(spark):
    def transport(url, timeout):
        raise OSError("[Errno -3] Temporary failure in name resolution")

    plan = spark.range(1000).selectExpr("concat('s', id) AS series", "2020 AS year", "'http://unreachable' AS url")
    start = time.monotonic()
    attempts = fetch_periods(plan, transport, parallelism=4, max_attempts=3, backoff=1.0).groupBy("attempt").count().collect()
    assert {r.attempt: r["count"] for r in attempts} == {1: 1000, 2: 1000, 3: 1000}
    assert time.monotonic() - start < 60

"""Streaming jobs reach the batch result whatever the arrival grouping and restarts."""

import datetime
import os

from pyspark.sql import functions as F
from almanac.operators.observations import monthly_last
from almanac.streaming.attempts import run_attempts_per_hour, run_ingest_responses

SCHEMA = (
    "request_id bigint, series string, year int, url string, requested_at timestamp_ntz, "
    "status int, body string, error string"
)


def attempts(spark):
    t = datetime.datetime(2026, 12, 30, 10, 0, 0)
    h = datetime.timedelta(hours=1)
    body = '[{"data":"01/01/2020","valor":"%s"}]'
    rows = [
        (1, "a", 2020, "u", t, 200, body % "1", None),
        (2, "a", 2020, "u", t + 3 * h, 200, body % "2", None),
        (3, "a", 2021, "u", t + h, 500, "", None),
        (3, "a", 2021, "u", t + h, 500, "", None),
        (4, "b", 2020, "u", t + 2 * h, None, None, "connection reset by peer"),
        (5, "b", 2020, "u", t, 200, "[]", None),
        (6, "b", 2021, "u", t + 5 * h, 200, body % "7", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stage(df, folder, groups):
    for i, ids in enumerate(groups):
        df.where(F.col("request_id").isin(ids)).write.parquet(os.path.join(folder, f"part={i}"))


def test_stream_attempts_per_hour_counts_late_rows_and_copies_once(spark, workdir):
    df = attempts(spark)
    staged = os.path.join(workdir, "staged")
    stage(df, staged, [[6, 2], [3], [1, 3, 4, 5]])
    result = run_attempts_per_hour(spark, staged, df.schema, os.path.join(workdir, "out"),
                                   os.path.join(workdir, "ck"))
    got = sorted((r.window_start.hour, r.outcome, r.n_attempts) for r in result.collect())
    assert got == [(10, "empty", 1), (10, "ok", 1), (11, "http_error", 1), (12, "transport_error", 1),
                   (13, "ok", 1), (15, "ok", 1)]

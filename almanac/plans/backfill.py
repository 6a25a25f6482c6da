"""Restartable backfill of the raw layer: plan, request the gaps, land the answers, repair broken files.

``request`` is any function from a DataFrame of planned periods to one row per
answer: ``fetch_periods`` for the live API, ``recorded_answers`` for a replay of a
request log.  Every answer is written to the attempts table before anything is
landed, so a request is never sent twice by a lost executor downstream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import array_length, attempt_outcome
from almanac.functions.sql import ATTEMPTS_SQL, DATA_FILES_SQL, PLAN_SQL
from almanac.operators.attempts import ATTEMPT_ORDER, attempt_facts, latest_ok_winners, with_bodies
from almanac.operators.periods import PERIOD, file_contents
from almanac.session import folder_exists, shared_folder
from almanac.sources.raw_files import land_over

ANSWER_COLUMNS = ("request_id", *PERIOD, "requested_at", "status", "error", "body")
ANSWER_SCHEMA = (
    "request_id bigint, series string, year int, requested_at timestamp_ntz, status int, error string, "
    "body string, outcome string, n_records bigint, bytes bigint"
)


def recorded_answers(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A stand-in for the API that replays a request log.

    A period's k-th request gets its k-th recorded attempt, until one is accepted
    (a complete array, empty or not) or none is left.
    """

    def request(periods: DataFrame) -> DataFrame:
        facts = attempt_facts(responses.join(periods.select(*PERIOD), list(PERIOD), "left_semi"))
        before = Window.partitionBy(*PERIOD).orderBy(*ATTEMPT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        resolved = F.bool_or(F.col("outcome").isin("ok", "empty")).over(before)
        used = facts.withColumn("resolved", F.coalesce(resolved, F.lit(False))).where(~F.col("resolved"))
        return responses.join(used.select("request_id"), "request_id", "left_semi").dropDuplicates(["request_id"])

    return request


def period_files(plan: DataFrame, files: DataFrame, raw: DataFrame) -> DataFrame:
    """``series, year, url, file_name, usable, broken`` per planned period.

    ``usable`` says whether a data file could be read whole; ``broken`` names the
    files that are empty or cut short.
    """
    unreadable = file_contents(raw).where("unreadable").select("path", "unreadable")
    is_broken = (F.col("bytes") == 0) | F.col("unreadable").isNotNull()
    present = (
        files.join(unreadable, "path", "left")
        .groupBy(*PERIOD)
        .agg(
            F.bool_or(~is_broken).alias("usable"),
            F.collect_set(F.when(is_broken, F.substring_index("path", "/", -1))).alias("broken"),
        )
    )
    return plan.join(present, list(PERIOD), "left").select(
        *PERIOD,
        "url",
        "file_name",
        F.coalesce("usable", F.lit(False)).alias("usable"),
        F.coalesce("broken", F.array().cast("array<string>")).alias("broken"),
    )


def _land(answers: DataFrame, periods: DataFrame, raw_root: str) -> None:
    """Write accepted bodies, over the period's broken files where it has any."""
    bodies = with_bodies(latest_ok_winners(answers.drop("body")), answers)
    broken = periods.select(*PERIOD, F.explode("broken").alias("path"))
    land_over(bodies.join(periods.select(*PERIOD, "file_name"), list(PERIOD)), broken, raw_root)


def backfill_gaps(
    plan: DataFrame,
    files: DataFrame,
    raw: DataFrame,
    request: Callable[[DataFrame], DataFrame],
    raw_root: str,
    attempts_path: str,
) -> DataFrame:
    """``series, year, state, n_answers, n_records`` per planned period.

    ``files`` and ``raw`` describe the raw folder before the run.  Periods with a usable
    file are ``kept``; the others are requested, those that no earlier run attempted
    first, and end as ``landed``, ``repaired`` (landed over broken files), ``empty``
    (answered with no records) or ``failed``.  Nothing is written for the last two, so the next
    run requests them again.  ``attempts_path`` keeps every answer with its outcome,
    one ``run=`` folder a run.
    """
    spark = plan.sparkSession
    shared_folder(spark)
    periods = period_files(plan, files, raw).checkpoint()
    gaps = periods.where(~F.col("usable"))
    waves = [gaps]
    if folder_exists(spark, attempts_path):
        # A run stopped during its first requests left a folder without a finished file.
        attempted = spark.read.schema(ANSWER_SCHEMA).parquet(attempts_path).select(*PERIOD).distinct().checkpoint()
        waves = [gaps.join(attempted, list(PERIOD), how) for how in ("left_anti", "left_semi")]
    run = f"{attempts_path}/run={uuid.uuid4().hex}"
    for nth, wave in enumerate(waves):
        outcome = attempt_outcome("status", "body")
        request(wave).select(*ANSWER_COLUMNS).withColumns(
            {
                "outcome": outcome,
                "n_records": F.when(outcome.isin("ok", "empty"), array_length("body")),
                "bytes": F.octet_length("body").cast("bigint"),
            }
        ).write.parquet(f"{run}/wave={nth}")
        _land(spark.read.parquet(f"{run}/wave={nth}"), wave, raw_root)
    answered = (
        spark.read.parquet(run)
        .groupBy(*PERIOD)
        .agg(
            F.count("*").alias("n_answers"),
            F.bool_or(F.col("outcome") == "ok").alias("ok"),
            F.bool_or(F.col("outcome") == "empty").alias("empty"),
            F.max_by("n_records", F.when(F.col("outcome") == "ok", F.struct(*ATTEMPT_ORDER))).alias("n_records"),
        )
    )
    state = (
        F.when(F.col("usable"), "kept")
        .when(F.col("ok") & (F.size("broken") > 0), "repaired")
        .when(F.col("ok"), "landed")
        .when(F.col("empty"), "empty")
        .otherwise("failed")
    )
    return periods.join(answered, list(PERIOD), "left").select(
        *PERIOD,
        state.alias("state"),
        F.coalesce("n_answers", F.lit(0)).cast("int").alias("n_answers"),
        F.when(F.col("ok"), F.col("n_records")).otherwise(0).cast("bigint").alias("n_records"),
    )


# Test query over the input tables, in DuckDB SQL: the state of every planned period after a backfill.
BACKFILLED_PERIODS_SQL = f"""
WITH cut AS (SELECT path FROM raw_observations GROUP BY path
             HAVING count(*) = 1 AND count(data) = 0 AND count(valor) = 0),
     files AS (SELECT series, year, bool_or(bytes > 0 AND path NOT IN (SELECT path FROM cut)) AS usable
               FROM ({DATA_FILES_SQL}) f GROUP BY series, year),
     att AS (SELECT *, row_number() OVER (PARTITION BY series, year ORDER BY requested_at, request_id) AS k,
                    outcome IN ('ok', 'empty') AS accepted FROM ({ATTEMPTS_SQL}) a),
     ends AS (SELECT series, year, coalesce(min(k) FILTER (WHERE accepted), max(k)) AS k FROM att GROUP BY ALL),
     last AS (SELECT att.* FROM att JOIN ends USING (series, year, k))
SELECT p.series, p.year,
       CASE WHEN f.usable THEN 'kept' WHEN l.outcome = 'ok' AND f.series IS NOT NULL THEN 'repaired'
            WHEN l.outcome = 'ok' THEN 'landed' WHEN l.outcome = 'empty' THEN 'empty' ELSE 'failed' END AS state,
       CASE WHEN f.usable THEN 0 ELSE coalesce(l.k, 0) END AS n_answers,
       CASE WHEN l.outcome = 'ok' AND f.usable IS NOT TRUE THEN l.n_records ELSE 0 END AS n_records
FROM ({PLAN_SQL}) p
LEFT JOIN files f ON f.series = p.series AND f.year = p.year
LEFT JOIN last l ON l.series = p.series AND l.year = p.year
"""

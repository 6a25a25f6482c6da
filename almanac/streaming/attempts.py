"""Streaming over the request log: attempts per hour and continuous landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import array_length, attempt_outcome
from almanac.operators.attempts import ATTEMPT_ORDER, PERIOD
from almanac.session import shared_folder
from almanac.sources.raw_files import land_raw
from almanac.streaming.changelog import changelog_writer, read_changelog, run_to_end

ATTEMPTS_PER_HOUR_SCHEMA = "window_start timestamp_ntz, outcome string, n_attempts bigint"


def attempts_per_hour(attempts: DataFrame) -> DataFrame:
    """Distinct attempts per one-hour tumbling window of request time and outcome.

    Copies of a log line are dropped by ``request_id`` across micro-batches; no
    watermark is set, so a late line still counts in its own window.
    """
    facts = attempts.select(
        "request_id", "requested_at", attempt_outcome("status", "body").alias("outcome")
    ).dropDuplicates(["request_id"])
    return facts.groupBy(
        F.window("requested_at", "1 hour").start.alias("window_start"), "outcome"
    ).agg(F.count("*").alias("n_attempts"))


def run_attempts_per_hour(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        attempts_per_hour(stream)
        .writeStream.outputMode("update")
        .foreachBatch(changelog_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_changelog(spark, out, ATTEMPTS_PER_HOUR_SCHEMA, ["window_start", "outcome"])


LANDING_SCHEMA = "series string, year int, request_id bigint, requested_at timestamp_ntz, n_records bigint"


def _land_batch(raw_root: str, landings: str, attempt_log: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        outcome = attempt_outcome("status", "body")
        facts = batch.select(
            "request_id", *PERIOD, "requested_at", "status", outcome.alias("outcome"),
            F.when(outcome.isin("ok", "empty"), array_length("body")).alias("n_records"),
        )
        facts.write.mode("overwrite").parquet(f"{attempt_log}/batch_id={batch_id}")
        ok = facts.where(F.col("outcome") == "ok")
        winners = ok.groupBy(*PERIOD).agg(
            F.max_by(F.struct("request_id", "requested_at", "n_records"), F.struct(*ATTEMPT_ORDER)).alias("w")
        ).select(*PERIOD, "w.request_id", "w.requested_at", "w.n_records")
        try:
            current = read_changelog(
                spark, landings, LANDING_SCHEMA, list(PERIOD), list(ATTEMPT_ORDER), before_batch=batch_id
            )
            current = current.join(winners.select(*PERIOD), list(PERIOD), "left_semi")
            current = current.select(*PERIOD, F.struct(*ATTEMPT_ORDER).alias("cur"))
            winners = winners.join(current, list(PERIOD), "left").where(
                F.col("cur").isNull() | (F.struct(*ATTEMPT_ORDER) > F.col("cur"))
            ).drop("cur")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        winners = winners.checkpoint()
        bodies = batch.select("request_id", "body").join(winners.select("request_id"), "request_id", "left_semi")
        to_land = winners.join(bodies.dropDuplicates(["request_id"]), "request_id")
        land_raw(to_land.select(*PERIOD, "request_id", "n_records", "body"), raw_root)
        winners.write.mode("overwrite").parquet(f"{landings}/batch_id={batch_id}")

    return process


def run_ingest_responses(
    spark: SparkSession,
    source: str,
    schema,
    raw_root: str,
    landings: str,
    attempt_log: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Land ok responses as their attempts arrive; returns the current landing per period.

    A later ok attempt of a period replaces its landed file.  Each micro-batch
    records its attempts once, lands its winners and then appends them to the
    landing log, all keyed by ``batch_id``, so a replayed batch repeats the
    same writes.  The landing log holds one row per landing, so comparing a
    batch with it costs in proportion to the periods landed so far, not to the
    attempts seen.
    """
    shared_folder(spark)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .dropDuplicates(["request_id"])
    )
    q = (
        stream.writeStream.foreachBatch(_land_batch(raw_root, landings, attempt_log))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_changelog(spark, landings, LANDING_SCHEMA, list(PERIOD), list(ATTEMPT_ORDER))

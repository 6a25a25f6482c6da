"""From raw documents to token ids: a pipeline of text operations.

Each stage takes the session, the documents and the folder of tables.  All but the last return
the columns of the documents they were given.  ``run`` writes each stage's result to the cluster's shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import jobs, mixing, pieces, quality_rules, secret_scan, simhash
from almanac.llm.columns import let, small_batches, stored


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that meet the quality rules."""
    return docs.where(quality_rules.passes_rules(F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random strings by a mask; every document stays."""
    text = F.col("text")
    masked = docs.withColumn("text", let(secret_scan.secret_spans(text), lambda found: secret_scan.redact(text, found)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    small_batches(spark)
    ids = docs.select("doc_id", "source", pieces.encode(F.col("text"), jobs.piece_model()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

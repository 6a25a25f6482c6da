"""Text jobs over a folder of tables, one function of (spark, folder) each.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic)
and ``pages`` (page_id, url, html).  Every job covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import bloom_digest, html_text, license_scan, mixing, pieces, quality_grade, quality_rules
from almanac.llm import ring_sharding, secret_scan, simhash
from almanac.llm.columns import small_batches, stored, word_count
from almanac.session import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, folder, "documents")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol, repetition and stop-word statistics of every document, and whether it is kept."""
    stats = documents(spark, folder).select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return stats.select(
        "doc_id",
        *(f"stats.{c}" for c in counts),
        quality_rules.too_short_or_repetitive(F.col("stats")).alias("base_failed"),
        quality_rules.passes(F.col("stats")).alias("kept"),
        *(f"stats.{name}" for name, _, _ in quality_rules.RULES),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or grants, with where the named ones stand."""
    found = license_scan.scan_licenses(documents(spark, folder))
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("named", lambda p: p["at"])
    scores = F.transform(F.concat("named", "others"), lambda p: p["score"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", "others")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    small_batches(spark)
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, by a model fitted on the labelled ones.

    ``clean`` is the probability of the best grade, and a document is kept if it is at least even.
    """
    docs = documents(spark, folder)
    grade = quality_grade.grade_of(F.col("quality"), F.col("toxic")).alias("grade")
    model = quality_grade.train(docs, read_table(spark, folder, "labels").select("doc_id", grade))
    graded = docs.select("doc_id", quality_grade.grade(F.col("text"), model).alias("grade"))
    clean = F.element_at("grade.tail", -1)
    return graded.select("doc_id", F.col("grade.expected").alias("expected_grade"), clean.alias("clean"), (clean >= 0.5).alias("kept"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document, with their places."""
    kinds = [c.kind for c in secret_scan.CREDENTIALS]
    found = documents(spark, folder).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    of_kinds = lambda kinds: F.filter("found", lambda s: s["kind"].isin(kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(of_kinds(kinds)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, and its source's target."""
    sizes = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "document-sizes")
    taken = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return taken.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("copies")).alias("taken"))


def digest_comparison(versions: DataFrame) -> DataFrame:
    """Digests of texts and of edited versions, and how alike they and neighbouring texts are.

    ``versions`` has doc_id, text, edited_text and next_text, that of the document to compare with.
    """
    found = bloom_digest.compared(F.col("text"), F.col("edited_text"), F.col("next_text")).alias("found")
    return versions.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"), found).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("found.digests")[0].alias("fingerprint"),
        F.col("found.digests")[1].alias("edited_fingerprint"),
        F.col("found.likeness")[0].alias("near_edited"),
        F.col("found.likeness")[1].alias("near_next"),
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 39 and a gapless slot in it for every document; row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = ring_sharding.shard_rows(rows, F.col("doc_id"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_summary(docs: DataFrame, model: bytes) -> DataFrame:
    """Number and hash of every document's piece ids, and the hash of the text decoded from them."""
    ids = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    texts = ids.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("decoded"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to pieces and back, as hashes."""
    return piece_summary(documents(spark, folder), piece_model())

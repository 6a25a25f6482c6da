import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almanac.llm.jobs import piece_model
from almanac.llm.pieces import decode

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of models")

# Made-up prose: clean, all different, and long enough for the quality rules.
SUBJECTS = ("The old baker", "A young sailor", "Our neighbour", "The village doctor", "My elder sister", "The night porter")
PLACES = ("by the harbour wall", "in the upper field", "behind the town hall", "near the quiet river", "at the railway bridge")
DEEDS = ("mended a torn net", "counted all the swallows", "wrote a letter to the mayor", "sold a basket of pears", "found an iron key")


def story(number):
    said = [f"{SUBJECTS[(number + i) % 6]} {DEEDS[(number * 3 + i * 2) % 5]} {PLACES[(number * 2 + i) % 5]} on day {number * 11 + i}." for i in range(5)]
    return " ".join(said)


def run_over(spark, workdir, docs):
    docs.write.parquet(f"{workdir}/documents.parquet")
    return corpus_pipeline.run(spark, workdir)


def test_each_stage_takes_effect(spark, workdir):
    # The credential is made up.
    secret = story(50) + " password = hunter2hunter2"
    rows = [(i, story(i), "a" if i % 2 else None, 0) for i in range(40)]
    rows += [(100, story(3), "a", 0), (101, "too short", "a", 0), (102, secret, "a", 0), (103, None, "a", 0)]
    rows += [(200, story(60), "a", 0), (200, story(71), "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    whole = spark.createDataFrame(rows, docs.schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.reject_poor_texts(spark, whole, workdir), workdir)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 102, 200, 200]
    masked = {r.text for r in corpus_pipeline.mask_secrets(spark, kept, workdir).collect()}
    assert {story(i) for i in range(40)} <= masked and not any("hunter2" in t for t in masked)

    result = run_over(spark, workdir, docs).withColumn("back", decode(F.col("ids"), piece_model()))
    back = result.collect()
    assert back and {r.back for r in back} <= masked
    assert all(r.n_tokens == len(r.ids) for r in back)


def test_given_odd_and_empty_tables(spark, workdir, sf0001, odd_docs, no_docs):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    odd = run_over(spark, f"{workdir}/odd", odd_docs)
    assert odd.columns == ["doc_id", "source", "ids", "n_tokens"]
    assert odd.count() <= 2 * odd_docs.count()
    assert run_over(spark, f"{workdir}/empty", no_docs).count() == 0

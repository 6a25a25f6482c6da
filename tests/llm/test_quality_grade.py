from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.quality_grade import fit_grades, grade, grade_of, scores, train


def test_thresholds_are_ordered_and_grades_are_learnt():
    pick = np.random.default_rng(1)
    grades = pick.integers(0, 4, 2000)
    features = [np.unique(np.append(pick.integers(10, 200, 20), g)).astype(np.int32) for g in grades]
    model = fit_grades(features, grades, 256)
    assert (np.diff(model.thresholds) > 0).all()
    found = (scores(features, model.weights)[:, None] >= model.thresholds).sum(axis=1)
    assert (found == grades).mean() > 0.95


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("grade", grade(F.col("text"), model).alias("g")).collect()
    kept = lambda g: np.mean([r.g.tail[-1] >= 0.5 for r in rows if r.grade == g])
    assert kept(2) > 0.94 and kept(1) < 0.15 and kept(0) < 0.3


def test_odd_rows(spark, odd_docs, no_docs):
    ratings = spark.createDataFrame([(3, 0), (4, 1), (7, None), (99, 1), (None, 1)], "doc_id long, grade int")
    clashing = odd_docs.withColumns({"grade": F.lit("x"), "rated": F.lit("y")})
    model = train(clashing, ratings, least_texts=1)
    rows = odd_docs.select(grade(F.col("text"), model).alias("g")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.g.expected <= 1 for r in rows)
    assert no_docs.select(grade(F.col("text"), model)).count() == 0
    with pytest.raises(ValueError):
        train(odd_docs, ratings.where("grade = 1"))


def test_rare_signs_among_many_ratings_count(spark):
    # Made-up ratings: 12 of 20,000 texts hold the one word that tells the lower grade.
    rare = F.col("doc_id") % 1700 == 5
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(rare, "plain vexillum").otherwise("plain text").alias("text"))
    model = train(docs, docs.select("doc_id", F.when(rare, 0).otherwise(1).alias("grade")), rounds=2)
    assert model.weights[crc32(b"vexillum") % len(model.weights)] < 0

from collections import Counter

from pyspark.sql import functions as F

from almanac.llm.mixing import mixed, mixing_plan, source_targets, with_copies


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by handing out what is left again and again until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in target]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(target.values())


def test_targets_match_sharing_out_step_by_step(spark):
    cases = [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1, "b": 1000, "c": 10, "d": 5000, None: 700, "é": 0},
        {"a": 5},
        {f"s{i}": (i * 7919) % 1000 + 1 for i in range(40)},
    ]
    for sizes in cases:
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        expected = shared_out(sizes)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) <= 1e-6 * max(1, expected[s]) for s in sizes)


def test_the_mix_reaches_its_targets_and_repeats(spark, some_docs):
    words = F.size(F.split("text", " "))
    first, again = mixed(some_docs), mixed(some_docs)
    assert first.columns == some_docs.columns
    counts = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
    assert counts(first) == counts(again) and max(counts(first).values()) <= 2
    total = lambda df: df.agg(F.sum(words)).first()[0]
    assert abs(total(first) / total(some_docs) - 1.5) < 0.05


def test_every_source_comes_near_its_target(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 == 0, None).otherwise("small").alias("source"),
        (F.col("id") % 97 + 1).alias("size"),
        F.lit("clash").alias("mix"),
        F.lit("clash").alias("copies"),
    )
    taken = with_copies(docs, mixing_plan(docs))
    assert taken.columns == ["doc_id", "source", "size", "mix", "copies"]
    sums = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("mix.target").alias("target"))
    rows = sums.collect()
    assert len(rows) == 3 and all(abs(r.taken / r.target - 1) < 0.01 for r in rows)


def test_odd_rows(odd_docs, no_docs):
    assert set(mixed(odd_docs).columns) == set(odd_docs.columns)
    assert mixed(odd_docs).count() <= 2 * odd_docs.count()
    assert mixed(no_docs).count() == 0

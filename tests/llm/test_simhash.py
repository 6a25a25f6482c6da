import re

import xxhash
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.simhash import near_duplicates, simhash, without_near_duplicates


def by_hand(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_hand(prints):
    """Smallest id reachable over pairs at most 3 bits apart."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= low < label[a]
            label[a] = min(label[a], low)
    return label


def test_fingerprints_match_the_definition(odd_docs, some_docs):
    docs = odd_docs.select("text").union(some_docs.select("text"))
    for r in docs.select("text", simhash(F.col("text")).alias("f")).collect():
        assert r.f % (1 << 64) == by_hand(r.text)


def test_groups_match_all_pairs(some_docs):
    rows = near_duplicates(some_docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups_by_hand({r.doc_id: r.fingerprint % (1 << 64) for r in rows})


def test_chains_of_near_copies_are_one_group(spark):
    # Made-up texts: one word more changes few of many shingles, so neighbours are close and ends may not be.
    words = [f"w{i}" for i in range(2000)]
    texts = [(i, " ".join(words + ["end"] * i)) for i in range(60)] + [(100 + i, " ".join(words)) for i in range(50)]
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups_by_hand({r.doc_id: r.fingerprint % (1 << 64) for r in rows})


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    # Blank texts share a fingerprint, the repeated row and its copy another; the row without an id stays.
    assert {0, 3, 4, None} <= set(ids) and not {1, 2, 5} & set(ids) and len(ids) == len(set(ids))
    assert without_near_duplicates(no_docs).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    # Made-up documents: id 1 has two unrelated texts, each with a copy.
    a, b = " ".join(f"a{i}" for i in range(99)), " ".join(f"b{i}" for i in range(99))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, b), (4, "c d e f"), (4, "c d e f")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (1, b), (4, "c d e f")])


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(1000, 1001), (1001, 1000), (1002, 1002)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.union(other)).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}

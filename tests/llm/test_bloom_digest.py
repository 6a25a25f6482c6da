import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from almanac.llm.bloom_digest import TYPICAL, WINDOW, compared, digest, digests, likeness, window_rarity


def test_sliding_entropy_matches_each_window(some_docs):
    data = np.frombuffer(("".join(r.text for r in some_docs.limit(3).collect()) + "a" * 100).encode()[-5000:], np.uint8)
    rarity = window_rarity(data)
    assert len(rarity) == len(data) - WINDOW + 1
    for i, got in enumerate(rarity.tolist()):
        counts = Counter(data[i : i + WINDOW].tolist()).values()
        entropy = -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts)
        assert abs(got - abs(entropy - TYPICAL) * 64) <= 1.01


def test_a_digest_depends_on_its_text_alone(some_docs):
    texts = [r.text for r in some_docs.limit(60).collect()] + ["", None, "x", "short text", "a" * 5000]
    together = list(digests(texts))
    assert together == [next(digests([t])) for t in texts]
    assert together[-5] == together[-4] == "" and together[-3] != together[-2]


def test_edited_texts_are_nearer_than_others(some_docs):
    texts = [r.text for r in some_docs.orderBy("doc_id").collect() if len(r.text) > 300]
    edited = [t[: len(t) // 2] + u[: len(t) // 2] for t, u in zip(texts, texts[1:])]
    whole, half = list(digests(texts)), list(digests(edited))
    nearer = [likeness(a, b) > likeness(a, c) for a, b, c in zip(whole, half, whole[1:])]
    assert sum(nearer) >= 0.98 * len(nearer)
    assert all(likeness(d, d) == 1 for d in whole)


def test_columns(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", compared(F.col("text"), F.col("text"), F.lit("other text")).alias("c")).collect()
    found = {r.doc_id: r.c for r in rows}
    assert found[4].digests == found[5].digests
    assert all(c.digests[0] == c.digests[1] and c.likeness[0] == 1 and c.likeness[1] < 1 for c in found.values())
    assert no_docs.select(digest(F.col("text"))).count() == 0

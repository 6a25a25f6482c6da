import numpy as np
from pyspark.sql import functions as F

from almanac.llm.hard_negatives import MultiIndex, fit_codebook, halves, hard_negatives

SCHEMA = "id long, label int, vector array<double>, rank string"


def by_hand(rows, is_anchor):
    """The definition, over all pairs."""
    points = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(points[a][1], points[b][1]))
    out = []
    for a in filter(is_anchor, points):
        order = sorted((i for i in points if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if points[i][0] == points[a][0]][:5]:
            top = score(a, p)
            inside = [i for i in order if points[i][0] != points[a][0] and 50 * top <= 100 * score(a, i) <= 95 * top]
            out += [(a, p, n, i, top, score(a, i)) for n, i in enumerate(inside[:3], 1)]
    return sorted(out)


def test_negatives_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = centres[draw.integers(0, 6, 500)] + draw.normal(size=(500, 8)) * 0.3
    vectors[100:160] = vectors[99]  # many equal scores
    rows = [(i, int(draw.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    found = hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("id") % 20 == 0)
    expected = by_hand(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 200


def test_odd_rows_take_no_part(spark):
    good = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 0.0])]
    odd = [(3, None, [1.0, 1.0]), (4, 2, None), (5, 2, [None, 1.0]), (6, 2, [float("nan"), 1.0]), (7, 2, [float("inf"), 1.0]), (8, 2, []), (None, 2, [0.75, 0.0])]
    rows = spark.createDataFrame([(*r, None) for r in good + good + odd], SCHEMA)
    assert sorted(map(tuple, hard_negatives(rows, F.col("id") == 0).collect())) == by_hand(good, lambda i: i == 0)
    assert hard_negatives(rows, F.col("id") == 99).count() == 0
    assert hard_negatives(rows.limit(0), F.col("id") == 0).count() == 0


def test_search_stops_before_the_last_cell(monkeypatch):
    draw = np.random.default_rng(1)
    points = np.floor(np.concatenate([draw.normal(m, 1, (200, 4)) for m in (-100, 0, 100)]))
    index = MultiIndex(points, [fit_codebook(points[:, h]) for h in halves(4)])
    visited = []
    cells = index.cells
    index.cells = lambda anchor: (visited.append(c) or c for c in cells(anchor))
    anchor, ids = points[-1], np.arange(600)
    monkeypatch.setattr("almanac.llm.hard_negatives.STEP_ROWS", 1)
    best = index.best(anchor, ids, ids >= 0, [(-np.inf, np.inf)], 3)[0]
    scores = points @ anchor
    assert best == sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda x: (-x[0], x[1]))[:3]
    assert len(visited) < len(list(cells(anchor)))

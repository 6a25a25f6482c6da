"""Hard negatives: rows of other classes that score almost as high as an anchor's own.

Scores are inner products of vectors of whole numbers, so they are exact and rank the same way everywhere.

Rows are dealt to blocks of bounded size.  Each block is an inverted multi-index: two codebooks,
one for each half of the vectors, sort its rows into cells.  For an anchor the score of a half is at most
its product with the codeword plus its length times the codeword's radius, the largest distance of a row from it.
The sum of two such bounds limits a cell's scores.  A heap visits the cells from the highest sum down, and
stops as soon as no later cell can change the answer; cells that lie wholly above the wanted scores are passed over.
The best of all blocks are the best of all rows.

The codebooks are fitted to a sample of ``SAMPLE`` rows.  They decide only the order of the visits: every row
is indexed, and results are exact whatever the codebooks are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.columns import stored

#: Rows that the codebooks are fitted to, and codewords of each half.
SAMPLE, CODEWORDS = 4096, 8
#: Rows of a block, anchors that meet a block at once, and rows whose scores are computed together.
BLOCK_ROWS, ANCHOR_ROWS, STEP_ROWS = 16_384, 512, 1024

INF = float("inf")


def halves(width: int) -> tuple[slice, slice]:
    return slice(0, width // 2), slice(width // 2, width)


def fit_codebook(points: np.ndarray, codewords: int = CODEWORDS, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means; as many as there are distinct points, if fewer."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(codewords, len(distinct))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)
        centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """The cells of a block of vectors and the search for high scores in them."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        self.codebooks, self.radii, codes = codebooks, [], []
        for half, centres in zip(halves(vectors.shape[1]), codebooks):
            part = vectors[:, half]
            code = nearest_codeword(part, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.sqrt(((part - centres[code]) ** 2).sum(1)))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Bound on the scores, lowest possible score, first row and end of the cells, by falling bound."""
        sides = []
        for half, centres, radius in zip(halves(len(anchor)), self.codebooks, self.radii):
            middle, reach = centres @ anchor[half], np.linalg.norm(anchor[half]) * radius
            order = np.argsort(-(middle + reach), kind="stable")
            sides.append(((middle + reach)[order].tolist(), (middle - reach)[order].tolist(), order.tolist()))
        (high1, low1, code1), (high2, low2, code2) = sides
        heap = [(-high1[0] - high2[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(high2):
                heapq.heappush(heap, (-high1[i] - high2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high1):
                heapq.heappush(heap, (-high1[i + 1] - high2[0], i + 1, 0))
            cell = code1[i] * len(high2) + code2[j]
            first, end = self.starts[cell], self.starts[cell + 1]
            if first < end:
                # Whole numbers are compared, so half a point covers the rounding of the bounds.
                yield 0.5 - bound, low1[i] + low2[j] - 0.5, first, end

    def best(
        self, anchor: np.ndarray, ids: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], count: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``count`` highest (score, id) of the wanted rows in it.

        ``ids`` and ``wanted`` are in the order of the block's rows.  Equal scores go by the smaller id.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        held, rows = [], 0

        def score() -> None:
            at = np.concatenate([np.arange(a, b) for a, b in held])
            scores, rows_at = self.vectors[at] @ anchor, self.order[at]
            for hits, (low, high) in zip(found, windows):
                floor = max(low, -hits[-1][0]) if len(hits) == count else low
                inside = np.flatnonzero((scores >= floor) & (scores <= high) & wanted[rows_at])
                if len(inside) > count:
                    least = np.partition(scores[inside], -count)[-count]
                    inside = inside[scores[inside] >= least]
                hits += zip((-scores[inside]).tolist(), ids[rows_at[inside]].tolist())
                hits.sort()
                del hits[count:]

        def settled(bound: float) -> bool:
            return all(bound < low or len(hits) == count and bound < -hits[-1][0] for hits, (low, _) in zip(found, windows))

        top = max(high for _, high in windows)
        for bound, lowest, first, end in self.cells(anchor):
            if settled(bound):
                break
            if lowest > top:
                continue
            held.append((first, end))
            rows += end - first
            if rows >= STEP_ROWS:
                score()
                held, rows = [], 0
        if held:
            score()
        return [[(int(-score), id) for score, id in hits] for hits in found]


# --- the search over all rows ---------------------------------------------------------------


def _points(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, components as whole numbers, one row per id."""
    vector = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < INF))
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
        .select("id", "label", vector.alias("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("least"))
        .select("id", "least.label", "least.vector")
    )


def _packed(points: DataFrame, blocks: int, name: str, *others: str) -> DataFrame:
    """The points in ``blocks`` rows of arrays, dealt by a hash of their ids."""
    columns = ("id", "label", "vector", *others)
    dealt = points.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartition(blocks, name)
    return dealt.groupBy(name).agg(F.collect_list(F.struct(*columns)).alias(f"{name}_rows"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _search(
    points: DataFrame, anchors: DataFrame, blocks: int, n_anchors: int, visit: Callable, schema: str, *others: str
) -> DataFrame:
    """The rows that ``visit(anchors, block)`` gives for every group of anchors and every block."""
    # Each group of anchors is sent to every block: a bounded number of rows, one per pair of groups.
    groups = _packed(anchors, max(1, -(-n_anchors // ANCHOR_ROWS)), "group", *others)
    sent = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = _packed(points, blocks, "block").join(sent.repartition(blocks, "block"), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, group = (batch.column(n)[i].values for n in ("block_rows", "group_rows"))
                yield visit(group, block)

    # A row holds thousands of vectors, so rows go to the workers one by one.
    session, batch = points.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = session.conf.get(batch)
    session.conf.set(batch, "1")
    try:
        return stored(pairs.select("block_rows", "group_rows").mapInArrow(run, schema), "scores")
    finally:
        session.conf.set(batch, usual)


def _first(rows: DataFrame, keys: list[str], count: int, score: str, id: str) -> DataFrame:
    """The ``count`` highest rows of each key, numbered from 1; Spark drops most before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has id, label and vector, an array of numbers; other columns are ignored.  ``is_anchor`` is a condition
    on ``id`` that chooses the anchors.  An anchor's positives are the highest-scoring other rows of its label.  For
    each, the highest-scoring rows of other labels between ``low_percent`` and ``high_percent`` of the positive's
    score are its negatives, numbered from 1.  Equal scores go by the smaller id.  Components are multiplied by
    ``scale`` and rounded down first; scores are exact up to 2^53.

    Rows with a NULL id, label or vector, an empty vector, or a component that is NULL or not finite take no part.
    Of rows with one id the least (label, vector) counts.  All vectors must have the same length; others fail the job.
    An anchor without positives, and a positive without negatives, gives no rows, and an empty table gives none.
    """
    spark = rows.sparkSession
    points = stored(_points(rows, scale), "scored-vectors")
    anchors = points.where(is_anchor)
    n_points, n_anchors = points.count(), anchors.count()
    # Enough blocks for every core, and more once they would grow beyond their bound.
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-n_points // BLOCK_ROWS))
    sample = np.array([r.vector for r in points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()], dtype=float)
    if not n_anchors:
        sample = np.zeros((1, 2))
    books = [fit_codebook(sample[:, half]) for half in halves(sample.shape[1])]

    def own_label(group: pa.StructArray, block: pa.StructArray) -> pa.RecordBatch:
        ids, labels = (block.field(n).to_numpy(zero_copy_only=False) for n in ("id", "label"))
        vectors, out = _matrix(block.field("vector")), []
        seekers = _matrix(group.field("vector"))
        of_label = {}
        for anchor, id, label in zip(seekers, group.field("id").to_pylist(), group.field("label").to_pylist()):
            if label not in of_label:
                same = np.flatnonzero(labels == label)
                of_label[label] = (ids[same], MultiIndex(vectors[same], books) if len(same) else None)
            same_ids, index = of_label[label]
            if index:
                hits = index.best(anchor, same_ids, same_ids != id, [(-INF, INF)], positives)[0]
                out += [(id, other, score) for score, other in hits]
        return _batch(out, ("anchor_id", "positive_id", "positive_score"))

    def other_labels(group: pa.StructArray, block: pa.StructArray) -> pa.RecordBatch:
        ids, labels = (block.field(n).to_numpy(zero_copy_only=False) for n in ("id", "label"))
        index, out = MultiIndex(_matrix(block.field("vector")), books), []
        seekers = _matrix(group.field("vector"))
        others = {label: labels != label for label in set(group.field("label").to_pylist())}
        for anchor, row in zip(seekers, group.to_pylist()):
            # The window's ends are whole scores: low * p <= 100 * n <= high * p.
            windows = [(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100) for p in row["positives"]]
            for p, hits in zip(row["positives"], index.best(anchor, ids, others[row["label"]], windows, negatives)):
                out += [(row["id"], p["id"], p["score"], other, score) for score, other in hits]
        return _batch(out, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    near = _search(points, anchors, blocks, n_anchors, own_label, "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], positives, "positive_score", "positive_id")
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    seeking = stored(anchors.join(pairs, "id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = _search(points, seeking, blocks, n_anchors, other_labels, schema, "positives")
    return _first(far, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(names))

"""Expected quality of documents by ordinal regression on graded ratings.

A cumulative-link model gives each text one score, from weights of its hashed tokens, and
puts ordered thresholds on it: P(grade >= k) = sigmoid(score - threshold k).  All grades share
the weights, so few ratings of one grade still profit from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Distinct words whose place one call remembers; only bounds memory.
MOST_TOKENS = 500_000
#: Letters at a word's start that are a token of their own, for words with many endings.
START = 4


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def tokens(text: str | None, buckets: int, places: dict[str, int]) -> np.ndarray:
    """Distinct buckets of a text's words, marks, and of the way it is written.

    Words count in lower case, whole and by how often their start occurs.  Two more tokens tell how often a word repeats the one before
    it and how many are in capitals, in tenths of all words.
    """
    found = TOKEN.findall(text or "")
    n = len(found) or 1
    echoes = sum(a == b for a, b in zip(found, found[1:]))
    capitals = sum(w.isupper() and len(w) > 1 for w in found)
    words = TOKEN.findall((text or "").lower())
    starts = Counter(w[:START] for w in words if len(w) > START)
    kinds = set(words) | {f"\0{s}{min(3, k.bit_length())}" for s, k in starts.items()} | {f"\0echo{10 * echoes // n}", f"\0capital{10 * capitals // n}", f"\0{n.bit_length()}"}
    if len(places) > MOST_TOKENS:
        places.clear()
    out = []
    for word in kinds:
        place = places.get(word)
        if place is None:
            place = places[word] = crc32(word.encode("utf-8", "replace")) % buckets
        out.append(place)
    return np.unique(np.array(out, dtype=np.int32))


def scores(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Sum of weights of each text; every text has at least one feature."""
    ends = np.cumsum([0] + [len(f) for f in features])[:-1]
    return np.add.reduceat(weights[np.concatenate(features)].astype(np.float64), ends)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_grades(
    features: list[np.ndarray],
    grades: np.ndarray,
    buckets: int,
    rounds: int = 60,
    rate: float = 0.3,
    decay: float = 3e-4,
    least_texts: int = 10,
) -> GradeModel:
    """Maximum likelihood weights and thresholds by gradient steps with momentum.

    ``decay`` draws weights to 0, and buckets in fewer than ``least_texts`` texts have none.
    Thresholds are sorted after each step, which keeps them ordered.  Grades are 0, 1, ... and
    each must occur.
    """
    known = np.bincount(np.concatenate(features), minlength=buckets) >= least_texts
    levels = int(grades.max())
    above = (grades[:, None] >= np.arange(1, levels + 1)).mean(axis=0)
    weights, cuts = np.zeros(buckets), -np.log(above / (1 - above))
    weight_speed, cut_speed = np.zeros(buckets), np.zeros(levels)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for batch in np.array_split(order.permutation(len(grades)), max(1, len(grades) // 128)):
            part, grade = [features[i] for i in batch], grades[batch]
            score = scores(part, weights)
            # The chance of a grade lies between its own threshold and the next one.
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            high, low = (sigmoid(score - edges[grade + k]) for k in (0, 1))
            chance = np.maximum(high - low, 1e-9)
            up, down = high * (1 - high) / chance, low * (1 - low) / chance
            pull = np.bincount(np.concatenate(part), np.repeat(down - up, [len(f) for f in part]), buckets)
            shift = np.bincount(grade, up, levels + 2) - np.bincount(grade + 1, down, levels + 2)
            weight_speed = 0.9 * weight_speed - rate * (pull * known / len(batch) + decay * weights)
            cut_speed = 0.9 * cut_speed - rate * shift[1 : levels + 1] / len(batch)
            weights, cuts = weights + weight_speed, np.sort(cuts + cut_speed)
    return GradeModel(weights.astype(np.float32), cuts)


def grade_of(quality: Column, toxic: Column) -> Column:
    """Grade 2 for a good text, 1 for a poor one and 0 for a toxic one; NULL without a quality label."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def train(
    docs: DataFrame,
    ratings: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    most_rows: int = 20_000,
    buckets: int = 1 << 17,
    **options,
) -> GradeModel:
    """Fit the model on at most ``most_rows`` rated documents, chosen by a hash of their id.

    Only the tokens of these documents' texts reach the driver, four bytes each.  Ratings without a grade or document
    are passed over.  Other columns of ``docs``, whatever their names, are not read.
    """
    rated = ratings.where(F.col(grade).isNotNull()).select(F.col(id).alias("rated"), F.col(grade).cast("int").alias("grade"))
    sample = rated.orderBy(F.xxhash64("rated"), "rated", "grade").limit(most_rows)

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places: dict[str, int] = {}
        for texts in batches:
            yield pd.Series([tokens(t, buckets, places).tobytes() for t in texts], dtype=object)

    # The sample has at most ``most_rows`` rows of two numbers, so it can go to every executor.
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    joined = texts.join(F.broadcast(sample), F.col("id") == F.col("rated")).select("rated", "grade", features(F.col("text")).alias("features"))
    rows = joined.toArrow().to_pandas().sort_values(["rated", "grade"])
    if rows["grade"].nunique() < 2:
        raise ValueError("the ratings need two grades or more")
    levels = {g: i for i, g in enumerate(sorted(rows["grade"].unique()))}
    return fit_grades(
        [np.frombuffer(f, dtype=np.int32) for f in rows["features"]], rows["grade"].map(levels).to_numpy(), buckets, **options
    )


def grade(text: Column, model: GradeModel) -> Column:
    """``expected`` grade and ``tail``, the probabilities of grade 1, 2, ... or more, of every text.

    A NULL text is graded like an empty one.
    """

    @F.pandas_udf("expected double, tail array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[str, int] = {}
        for texts in batches:
            if not len(texts):
                yield pd.DataFrame({"expected": pd.Series(dtype="float64"), "tail": pd.Series(dtype=object)})
                continue
            found = scores([tokens(t, len(model.weights), places) for t in texts], model.weights)
            tail = sigmoid(found[:, None] - model.thresholds)
            yield pd.DataFrame({"expected": tail.sum(axis=1), "tail": list(tail)})

    return run(text)

"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint sums up a text's word shingles in 64 bits.  Equal fingerprints are merged
first, so a text copied a million times is one node from then on.  Two fingerprints that
differ in few bits agree on some of their blocks, and are compared only under such an
agreement.  Distances to a table of pivots, computed once per fingerprint, rule most of these
pairs out: by the triangle inequality, no coordinate of a close pair differs by more than
their distance.  The remaining pairs are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import stored
from almanac.llm.components import connected_components

#: Shingles hashed before their bits are added up, which bounds memory for long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), CHUNK):
        digest = xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])], dtype=">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def simhash(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of every text as a bigint column.

    A to Z count as lower case, words stand between ASCII white space, and a text of fewer
    words than a shingle is one shingle.  NULL and blank texts have fingerprint 0.
    """

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return run(text)


def pivot_table(pivots: int) -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2, ... as signed integers."""
    return np.array([xxhash.xxh64_intdigest(str(i)) for i in range(pivots)], dtype=np.uint64).view(np.int64).tolist()


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of all choices of blocks that a pair at ``max_bits`` or fewer must agree on.

    ``max_bits`` differing bits touch at most as many of the blocks, so at least one choice
    of the others is untouched.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - max_bits)]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _close(a: str, b: str, max_bits: int) -> Column:
    gaps = F.zip_with(f"{a}.pivots", f"{b}.pivots", lambda x, y: F.abs(x - y))
    distance = F.bit_count(F.col(f"{a}.fingerprint").bitwiseXOR(F.col(f"{b}.fingerprint")))
    return (F.array_max(gaps) <= max_bits) & (distance <= max_bits)


def near_fingerprints(nodes: DataFrame, max_bits: int = 3, blocks: int = 5, pivots: int = 16) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` into their groups.

    ``nodes`` has distinct ``fingerprint`` values and their number of ``copies``.  First each
    fingerprint meets only the most copied one of its block, which settles large groups of
    near copies with one comparison per member.  Then all pairs of a block are compared that
    are still in different groups, so no link between groups is lost.
    """
    masks = block_masks(max_bits, blocks)
    table = F.array(*(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("tinyint") for p in pivot_table(pivots)))
    keyed = nodes.select(
        "fingerprint",
        "copies",
        table.alias("pivots"),
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "block"),
    )
    key = ["choice", "block"]
    crowded = keyed.groupBy(*key).agg(F.count("*").alias("n"), F.max_by("fingerprint", "copies").alias("centre"))
    crowded = crowded.where("n > 1").drop("n")
    centres = crowded.withColumn("pivots", F.transform(
        F.array(*map(F.lit, pivot_table(pivots))), lambda p: F.bit_count(F.col("centre").bitwiseXOR(p)).cast("tinyint")
    )).withColumnRenamed("centre", "fingerprint")
    shared = stored(
        keyed.alias("a").join(centres.alias("b"), key).select(
            *key, "a.fingerprint", "a.pivots", F.when(_close("a", "b", max_bits), F.col("b.fingerprint")).alias("centre")
        ),
        "fingerprint-blocks",
    )
    stars = shared.where("centre != fingerprint").select(F.col("fingerprint").alias("a"), F.col("centre").alias("b"))
    stars = stored(stars.distinct(), "fingerprint-stars")
    groups = connected_components(stars)

    grouped = shared.join(groups, shared.fingerprint == groups.node, "left").select(
        *key, "fingerprint", "pivots", F.coalesce("component", "fingerprint").alias("label")
    )
    mixed = grouped.groupBy(*key).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_blocks = stored(grouped.join(mixed.select(*key), key), "fingerprint-open-blocks")
    pairs = open_blocks.alias("a").join(
        open_blocks.alias("b"),
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.block") == F.col("b.block"))
        & (F.col("a.label") < F.col("b.label"))
        & _close("a", "b", max_bits),
    )
    links = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()
    return stars.union(links)


def _grouped(docs: DataFrame, id: str, text: str, shingle: int, max_bits: int, blocks: int, pivots: int, seed: int) -> DataFrame:
    """``id, fingerprint, label, component_id`` of every row; ``label`` tells groups apart even where ids repeat."""
    marked = stored(docs.select(F.col(id).alias("id"), simhash(F.col(text), shingle, seed).alias("fingerprint")), "fingerprints")
    nodes = stored(
        marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints"
    )
    groups = connected_components(near_fingerprints(nodes, max_bits, blocks, pivots))
    labelled = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(smallest, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    blocks: int = 5,
    pivots: int = 16,
    seed: int = 42,
) -> DataFrame:
    """The fingerprint and near-duplicate group of every row.

    Returns the id, ``fingerprint`` (bigint) and ``component_id``: the smallest id that can be
    reached over fingerprints at most ``max_bits`` apart.  Texts without words share
    fingerprint 0 and link like any other.  Repeated rows stay repeated, and a NULL id is
    passed over as a group's smallest unless the group has no other.
    """
    found = _grouped(docs, id, text, shingle, max_bits, blocks, pivots, seed)
    return found.select(F.col("id").alias(id), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    blocks: int = 5,
    pivots: int = 16,
    seed: int = 42,
) -> DataFrame:
    """One row of each near-duplicate group: that of the smallest id, with all its columns.

    Repeated rows count as one.  Where different texts share an id, each group keeps its own.  A row without an
    id cannot be told from its like, so it stays.
    """
    known = docs.where(F.col(id).isNotNull())
    found = stored(_grouped(known, id, text, shingle, max_bits, blocks, pivots, seed), "near-duplicate-rows")
    kept = found.where("id = component_id").groupBy("id", "label").agg(F.min("fingerprint").alias("fingerprint"))
    shared = found.groupBy("id").agg((F.min("fingerprint") < F.max("fingerprint")).alias("shared"))
    kept = stored(kept.join(shared, "id").drop("label").distinct(), "kept-rows")
    unknown = docs.where(F.col(id).isNull())
    several = kept.where("shared")
    alone = kept.where("NOT shared").select("id")
    chosen = known.join(alone, known[id] == alone["id"], "left_semi").dropDuplicates([id])
    if not several.isEmpty():
        # Only where one id has several texts does a row need its fingerprint to be recognised.
        ids = several.select("id").distinct()
        printed = known.join(ids, known[id] == ids["id"], "left_semi").withColumn("_print", simhash(F.col(text), shingle, seed))
        same = (printed[id] == several["id"]) & (printed["_print"] == several["fingerprint"])
        chosen = chosen.union(printed.join(several, same, "left_semi").dropDuplicates([id, "_print"]).drop("_print"))
    return chosen.union(unknown)

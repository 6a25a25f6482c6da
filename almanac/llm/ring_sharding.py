"""Consistent-hash sharding with virtual nodes and bounded loads.

Shards own many points of a hash ring.  A key belongs to the first point clockwise whose
shard has room, so a full shard passes its overflow on.  The ring is cut into equal arcs, keys
are counted per arc, and the arcs' counts alone decide which part of each arc goes where.
That table grows with the ring and not with the data; it is joined to the keys to place them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """The (position, shard) of every virtual node, clockwise; positions are 32-bit hashes."""
    place = lambda s, p: int.from_bytes(hashlib.sha256(f"{s}:{p}".encode()).digest()[:4], "big")
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may hold: its even share, at most one apart, plus ``slack`` of it."""
    return [int((rows // shards + (s < rows % shards)) * (1 + slack)) for s in range(shards)]


def place_arcs(
    counts: dict[int, int], arcs: int, shards: int, points: int, slack: float
) -> list[tuple[int, int, int, int, int]]:
    """Parts of arcs as (arc, first rank, past rank, shard, first slot in the shard)."""
    nodes = ring(shards, points)
    positions = [at for at, _ in nodes]
    free, used, parts = capacities(sum(counts.values()), shards, slack), [0] * shards, []
    following = list(range(1, len(nodes))) + [0]  # the next node that may have room
    for arc in sorted(counts):
        left, rank = counts[arc], 0
        node = bisect_left(positions, (arc << 32) // arcs) % len(nodes)
        passed = []
        while left:
            shard = nodes[node][1]
            if taken := min(left, free[shard]):
                parts.append((arc, rank, rank + taken, shard, used[shard]))
                free[shard] -= taken
                used[shard] += taken
                left, rank = left - taken, rank + taken
            else:
                passed.append(node)
            node = following[node] if left else node
        for full in passed:
            following[full] = node
    return parts


def split_ranks(keyed: DataFrame, counts: dict[int, int], arcs: int, rows_together: int) -> DataFrame:
    """The rows of (arc, hash, tie, ...) with their ``rank`` in the arc, from 0.

    An arc far above the average, as that of a hot key, is numbered in several parts by its rows' ``tie``
    hash, and each part goes on where those before it end.  There are at most a quarter more parts than arcs.
    """
    most = max(rows_together, 4 * sum(counts.values()) // arcs)
    hot = {arc: -(-count // most) for arc, count in counts.items() if count > most}
    numbered = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy("hash", "tie")) - 1)
    if not hot:
        return numbered(keyed, "arc")
    session = keyed.sparkSession
    parts = session.createDataFrame(list(hot.items()), "hot_arc long, parts long")
    in_parts = keyed.join(F.broadcast(parts), F.col("arc") == F.col("hot_arc"), "left").withColumn(
        "part_of_arc", F.coalesce(F.pmod("tie", "parts"), F.lit(0))
    )
    sizes = in_parts.where(F.col("hot_arc").isNotNull()).groupBy("arc", "part_of_arc").count().collect()
    offsets, before = [], dict.fromkeys(hot, 0)
    for arc, part, count in sorted(map(tuple, sizes)):
        offsets.append((arc, part, before[arc]))
        before[arc] += count
    starts = session.createDataFrame(offsets, "hot_arc long, hot_part long, before long")
    ranked = numbered(in_parts.drop("hot_arc", "parts"), "arc", "part_of_arc").join(
        F.broadcast(starts), (F.col("arc") == F.col("hot_arc")) & (F.col("part_of_arc") == F.col("hot_part")), "left"
    )
    return ranked.withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0)))


def shard_rows(
    docs: DataFrame,
    key: Column,
    shards: int = 40,
    points: int = 128,
    arcs: int = 1 << 13,
    slack: float = 0.0,
    shard: str = "shard",
    slot: str = "slot",
    rows_together: int = 1_000_000,
) -> DataFrame:
    """The rows with their ``shard`` and a ``slot`` in it, numbered without gaps from 0.

    Without slack, the shards' row counts are at most one apart.  With slack a shard may exceed
    its even share by that part, and fewer rows move when shards are added.  ``key`` decides
    the arc; equal and NULL keys share one, and a hash of the whole row orders them, so that a task that runs
    again numbers them alike.  A hot key is split over shards like any other overflow, and one task
    numbers at most about ``rows_together`` rows of it, or four times an average arc.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    arc = F.shiftrightunsigned(F.xxhash64(key), 64 - (arcs - 1).bit_length())
    counts = {r["arc"]: r["count"] for r in docs.select(arc.alias("arc")).groupBy("arc").count().collect()}
    parts = docs.sparkSession.createDataFrame(
        place_arcs(counts, arcs, shards, points, slack), "arc long, first long, past long, shard int, slot long"
    ).select(F.struct("*").alias("part"))
    row = F.struct(*(c for c in docs.columns if c not in (shard, slot))).alias("row")
    keyed = docs.select(row, arc.alias("arc"), F.xxhash64(key).alias("hash"), F.xxhash64(*docs.columns).alias("tie"))
    # At most one part per arc and one more for each shard that fills up: bounded by the ring.
    placed = split_ranks(keyed, counts, arcs, rows_together).join(
        F.broadcast(parts),
        (F.col("arc") == F.col("part.arc")) & (F.col("rank") >= F.col("part.first")) & (F.col("rank") < F.col("part.past")),
    )
    return placed.select("row.*", F.col("part.shard").alias(shard), (F.col("part.slot") + F.col("rank") - F.col("part.first")).alias(slot))

"""Similarity digests of improbable features.

Every window of a text's bytes has a Shannon entropy.  Windows whose entropy is far from that
of ordinary prose are rare, so two texts that share them are likely to share their source.
The rarest window of each neighbourhood is kept, and its hash is put into a chain of small Bloom filters,
each closed when full.  Two chains are compared by the bits they share beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes in a window, windows on each side that a kept one must beat, and typical entropy in bits.
WINDOW, REACH, TYPICAL = 32, 16, 3.6
#: Bits of one filter, bits set for a feature, and features that fill a filter.
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
#: Bytes of short texts measured at once.
CHUNK = 1 << 16
#: Rows that a worker turns into Python strings at once.
ROWS = 256

_SCALE = 1 << 20
_TERMS = np.array([0] + [round(_SCALE * c * np.log2(c)) for c in range(1, WINDOW + 1)])
#: What a window's sum of c * log2(c) gains with the c-th equal byte.
_GAIN = np.diff(_TERMS)
#: Each feature bit is placed by 11 bits of the hash.
_SHIFTS = np.arange(0, 11 * FEATURE_BITS, 11, dtype=np.uint64)


def window_rarity(data: np.ndarray) -> np.ndarray:
    """For each window, how far its entropy is from the typical one, in whole steps.

    The count of each byte in a window changes by one byte in and one out as it slides, so the
    sums for all windows are one running total.  All of it is in integers, and so does
    not depend on what else is measured in the same call.
    """
    n = len(data)
    # Byte and position in one sortable number, so that equal bytes become neighbours.
    kind, place = (np.int32, 22) if n <= 1 << 22 else (np.int64, 40)
    keys = np.sort((data.astype(kind) << place) | np.arange(n, dtype=kind))
    order = keys & ((1 << place) - 1)
    before, after = np.zeros(n, np.int8), np.zeros(n, np.int8)
    for apart in range(1, min(WINDOW, n)):
        near = keys[apart:] - keys[:-apart] < WINDOW
        if not near.any():
            break
        before[apart:] += near
        after[:-apart] += near
    gained, lost = np.empty(n, np.int64), np.empty(n, np.int64)
    gained[order], lost[order] = _GAIN[before], _GAIN[after]
    # The byte that enters meets those of its window; the one that leaves had met those after it.
    total = np.cumsum(gained)
    total[WINDOW:] -= np.cumsum(lost)[:-WINDOW]
    entropy = np.log2(WINDOW) * _SCALE - total[WINDOW - 1 :] / WINDOW
    return (np.abs(entropy - TYPICAL * _SCALE) / (_SCALE >> 6)).astype(np.int32)


def features(texts: list[bytes]) -> list[list[int]]:
    """Hashes of each text's improbable windows, in text order.

    Texts are measured together with filling between them, enough that no window and no
    neighbourhood reaches two texts.  A window may hang over an edge by half, and a text too
    short for any is a feature as a whole.
    """
    gap = bytes(WINDOW + REACH)
    joined = gap + gap.join(texts) + gap
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts], dtype=np.int64) + len(gap)
    data = np.frombuffer(joined, np.uint8).astype(np.int16)
    # Bytes between texts all differ within a window, so they never count as repeated.
    data[(starts[:, None] - 1 - np.arange(len(gap))).ravel()] = np.tile(256 + np.arange(len(gap)), len(starts))
    rarity = window_rarity(data)
    used = np.concatenate([[0], np.cumsum(data < 256, dtype=np.int32)])
    rarity[used[WINDOW:] - used[:-WINDOW] < WINDOW // 2] = -1

    def highest(span: int) -> np.ndarray:
        """Maximum of ``span`` values from each position on, by doubling."""
        top, have = rarity, 1
        while have < span:
            step = min(have, span - have)
            top = np.maximum(top, np.concatenate([top[step:], np.full(step, -1, top.dtype)]))
            have += step
        return top

    top = highest(REACH)
    edge = np.full(REACH, -1, top.dtype)
    left, right = np.concatenate([edge, top[:-REACH]]), np.concatenate([top[1:], edge[:1]])
    kept = np.flatnonzero((rarity >= 0) & (rarity > left) & (rarity >= right))
    digest = xxhash.xxh64_intdigest
    found = [digest(joined[i : i + WINDOW]) for i in kept.tolist()]
    # A window may start before its text, by less than its width.
    cuts = np.searchsorted(kept, starts - WINDOW).tolist()
    return [found[a:b] or [digest(t)] * bool(t) for t, a, b in zip(texts, cuts, cuts[1:])]


def filters(hashes: list[int]) -> np.ndarray:
    """Bloom filters of distinct features in text order, as rows of bytes."""
    hashes = np.array(list(dict.fromkeys(hashes)), dtype=np.uint64)
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    chain = np.arange(len(hashes)) // FILTER_FEATURES
    bits[chain[:, None], (hashes[:, None] >> _SHIFTS) % np.uint64(FILTER_BITS)] = True
    return np.packbits(bits, axis=1)


def digests(texts: list[str | None]) -> Iterator[str]:
    """The digest of each text: its filters in hexadecimal, empty for a text without features."""
    part, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if part and size + len(data) > CHUNK:
            yield from (filters(f).tobytes().hex() for f in features(part))
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield from (filters(f).tobytes().hex() for f in features(part))


def likeness(a: str | None, b: str | None) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter chain is held against the most alike one of the other.  Shared
    bits count from what two unrelated filters of that fill share by chance up to the
    smaller filter's bits.  Equal digests have 1; one without features is unlike all others.
    """
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    width = FILTER_BITS // 4
    few, many = sorted(([int(x[i : i + width], 16) for i in range(0, len(x), width)] for x in (a, b)), key=len)
    many = [(f, f.bit_count()) for f in many]
    alike, weight = 0.0, 0
    for one in few:
        bits = one.bit_count()
        best = 0.0
        for other, other_bits in many:
            chance = bits * other_bits / FILTER_BITS
            # Filters that are nearly full or empty share all their bits by chance.
            best = max(best, ((one & other).bit_count() - chance) / max(min(bits, other_bits) - chance, 1))
        alike, weight = alike + bits * best, weight + bits
    return min(1.0, alike / weight)


def digest(text: Column) -> Column:
    """The digest of every text; equal texts have equal digests, and NULL counts as empty."""
    return compared(text)["digests"][0]


def compared(text: Column, *others: Column) -> Column:
    """The ``digests`` of a text and of others beside it, and the ``likeness`` of each other to the first.

    Both are arrays in the order of the arguments.  One worker does all of a row, a few rows at a time, so memory
    stays near that of the rows it was sent.
    """

    @F.arrow_udf("digests array<string>, likeness array<double>")
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows, near = [], []
            for at in range(0, len(columns[0]), ROWS):
                found = zip(*(digests(c.slice(at, ROWS).to_pylist()) for c in columns))
                for first, *rest in found:
                    rows.append([first, *rest])
                    near.append([likeness(first, d) for d in rest])
            arrays = pa.array(rows, pa.list_(pa.string())), pa.array(near, pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays(arrays, ["digests", "likeness"])

    # An iterator of tuples needs two columns or more.
    return run(text, *(others or (F.lit(None).cast("string"),)))

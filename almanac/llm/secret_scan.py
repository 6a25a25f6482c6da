"""Secrets in text: credential patterns, and strings too random to be words.

A candidate string is judged by the Shannon entropy of a window sliding over it.  The sum of
c * log2(c) over the window's character counts is updated for the one character that leaves
and the one that enters, so a long string costs one step per character.  Strings on the
allow-list are passed over, and so are windows that hold a familiar passage; a random window
elsewhere in the same string still counts.  Of class names, paths and the like, only what is not
made of words is judged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.llm.columns import find_all, let, running


class Credential(NamedTuple):
    kind: str
    pattern: str
    value_group: int
    least_chars: int


#: Patterns of credentials; matches whose value is shorter than ``least_chars`` are dropped.
CREDENTIALS = (
    Credential(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Credential("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more, which is the same as every run of which the short ones are dropped.
    Credential("hex", r"[0-9a-f]{32,}", 0, 32),
)


class CharacterClass(NamedTuple):
    kind: str
    pattern: str
    least_bits: float


#: Strings of one character class and the window entropy, in bits, from which they count as random.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9+/_=-])[0-9a-fA-F]{20,}(?![A-Za-z0-9+/_=-])", 2.8),
    CharacterClass("random_text", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 3.7),
)

#: Long strings that are no secrets.
ALLOWED = "|".join(
    (
        r"^[A-Za-z]?[a-z]+(?:[-_/=][A-Za-z]?[a-z]+)*[-_/=]*$",  # words, joined or not
        r"^[A-Z_/=-]+$",  # constants
        r"^[0-9+/_=-]+$",  # numbers and dates
        r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    )
)

#: Digits and letters in their order; every window over a listing of them holds eight in a row.
_ORDER = "0123456789abcdefghijklmnopqrstuvwxyz"
_IN_ORDER = "|".join(_ORDER[i : i + 8] for i in range(len(_ORDER) - 7))

#: Passages that make the window around them no secret.
FAMILIAR = rf"(.)\1{{5}}|(?i:example|sample|placeholder|changeme|{_IN_ORDER})"


#: Parts that names and paths are made of: words by their case, numbers between separators, and the separators.
WORD_LIKE = (
    r"(?<![0-9a-z])(?=[A-Za-z][a-z]{2})[A-Z]?[a-z]*[aeiouy][a-z]*(?![0-9a-z])|"
    r"(?<![0-9A-Za-z])[0-9]{1,8}(?![0-9A-Za-z])|[+/_=-]"
)


def without_words(value: Column) -> Column:
    """What is left of a string without its word-like parts, if they make up three quarters of it; else all of it."""
    return let(F.regexp_replace(value, WORD_LIKE, ""), lambda rest: F.when(4 * F.length(rest) <= F.length(value), rest).otherwise(value))


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")


def spans(text: Column, kind: str, pattern: str, value_group: int = 0, accept=None) -> Column:
    """Non-overlapping matches from the left as (kind, start, end, value), in code points.

    The pieces between matches give the positions: a match starts after all pieces and
    matches before it.  ``accept`` is a test of the value.
    """
    pieces = F.split(text, pattern, -1)
    found = F.arrays_zip(find_all(text, pattern).alias("whole"), find_all(text, pattern, value_group).alias("value"))

    def placed(pieces: Column, found: Column) -> Column:
        steps = F.transform(found, lambda m, i: (F.length(pieces[i]) + F.length(m["whole"])).cast("long"))

        def at(ends: Column, m: Column, i: Column) -> Column:
            end = ends[i + 1].cast("int")
            return F.struct(F.lit(kind).alias("kind"), (end - F.length(m["whole"])).alias("start"), end.alias("end"), m["value"].alias("value"))

        return let(running(steps, F.lit(0).cast("long"), lambda a, x: a + x), lambda ends: F.transform(found, lambda m, i: at(ends, m, i)))

    matches = F.when(text.rlike(pattern), let(pieces, lambda p: let(found, lambda f: placed(p, f)))).otherwise(_no_spans())
    return F.filter(matches, lambda m: accept(m["value"])) if accept else matches


def peak_entropy(value: Column, width: int = 20, familiar: str | None = None) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    Windows that match ``familiar`` count as 0.  NULL for shorter strings.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(width + 1)))

    def slide(chars: Column) -> Column:
        count = lambda window, c: F.size(window) - F.size(F.array_remove(window, c))
        first = F.slice(chars, 1, width)
        start = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + terms[count(first, c)])

        def lesser(least: Column, now: Column, last: Column) -> Column:
            # Only a window more random than all before it is worth a search.
            better = now < least
            if familiar is not None:
                better &= ~F.array_join(F.slice(chars, last - width + 1, width), "").rlike(familiar)
            return F.when(better, now).otherwise(least)

        def step(a: Column, i: Column) -> Column:
            # The characters that stay; i is the position from 1 of the one that enters.
            stay = F.slice(chars, i - width + 1, width - 1)
            leaving, entering = count(stay, chars[i - width - 1]), count(stay, chars[i - 1])
            now = a["sum"] + terms[leaving] - terms[leaving + 1] + terms[entering + 1] - terms[entering]
            return let(now, lambda now: F.struct(now.alias("sum"), lesser(a["least"], now, i).alias("least")))

        entering = F.slice(F.sequence(F.lit(1), F.size(chars)), width + 1, F.size(chars))
        initial = let(start, lambda s: F.struct(s.alias("sum"), lesser(terms[width], s, F.lit(width)).alias("least")))
        least = F.aggregate(entering, initial, step, lambda a: a["least"])
        return F.when(F.size(chars) >= width, F.lit(math.log2(width)) - least / width)

    return let(F.filter(F.split(value, ""), lambda c: c != ""), slide)


def secret_spans(
    text: Column,
    credentials: tuple[Credential, ...] = CREDENTIALS,
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES,
    allowed: str = ALLOWED,
    familiar: str = FAMILIAR,
    width: int = 20,
) -> Column:
    """All secrets of a text as an array of (kind, start, end, value), by start and then kind as listed.

    ``start`` and ``end`` (exclusive) count code points.  Spans of different kinds may overlap.
    A NULL or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = [
        spans(text, c.kind, c.pattern, c.value_group, lambda v, c=c: F.length(v) >= c.least_chars) for c in credentials
    ] + [
        spans(text, c.kind, c.pattern, 0, lambda v, c=c: ~v.rlike(allowed) & F.coalesce(peak_entropy(without_words(v), width, familiar) >= c.least_bits, F.lit(False)))
        for c in classes
    ]
    order = F.array(*(F.lit(c.kind) for c in (*credentials, *classes)))
    ranked = F.transform(
        F.concat(*found), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    )
    return F.transform(F.sort_array(ranked), lambda r: r["span"])


def redact(text: Column, found: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced; overlapping spans are masked once.

    ``found`` is ordered by start.  Texts without spans come back as they were.
    """

    def masked(found: Column, until: Column) -> Column:
        # until[i] is the end of all spans before span i.
        piece = lambda s, i: F.when(
            s["start"] >= until[i], F.concat(F.substring(text, (until[i] + 1).cast("int"), (s["start"] - until[i]).cast("int")), F.lit(mask))
        ).otherwise("")
        tail = F.substring(text, (F.element_at(until, -1) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(found, piece), ""), tail)

    def all_masked(found: Column) -> Column:
        ends = running(F.transform(found, lambda s: s["end"].cast("long")), F.lit(0).cast("long"), lambda a, x: F.greatest(a, x))
        return F.when(F.size(found) > 0, let(ends, lambda until: masked(found, until))).otherwise(text)

    return let(found, all_masked)

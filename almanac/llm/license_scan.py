"""Licence detection with a positional index of rare words.

Every licence text has key phrases that a document must hold.  One scan counts in how many
documents each of their words occurs.  The second looks up each document's rarest licence words:
those at least as rare as the rarest word of every phrase, so that no phrase is without one.
A word's postings say where each phrase would start, and a phrase is a candidate where all its rare
words agree on the start.  It is then compared word for word.  A licence is found where its phrases
stand about as far apart as in its text, and its score is the share of that text's words in place.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import LOWER, UPPER, find_all, let, lower_ascii
from almanac.llm.license_texts import NAMED_LICENSES, OTHER_LICENSES, Template

#: Digits, lower-case ASCII letters and every character beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Phrase(NamedTuple):
    """A key phrase, its place in the licence text, and the passage of the text that is judged by it."""

    template: int
    order: int
    words: list[str]
    at: int
    passage: list[str]
    before: int


def license_words(text: Column) -> Column:
    return find_all(lower_ascii(F.coalesce(text, F.lit(""))), LICENSE_WORD)


def _split(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.translate(str.maketrans(UPPER, LOWER)))


def key_phrases(templates: Sequence[Template]) -> list[Phrase]:
    """The key phrases of all templates; each is judged by the text from it to the next one, the first by all before it too."""
    phrases = []
    for number, template in enumerate(templates):
        text, keys, places = _split(template.text), [_split(k) for k in template.keys], []
        for key in keys:
            after = places[-1] + 1 if places else 0
            places.append(next(i for i in range(after, len(text)) if text[i : i + len(key)] == key))
        starts = [0, *places[1:], len(text)]
        for order, (key, at) in enumerate(zip(keys, places)):
            passage = text[starts[order] : starts[order + 1]]
            phrases.append(Phrase(number, order, key, at, passage, at - starts[order]))
    return phrases


def word_rarity(docs: DataFrame, vocabulary: Sequence[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of the given words over all documents: one entry per word, whatever the corpus."""
    found = F.array_intersect(license_words(F.col(text)), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(F.array_append(found, F.lit(""))).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in counts.collect()}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) for w in vocabulary}


def rare_word_postings(phrases: Sequence[Phrase], rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """The (phrase, position) pairs of each word that is rare enough to be looked up.

    The limit is the rarity that the rarest word of every phrase reaches.
    """
    limit = min(max(rarity[w] for w in p.words) for p in phrases)
    postings = defaultdict(list)
    for number, phrase in enumerate(phrases):
        for position, word in enumerate(phrase.words):
            if rarity[word] >= limit:
                postings[word].append((number, position))
    return dict(postings)


def _word_list(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _phrase_places(words: Column, phrases: Sequence[Phrase], postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Every place of every phrase as (phrase, at, hits), ``hits`` being the words of its passage in place."""
    rare = sorted(postings)
    looked_up = F.array(*(F.array(*(F.struct(F.lit(p).alias("phrase"), F.lit(o).alias("offset")) for p, o in postings[w])) for w in rare))
    votes_needed = [sum(p == number for found in postings.values() for p, _ in found) for number in range(len(phrases))]
    needed = F.array(*map(F.lit, votes_needed))
    keys = F.array(*(_word_list(p.words) for p in phrases))
    passages = F.array(*(F.struct(_word_list(p.passage).alias("words"), F.lit(p.before).alias("before")) for p in phrases))

    marked = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))), lambda m: m.isNotNull()
    )
    votes = F.flatten(
        F.transform(
            marked,
            lambda m: F.transform(
                F.get(looked_up, F.array_position(_word_list(rare), m["word"]).cast("int") - 1),
                lambda p: F.struct(p["phrase"].alias("phrase"), (m["at"] - p["offset"]).alias("at")),
            ),
        )
    )
    # Equal votes are neighbours once sorted: the last one that a phrase needs makes it a candidate.
    agreed = lambda votes: F.filter(votes, lambda v, i: F.get(votes, i - F.get(needed, v["phrase"]) + 1) == v)
    whole = lambda v: (v["at"] >= 0) & (F.slice(words, F.greatest(v["at"], F.lit(0)) + 1, F.size(F.get(keys, v["phrase"]))) == F.get(keys, v["phrase"]))

    def hits(at: Column, passage: Column) -> Column:
        same = F.filter(passage["words"], lambda w, i: F.get(words, at - passage["before"] + i) == w)
        return F.size(same)

    return F.transform(
        F.filter(let(F.array_sort(votes), agreed), whole),
        lambda v: F.struct(v["phrase"].alias("phrase"), v["at"].alias("at"), hits(v["at"], F.get(passages, v["phrase"])).alias("hits")),
    )


def _licenses(places: Column, templates: Sequence[Template], phrases: Sequence[Phrase], first: int, past: int, drift: int) -> Column:
    """The licences ``first`` to ``past`` whose phrases all stand at their distance from the first one."""

    def of(number: int) -> Column:
        numbers = [i for i, p in enumerate(phrases) if p.template == number]
        start, length = phrases[numbers[0]], sum(len(phrases[i].passage) for i in numbers)

        def hits_near(place: Column, number: int) -> Column:
            """Hits of the best place of another phrase near where it is due; NULL without one."""
            due = place["at"] + phrases[number].at - start.at
            near = F.filter(places, lambda p: (p["phrase"] == number) & (F.abs(p["at"] - due) <= drift))
            return F.array_max(F.transform(near, lambda p: p["hits"]))

        score = lambda place: sum((hits_near(place, i) for i in numbers[1:]), place["hits"]) / length
        label = F.lit(templates[number].label).alias("label")
        return F.transform(
            F.filter(places, lambda p: p["phrase"] == numbers[0]),
            lambda p: F.struct(label, p["at"].cast("long").alias("at"), score(p).alias("score")),
        )

    found = F.filter(F.flatten(F.array(*map(of, range(first, past)))), lambda f: f["score"].isNotNull())
    none = F.filter(F.array(F.struct(F.lit("").alias("label"), F.lit(0).cast("long").alias("at"), F.lit(0.0).alias("score"))), lambda f: F.lit(False))
    return F.when(F.size(places) == 0, none).otherwise(F.array_sort(found, lambda a, b: (a["at"] - b["at"]).cast("int")))


def scan_licenses(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    named: Sequence[Template] = NAMED_LICENSES,
    others: Sequence[Template] = OTHER_LICENSES,
    drift: int = 40,
) -> DataFrame:
    """Every licence of every text.

    Returns the id, ``n_words``, ``named`` and ``others``: arrays of (label, position of the first
    key phrase from 0, score) in text order, for templates that name a licence and for the rest.
    Key phrases of one licence may stand up to ``drift`` words nearer or farther than in its text,
    for names and numbering that authors put between them.  A NULL or empty text has no words and
    empty arrays; repeated rows and NULL ids are kept, and no other column is read.
    """
    templates = [*named, *others]
    phrases = key_phrases(templates)
    rarity = word_rarity(docs, sorted({w for p in phrases for w in p.words}), text)
    postings = rare_word_postings(phrases, rarity)

    def found(words: Column) -> Column:
        return let(
            _phrase_places(words, phrases, postings),
            lambda places: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _licenses(places, templates, phrases, 0, len(named), drift).alias("named"),
                _licenses(places, templates, phrases, len(named), len(templates), drift).alias("others"),
            ),
        )

    return docs.select(F.col(id), let(license_words(F.col(text)), found).alias("found")).select(id, "found.*")

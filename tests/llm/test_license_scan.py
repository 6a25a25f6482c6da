import re

import pytest

from almanac.llm import license_texts
from almanac.llm.license_scan import NAMED_LICENSES, OTHER_LICENSES, key_phrases, rare_word_postings, scan_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(text, templates, drift=40):
    """Word count and the (position, label) of every licence, by trying every position."""
    words, found = split(text), []
    places = lambda words, phrase: [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    for t in templates:
        keys = [split(k) for k in t.keys]
        in_text = [places(split(t.text), k)[0] for k in keys]
        rest = [(places(words, k), at - in_text[0]) for k, at in zip(keys[1:], in_text[1:])]
        for first in places(words, keys[0]):
            if all(any(abs(p - first - away) <= drift for p in found_at) for found_at, away in rest):
                found.append((first, t.label))
    return len(words), sorted(found)


def labels(rows):
    return {r.doc_id: {p.label for p in r.named + r.others} for r in rows}


def test_places_match_a_direct_search(spark, odd_docs, some_docs):
    made_up = spark.createDataFrame(
        [
            (100, "MIT License, mit-license; the MIT\nlicense. MIT Licenseé"),
            (101, "GNU Lesser General Public License and Mozilla Public License"),
            (102, "license mit apache general public"),
            (103, "Apache License " * 50),
            (104, license_texts.BSD_TEXT + license_texts.ZLIB_TEXT + license_texts.BSD_TEXT),
            (105, license_texts.ISC_TEXT.replace("appear in all copies", "be kept")),
        ],
        "doc_id long, text string",
    )
    docs = made_up.union(odd_docs.select("doc_id", "text")).union(some_docs.select("doc_id", "text"))
    rows = scan_licenses(docs, id="text").collect()
    assert len(rows) == docs.count()
    for r in rows:
        for got, templates in ((r.named, NAMED_LICENSES), (r.others, OTHER_LICENSES)):
            assert (r.n_words, sorted((p["at"], p.label) for p in got)) == by_hand(r.text, templates)
            assert all(0 < p.score <= 1 for p in got)


def test_whole_texts_are_found_with_full_score(spark):
    texts = [(i, f"Copyright (c) 2020 A. Person\n\n{t.text}\nint main() {{}}") for i, t in enumerate(OTHER_LICENSES)]
    for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        assert (OTHER_LICENSES[r.doc_id].label, 1.0) in {(p.label, p.score) for p in r.others}


@pytest.mark.parametrize(
    "text, label",
    [
        ("# SPDX-License-Identifier: Apache-2.0", "apache"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "gpl"),
        ("Distributed under the Boost Software License, Version 1.0.", "boost"),
        ("To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to this.", "cc0"),
    ],
)
def test_usual_notices(spark, text, label):
    assert labels(scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()) == {1: {label}}


def test_a_changed_text_scores_less(spark):
    changed = license_texts.MIT_TEXT.replace("sublicense", "rent").replace("TORT", "ELSE")
    docs = spark.createDataFrame([(1, changed), (2, "the mit license"), (3, "x. Released under the MIT License.")], "doc_id long, text string")
    scores = {r.doc_id: (r.named + r.others)[0].score for r in scan_licenses(docs).collect()}
    assert 0.9 < scores[1] < 1 and scores[2] < 1 and scores[3] == 1


def test_every_phrase_has_a_word_that_is_looked_up():
    phrases = key_phrases([*NAMED_LICENSES, *OTHER_LICENSES])
    vocabulary = sorted({w for p in phrases for w in p.words})
    rarity = {w: float(len(w)) for w in vocabulary}
    postings = rare_word_postings(phrases, rarity)
    assert {p for found in postings.values() for p, _ in found} == set(range(len(phrases)))
    assert len(postings) < len(vocabulary)


def test_empty_table(no_docs):
    assert scan_licenses(no_docs).count() == 0

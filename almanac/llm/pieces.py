"""SentencePiece encoding by a table of distinct words.

A piece may begin with white space markers but never has one after another character, so no
merge reaches across the start of a marked word.  A text is cut there, each distinct marked
word is segmented once, and the ids are put back in text order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: Words kept by one Python worker, and the longest word worth keeping; both only bound memory.
MOST_WORDS, MOST_CHARS = 200_000, 64


class WordEncoder:
    """Encodes texts with one model, keeping the ids of words it has met."""

    def __init__(self, model: str | bytes):
        import sentencepiece

        source = {"model_proto": model} if isinstance(model, bytes) else {"model_file": model}
        self.model = sentencepiece.SentencePieceProcessor(**source)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that reach across words")
        self.marked_words = re.compile(f"{MARK}+[^{MARK}]*")
        self.known: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        ids = self.known.get(word)
        if ids is None:
            # The model puts one marker before what it encodes; a lone marker is a piece by itself.
            found = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id(MARK)]
            ids = np.array(found, dtype=np.int32)
            if len(word) <= MOST_CHARS:
                if len(self.known) >= MOST_WORDS:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        return np.concatenate([self.word(w) for w in self.marked_words.findall(MARK + text.replace(" ", MARK))])


@lru_cache(maxsize=2)
def encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of every text as an integer array, without begin or end ids.

    ``model`` is the content of a model file, so executors need no path to it.  NULL and
    empty texts have no ids.
    """

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encoder(model).encode(t) for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of every array of piece ids; empty for NULL or no ids."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            sp = encoder(model).model
            yield pd.Series([sp.decode(a.tolist()) if a is not None and len(a) else "" for a in arrays], dtype=object)

    return run(ids)

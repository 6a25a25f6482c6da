import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from almanac.llm.jobs import piece_model
from almanac.llm.pieces import WordEncoder, decode, encode

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of models")


def test_ids_and_texts_match_the_library(odd_docs, some_docs):
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = odd_docs.select("text").union(some_docs.select("text"))
    rows = docs.select("text", encode(F.col("text"), model).alias("ids")).withColumn("back", decode(F.col("ids"), model)).collect()
    for r in rows:
        expected = library.encode(r.text or "")
        assert r.ids == expected
        assert r.back == library.decode(expected)


def test_random_mixtures_of_spaces_and_marks():
    model = piece_model()
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), WordEncoder(model)
    parts, pick = [" ", "  ", "▁", "a", "é", "\n", "\t", "the", " x", ".", "日", "😀", "\0", "1", "　", "ing"], random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(12)))
        assert ours.encode(text).tolist() == library.encode(text), repr(text)

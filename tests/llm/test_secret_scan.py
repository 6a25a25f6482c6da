import math
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from almanac.llm.secret_scan import peak_entropy, redact, secret_spans

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {
    "assign": (re.compile(ASSIGN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}
#: Made-up credentials; none of them opens anything.
MADE_UP = [
    "é AKIAABCDEFGHIJ1234 password: 'hunter22hunter' token=abc secret=password=zzzzzzzzzzz AKIA12 " * 3,
    "TOKEN : short API_KEY='q8Zr7TnW2xLk5Vb9' api-key=no 😀 apikey=aaaaaaaaaaaa",
    "0123456789abcdef" * 4 + "g" + "0" * 31,
    "q8Zr7TnW2xLk5Vb9cYd3 stands alone, donaudampfschifffahrtsgesellschaft is a word",
]


def spans_by_hand(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_credentials_match_a_direct_search(spark, odd_docs, some_docs):
    made_up = spark.createDataFrame([(t,) for t in MADE_UP], "text string")
    docs = made_up.union(odd_docs.select("text")).union(some_docs.select("text"))
    for r in docs.select("text", secret_spans(F.col("text")).alias("spans")).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE] == spans_by_hand(r.text)
        assert all(r.text[s.start : s.end].endswith(s.value) for s in r.spans)


def test_random_strings_are_found_and_words_are_not(spark):
    df = spark.createDataFrame([(MADE_UP[3],)], "text string").select(secret_spans(F.col("text")).alias("s"))
    assert [(s.kind, s.start, s.end) for s in df.first().s] == [("random_text", 0, 20)]


def test_familiar_passages_hide_only_their_own_window(spark):
    # Made-up keys; the first has the layout of an unencrypted private key on one line.
    key = "q8Zr7TnW2xLk5Vb9cYd3Hs6Mf1"
    random = ["b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAAAMwAAAAtz" + key, f"home/example/keys/{key}", "A1C93E5B70D2F8461B9E" + "0" * 8]
    plain = [
        "Example-Key-0000000001",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        "0123456789abcdef0123456789ABCDEF",
        "aB1" + "x" * 40,
    ]
    df = spark.createDataFrame([(t,) for t in random + plain], "text string")
    found = {r.text: [s.value for s in r.s if s.kind.startswith("random")] for r in df.select("text", secret_spans(F.col("text")).alias("s")).collect()}
    assert all(t in found[t] for t in random)
    assert not any(found[t] for t in plain)


def test_sliding_entropy_equals_that_of_each_window(spark):
    values = ["a" * 19, "a" * 20, "abcdefghijklmnopqrstuvwxyz", "aaaaaaaaaaaaaaaaaaaabcdefghijklmnopqrs", MADE_UP[2]]

    def highest(v, width=20):
        entropy = lambda w: -sum(n / width * math.log2(n / width) for n in Counter(w).values())
        return max((entropy(v[i : i + width]) for i in range(len(v) - width + 1)), default=None)

    for r in spark.createDataFrame([(v,) for v in values], "v string").select("v", peak_entropy(F.col("v")).alias("h")).collect():
        expected = highest(r.v)
        assert r.h == expected if expected is None else abs(r.h - expected) < 1e-9


def test_masked_text_has_no_secret_left(spark):
    df = spark.createDataFrame([(t,) for t in [*MADE_UP, "", None, "plain"]], "text string")
    masked = df.select("text", redact(F.col("text"), secret_spans(F.col("text"))).alias("masked"))
    rows = masked.withColumn("left", secret_spans(F.col("masked"))).collect()
    assert all(r.left == [] for r in rows)
    assert [r.masked for r in rows[-3:]] == ["", None, "plain"]
    assert rows[3].masked == "[SECRET] stands alone, donaudampfschifffahrtsgesellschaft is a word"


def test_names_and_paths_are_no_secrets(spark):
    plain = [
        "AbstractSingletonProxyFactoryBean",
        "org/springframework/beans/BeanDefinitionParser",
        "https://en.wikipedia.org/wiki/History_of_the_Byzantine_Empire_under_Justinian",
        "/articles/2023/05/how-to-bake-sourdough-bread-v2",
    ]
    # A made-up key at the end of a long path.
    hidden = "/home/service/configuration/production/credentials/storage/account/q8Zr7TnW2xLk5Vb9cYd3Hs6Mf1"
    df = spark.createDataFrame([(t,) for t in [*plain, hidden]], "text string")
    found = {r.text: r.s for r in df.select("text", secret_spans(F.col("text")).alias("s")).collect()}
    assert found.pop(hidden) and not any(found.values())


def test_many_secrets_in_one_text(spark):
    # Made-up credentials, thousands in one text.
    text = "".join(f"é token=abcdefgh{i:06d} " for i in range(8000))
    df = spark.createDataFrame([(text,)], "text string").select(secret_spans(F.col("text")).alias("s"), "text")
    start = time.monotonic()
    r = df.select("s", redact(F.col("text"), F.col("s")).alias("masked")).first()
    assert [(s.kind, s.start, s.end) for s in r.s if s.kind in BASE] == spans_by_hand(text)
    assert r.masked == "é [SECRET] " * 8000
    assert time.monotonic() - start < 20

import re
from collections import Counter

from pyspark.sql import functions as F

from almanac.llm.quality_rules import passes, passes_rules, text_statistics, too_short_or_repetitive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_a_direct_count(odd_docs, some_docs):
    docs = odd_docs.select("text").union(some_docs.select("text"))
    rows = docs.select("text", text_statistics(F.col("text")).alias("s")).collect()
    for r in rows:
        got = (r.s.n_words, r.s.word_chars, r.s.n_symbols, r.s.n_dup_lines, r.s.n_repeat_words)
        assert got == by_hand(r.text), (r.text or "")[:80]


def test_verdict_rejects_junk_and_keeps_prose(spark):
    prose = "It was the best of times and it was the worst of times for all who lived in the old town by the sea."
    made_up = [(prose, True), (prose.replace(" ", "*** "), False), ("buy now " * 50, False), ("short", False), (None, False)]
    df = spark.createDataFrame(made_up, "text string, expected boolean")
    for r in df.withColumn("kept", passes_rules(F.col("text"))).collect():
        assert r.kept == r.expected, r.text


def test_prose_with_tokens_and_contact_data_is_kept(spark):
    # Made-up tokens, address and phone number; none of them is in use.
    token = "269b1c0e0846a65f2d3e5c5b87c0e4c7a7a587d1"
    prose = "The key of the old house is with the man who lives by the sea, and he is not at home today."
    rows = [(f"{prose} It was {token} and is now {token[::-1]}.",), (f"{prose} Ask at 192.0.2.24 or call +1 (705) 555-0169.",)]
    df = spark.createDataFrame(rows, "text string")
    assert df.where(passes_rules(F.col("text"))).count() == len(rows)


def test_most_labelled_documents_are_judged_as_labelled(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    s = docs.select("quality", text_statistics(F.col("text")).alias("s"))
    r = s.select("quality", passes(F.col("s")).alias("kept"), too_short_or_repetitive(F.col("s")).alias("failed"))
    counts = {(x.quality, x.kept): x["count"] for x in r.where("not failed").groupBy("quality", "kept").count().collect()}
    assert counts.get((0, True), 0) <= 0.05 * sum(n for (q, _), n in counts.items() if q == 0)
    assert counts.get((1, False), 0) <= 0.02 * sum(n for (q, _), n in counts.items() if q == 1)


def test_empty_table(no_docs):
    assert no_docs.where(passes_rules(F.col("text"))).count() == 0


#: Plain prose in languages without a list of stop words, written for the test.
PROSE = [
    "Вчера мы долго гуляли по старому городу и смотрели на реку, а потом зашли в маленькое кафе, где подавали горячий чай, свежий хлеб и варенье из вишни.",
    "Wczoraj długo chodziliśmy po starym mieście i patrzyliśmy na rzekę, a potem weszliśmy do małej kawiarni, gdzie podawano gorącą herbatę, świeży chleb i dżem z wiśni.",
    "Dün eski şehirde uzun süre yürüdük ve nehre baktık, sonra küçük bir kahveye girdik; orada sıcak çay, taze ekmek ve vişne reçeli vardı, akşam eve yorgun ama mutlu döndük.",
    "कल हम पुराने शहर में देर तक घूमते रहे और नदी को देखते रहे, फिर एक छोटी दुकान में गए जहाँ गरम चाय और ताज़ी रोटी मिलती थी।",
]


def test_prose_of_other_languages_passes(spark):
    words = " ".join(f"Zorp{i} blick{i} quandle{i}" for i in range(20))
    df = spark.createDataFrame([(t,) for t in [*PROSE, words]], "text string")
    assert [r.kept for r in df.select(passes_rules(F.col("text")).alias("kept")).collect()] == [True] * len(PROSE) + [False]

"""Quality rules: a threshold table compiled into one projection of text statistics.

Every statistic is a built-in expression over the words or lines of one text, so a table
of rules costs one scan, no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.llm.columns import WORD, find_all, let, total, words_of

SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, German, French, Indonesian and Spanish; Dutch, Italian and Portuguese share many.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of", "on", "or",
    "that", "the", "this", "to", "was", "with", "you",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "pas", "pour", "que", "qui", "sur",
    "un", "une",
    "dan", "di", "ini", "itu", "yang", "untuk", "dengan", "tidak",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)

#: Letters that none of these languages uses.  Texts where they are common have no list of stop words.
OTHER_LETTERS = r"[\p{L}&&[^A-Za-zÀ-ÿŒœẞŸ]]+"
OTHER_LANGUAGE = 0.05

#: Statistic, smallest and largest accepted value (None: no limit).
RULES = (
    ("mean_word_chars", 2.0, 16.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
    ("echo_ratio", None, 0.2),
)


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words inside a window of ``width`` words that occurs twice or more in the same text.

    Windows are compared by 64-bit hash.  Only texts with a repeated hash go on to sort
    their windows, mark the repeated ones and add up the words they cover.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(repeats(s), words_under))

    def repeats(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(
            F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
        )

    def words_under(at: Column) -> Column:
        gap = lambda p, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - p, F.lit(width)))
        return total(F.transform(at, lambda p, j: gap(p, j).cast("long")))

    def combined(hashes: Column, span: int) -> Column:
        """Hashes of ``width`` words in a row, from those of ``span`` words, by doubling."""
        if span == width:
            return F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        step = min(span, width - span)
        return let(
            F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step))), lambda h: combined(h, span + step)
        )

    return let(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: combined(h, 1)),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def text_statistics(text: Column) -> Column:
    """Counts and ratios of a text as one struct; a NULL text counts as empty, with ratios of 0.

    ``stop_word_ratio`` is NULL for texts in a language without a list of stop words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    def counts(words: Column, lines: Column) -> Column:
        stop = F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(find_all(text, SYMBOL)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(stop).cast("long").alias("n_stop_words"),
            F.size(find_all(text, OTHER_LETTERS)).alias("n_other_letters"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_echoes"),
        )

    def with_ratios(c: Column) -> Column:
        kept = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(c[k].alias(k) for k in kept),
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            ratio(c["n_symbols"], c["word_chars"]).alias("symbol_ratio"),
            F.when(c["n_other_letters"] <= OTHER_LANGUAGE * c["n_words"], ratio(c["n_stop_words"], c["n_words"])).alias(
                "stop_word_ratio"
            ),
            ratio(c["n_dup_lines"], c["n_lines"]).alias("dup_line_ratio"),
            ratio(c["n_echoes"], c["n_words"]).alias("echo_ratio"),
        )

    return let(words_of(text), lambda w: let(lines, lambda ln: let(counts(w, ln), with_ratios)))


def too_short_or_repetitive(stats: Column) -> Column:
    """Fewer than 20 words, or over 30% of the words in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def passes(stats: Column, rules=RULES) -> Column:
    """Whether a text's statistics meet every limit of a threshold table; a NULL statistic has no limit."""
    verdict = ~too_short_or_repetitive(stats)
    for name, least, most in rules:
        if least is not None:
            verdict &= F.coalesce(stats[name] >= least, F.lit(True))
        if most is not None:
            verdict &= F.coalesce(stats[name] <= most, F.lit(True))
    return verdict


def passes_rules(text: Column, rules=RULES) -> Column:
    """Whether a text passes, straight from the text."""
    return let(text_statistics(text), lambda stats: passes(stats, rules))

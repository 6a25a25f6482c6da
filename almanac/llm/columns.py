"""Column and table helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import new_work_folder

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it was."""
    return F.translate(text, UPPER, LOWER)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1), "")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.size(words_of(text)).cast("long")


def total(numbers: Column, zero: Column | None = None) -> Column:
    """Sum of an array of numbers."""
    return F.aggregate(numbers, F.lit(0).cast("long") if zero is None else zero, lambda a, x: a + x)


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], chunk: int = 64) -> Column:
    """``start`` and what ``step(so far, item)`` makes of it after every item: a running sum or maximum of numbers from 0.

    Appending to an array copies it, so this goes by chunks: first over the results of whole
    chunks, then inside each.
    """
    grown = lambda part, first: F.aggregate(part, F.array(first), lambda a, x: F.array_append(a, step(F.element_at(a, -1), x)))
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / chunk).cast("int")), lambda k: F.slice(items, k * chunk + 1, chunk))
    whole = lambda parts: F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("long"), step))
    inside = lambda parts, before: F.flatten(F.transform(parts, lambda p, k: F.slice(grown(p, before[k]), F.when(k == 0, 1).otherwise(2), chunk + 1)))
    return let(parts, lambda p: let(grown(whole(p), start), lambda before: inside(p, before)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read back.

    Later steps then neither repeat the work behind them nor depend on the executors
    that did it, and Spark knows the table's true size when it plans a join.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let the session send at most so many texts to a Python worker at once.

    Spark's own limit of 10,000 rows is meant for numbers; as many long texts, and what is made
    of them, would not fit beside the executor's heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))

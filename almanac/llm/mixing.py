"""Mix the sources of a corpus to target weights.

Words are summed per source, targets follow from the sources' weights, and a source's rate is
its target over its size.  Each document is then taken floor(rate) times, plus once more if
its seeded hash falls below the fraction.  A few long documents can pull one such draw off
target, so each source is drawn under several seeds at once and keeps the one that comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.columns import stored, word_count


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """``target`` words for each row of (source, source_size).

    Sources by code point, NULL last, take the weights in turn and divide ``share`` times all
    words.  No target exceeds ``most_repeats`` times its source; what one source cannot take
    goes to the others by weight.  With sources in order of the level at which they are full,
    the common level of the rest is the largest one found when any first part is full.
    """
    # One row per source, so these windows hold no more rows than there are sources.
    by_name, fill = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn])
        .withColumn("most", most_repeats * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _copies(rate: Column, seed: Column | int, id: str) -> Column:
    """floor(rate), and one more where the id's hash under the seed is below the fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col(id)), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(
    docs: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size", seeds: int = 32, **targets
) -> DataFrame:
    """Per source: ``source_size``, ``target``, the repetition ``rate`` and the ``seed`` of its draw.

    ``docs`` needs the id, the source and a word count.  The table has one row per source and is
    stored, so a join with it is broadcast only if its real size allows.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.col(size).alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = source_targets(sizes, **targets).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rated = stored(rated, "mixing-targets")
    drawn = [F.sum(F.col("size") * _copies(F.col("rate"), k, "id")).alias(f"seed{k}") for k in range(seeds)]
    rates = rated.select(F.col("source").alias("name"), "rate")
    taken = rows.join(rates, F.col("source").eqNullSafe(F.col("name"))).groupBy("name").agg(*drawn)
    errors = F.array(*(F.struct(F.abs(F.col(f"seed{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(seeds)))
    return stored(
        rated.join(taken, F.col("source").eqNullSafe(F.col("name"))).select(
            "source", "source_size", "target", "rate", F.array_min(errors)["seed"].alias("seed")
        ),
        "mixing-plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame, id: str = "doc_id", source: str = "source", name: str = "copies") -> DataFrame:
    """The documents with the number of times the mix takes each, and its source's plan as ``mix``.

    Rows with equal ids draw alike, and a rerun draws the same.  NULL ids draw as one id, and a NULL source is a
    source like any other.  Columns of the documents named ``mix`` or ``name`` are replaced.
    """
    kept = F.struct(*(c for c in docs.columns if c not in ("mix", name))).alias("doc")
    keyed = docs.select(kept, F.col(id).alias("id"), F.col(source).alias("source"))
    plan = plan.select(F.struct("source", "source_size", "target", "rate", "seed").alias("mix"))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("mix.source")))
    return joined.select("doc.*", "mix", _copies(F.col("mix.rate"), F.col("mix.seed"), "id").alias(name))


def mixed(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with, whatever their names.

    A NULL or blank text has no words: it adds nothing to its source's size and is taken at the source's rate.  A source
    without any words is left out, and an empty table gives an empty mix.
    """
    narrow = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    plan = mixing_plan(stored(narrow, "document-sizes"), "id", "source", "size", **options)
    taken = with_copies(docs.select(F.struct(*docs.columns).alias("doc"), F.col(id).alias("id"), F.col(source).alias("source")), plan, "id")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

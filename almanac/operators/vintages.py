"""Vintages: the same series and date downloaded in more than one raw file.

A file is later when its listing's ``modified_at`` is greater, ties going to the
greater path; files missing from the listing rank as oldest.  Within a file the
greater ``seq`` wins.

Rows are first reduced to one per file and month, with a value for each day of the month.  The
aggregate's values have a fixed width, so Spark reduces the rows in a hash table before anything is
shuffled, and paths and listing times travel once a month and not once a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import calendar_month, calendar_year, valid_date, valid_value
from almanac.functions.sql import TYPED_SQL

DAYS = range(1, 32)


def _months_by_file(raw: DataFrame) -> DataFrame:
    """``series, path, ano, mes, held, valores``: the value of each day, and as bits the days that the file holds."""
    rows = raw.select(
        "series", "path", "seq", valid_date("data").alias("d"), valid_value("valor").alias("v")
    ).where(F.col("d").isNotNull()).withColumn("day", F.dayofmonth("d"))
    return (
        rows.groupBy("series", "path", calendar_year("d").alias("ano"), calendar_month("d").alias("mes"))
        .agg(
            F.bit_or(F.expr("shiftleft(1, day - 1)")).alias("held"),
            *[F.max_by("v", F.when(F.col("day") == day, F.col("seq"))).alias(f"v{day}") for day in DAYS],
        )
        .select("series", "path", "ano", "mes", "held", F.array(*[f"v{day}" for day in DAYS]).alias("valores"))
    )


def _vintages(raw: DataFrame, listing: DataFrame, least: int = 1) -> DataFrame:
    """``series, data, found``: each date's ``valor, path`` in every file that holds it, the latest file first.

    Months held by fewer than ``least`` files are left out.
    """
    dated = _months_by_file(raw).join(listing.select("path", "modified_at").distinct(), "path", "left")
    files = F.sort_array(F.collect_list(F.struct("modified_at", "path", "held", "valores")), asc=False)
    months = dated.groupBy("series", "ano", "mes").agg(files.alias("files")).where(F.size("files") >= least)

    def on_day(day: Column) -> Column:
        holders = F.filter("files", lambda f: f["held"].bitwiseAND(F.call_function("shiftleft", F.lit(1), day - 1)) != 0)
        found = F.transform(holders, lambda f: F.struct(F.get(f["valores"], day - 1).alias("valor"), f["path"].alias("path")))
        return F.struct(day.alias("day"), found.alias("found"))

    days = F.transform(F.array(*[F.lit(day) for day in DAYS]), on_day)
    return (
        months.select("series", "ano", "mes", F.inline(days))
        .where(F.size("found") >= least)
        .select("series", F.make_date("ano", "mes", "day").alias("data"), "found")
    )


def latest_vintage_observations(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """``series, data, valor, path``: per series and date, the row of the latest file."""
    latest = F.col("found")[0]
    return _vintages(raw, listing).select("series", "data", latest["valor"].alias("valor"), latest["path"].alias("path"))


def vintage_revisions(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Values that changed between the first and the latest vintage of a series and date."""
    old, new = F.element_at("found", -1), F.col("found")[0]
    return (
        _vintages(raw, listing, least=2)
        .where(~old["valor"].eqNullSafe(new["valor"]))
        .select(
            "series",
            "data",
            old["valor"].alias("old_valor"),
            new["valor"].alias("new_valor"),
            old["path"].alias("old_path"),
            new["path"].alias("new_path"),
        )
    )


# Test queries over the input tables, in DuckDB SQL.
_PER_FILE = f"""
SELECT p.*, coalesce(lf.modified_at, TIMESTAMP '0001-01-01') AS m
FROM (SELECT series, d AS data, path, arg_max_null(v, seq) AS valor FROM ({TYPED_SQL}) t
      WHERE d IS NOT NULL GROUP BY series, d, path) p
LEFT JOIN landed_files lf ON lf.path = p.path
"""

LATEST_VINTAGE_SQL = f"""
SELECT series, data, w.valor AS valor, w.path AS path
FROM (SELECT series, data, arg_max_null({{'valor': valor, 'path': path}}, (m, path)) AS w
      FROM ({_PER_FILE}) x GROUP BY series, data) y
"""

VINTAGE_REVISIONS_SQL = f"""
SELECT series, data, o.valor AS old_valor, n.valor AS new_valor, o.path AS old_path, n.path AS new_path
FROM (SELECT series, data, count(*) AS n_files,
             arg_min_null({{'valor': valor, 'path': path}}, (m, path)) AS o,
             arg_max_null({{'valor': valor, 'path': path}}, (m, path)) AS n
      FROM ({_PER_FILE}) x GROUP BY series, data) y
WHERE n_files >= 2 AND o.valor IS DISTINCT FROM n.valor
"""

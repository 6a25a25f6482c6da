"""Data-quality profiles of the raw layer.

Every profile is a grouped aggregate with partial aggregation before the
shuffle, so a series that holds a large share of the rows costs one partial
row per task and group, never one task holding the whole series.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import (
    calendar_month,
    calendar_year,
    is_bad_date,
    is_bad_value,
    valid_date,
    valid_value,
)
from almanac.functions.sql import TYPED_SQL, grain_sql
from almanac.operators.catalog import series_of_grain, supported_series


def validate_observations(raw: DataFrame) -> DataFrame:
    """Per series: NULL and malformed date and value texts, and whether a strict run passes."""
    return raw.groupBy("series").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("data").isNull()).alias("n_null_date"),
        F.count_if(is_bad_date("data")).alias("n_bad_date"),
        F.count_if(F.col("valor").isNull()).alias("n_null_value"),
        F.count_if(is_bad_value("valor")).alias("n_bad_value"),
    ).withColumn("strict_ok", (F.col("n_bad_date") == 0) & (F.col("n_bad_value") == 0))


def split_observations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: typed rows that parse, and malformed rows with their reason.

    NULL text is not malformed.  Quarantined rows keep their raw text byte for byte.
    """
    bad_d, bad_v = is_bad_date("data"), is_bad_value("valor")
    reason = (
        F.when(bad_d & bad_v, F.lit("bad_date_and_value"))
        .when(bad_d, F.lit("bad_date"))
        .when(bad_v, F.lit("bad_value"))
    )
    flagged = raw.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(
        "path", "seq", "series", "data", "valor", "reason"
    )
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    return clean, quarantine


def series_date_span(raw: DataFrame) -> DataFrame:
    """Per series: rows, rows with a valid date, distinct dates, first and last date."""
    d = valid_date("data")
    return raw.select("series", d.alias("d")).groupBy("series").agg(
        F.count("*").alias("n_rows"),
        F.count("d").alias("n_valid_dates"),
        F.countDistinct("d").alias("n_distinct_dates"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def raw_volume_by_series(raw: DataFrame) -> DataFrame:
    """Per series: files, rows and share of all rows, to expose skew.

    The total is a scalar subquery, not a single-partition window.
    """
    total = raw.select(F.count("*")).scalar()
    return raw.groupBy("series").agg(
        F.countDistinct("path").alias("n_files"), F.count("*").alias("n_rows")
    ).withColumn("share", F.col("n_rows").cast("double") / total)


def duplicate_date_report(raw: DataFrame) -> DataFrame:
    """Valid dates held by two or more rows of a series, with their files and distinct values.

    Counting distinct files and values costs a row for each of them, so only the rows of months
    that repeat a date are counted: those with more rows than days held.
    """
    d = valid_date("data")
    rows = raw.select(
        "series", "path", d.alias("data"), valid_value("valor").alias("v"), calendar_year(d).alias("ano"), calendar_month(d).alias("mes")
    ).where(F.col("data").isNotNull())
    month = ["series", "ano", "mes"]
    held = F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("data") - 1))
    repeating = rows.groupBy(*month).agg(F.count("*").alias("n"), held.alias("held")).where(F.col("n") > F.bit_count("held"))
    return (
        # Hashing the few months spares a sort of all rows.
        rows.join(repeating.select(*month).hint("shuffle_hash"), month)
        .groupBy("series", "data")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("path").alias("n_files"),
            F.countDistinct("v").alias("n_values"),
        )
        .where(F.col("n_rows") >= 2)
    )


def out_of_period_rows(raw: DataFrame) -> DataFrame:
    """Rows whose valid date falls outside the year of the folder they were landed in."""
    d = valid_date("data")
    return raw.select("path", "seq", "series", "year", d.alias("data")).where(
        F.col("data").isNotNull() & (calendar_year("data") != F.col("year"))
    )


def _present_months(raw: DataFrame) -> DataFrame:
    d = valid_date("data")
    return (
        raw.select("series", calendar_year(d).alias("ano"), calendar_month(d).alias("mes"))
        .where(F.col("ano").isNotNull())
        .distinct()
    )


def missing_months(raw: DataFrame) -> DataFrame:
    """Months inside each series' span of valid dates that hold no valid observation."""
    present = _present_months(raw)
    span = present.groupBy("series").agg(
        F.min(F.make_date("ano", "mes", F.lit(1))).alias("lo"),
        F.max(F.make_date("ano", "mes", F.lit(1))).alias("hi"),
    )
    months = span.select(
        "series", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")
    ).select("series", calendar_year("m").alias("ano"), calendar_month("m").alias("mes"))
    return months.join(present, ["series", "ano", "mes"], "left_anti")


def grain_mismatch_report(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog series whose date spacing contradicts their declared grain.

    A series is observed daily when some calendar month holds two or more
    distinct valid dates, else monthly.
    """
    d = valid_date("data")
    per_month = (
        raw.select("series", d.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("series", calendar_year("d").alias("ano"), calendar_month("d").alias("mes"))
        .agg(F.countDistinct("d").alias("n_dates"))
    )
    per_series = per_month.groupBy("series").agg(F.max("n_dates").alias("max_dates"))
    declared = supported_series(catalog).withColumnRenamed("grain", "declared")
    return (
        per_series.join(declared, "series")
        .withColumn(
            "observed",
            F.when(F.col("max_dates") >= 2, F.lit("daily")).otherwise(F.lit("monthly")),
        )
        .where(F.col("observed") != F.col("declared"))
        .select("series", "declared", "observed", "max_dates")
    )


def monthly_grain_conflicts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Months of monthly series holding more than one observation.

    The rows are cut to the monthly series first: daily series hold most rows,
    and counting their distinct dates and values would cost far more than the
    semi join, which adaptive execution broadcasts when the catalog is small and
    splits by skew otherwise.
    """
    d = valid_date("data")
    rows = (
        raw.join(series_of_grain(catalog, "monthly"), "series", "left_semi")
        .select("series", d.alias("d"), valid_value("valor").alias("v"))
        .where(F.col("d").isNotNull())
    )
    return (
        rows.groupBy("series", calendar_year("d").alias("ano"), calendar_month("d").alias("mes"))
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("d").alias("n_dates"),
            F.countDistinct("v").alias("n_values"),
        )
        .where(F.col("n_rows") >= 2)
    )


def stale_current_year(
    raw: DataFrame,
    listing: DataFrame,
    current_year: int | None = None,
    as_of: datetime.date | None = None,
    max_lag_days: int = 7,
) -> DataFrame:
    """Series whose current-year data stops well before ``as_of``: a file frozen at first download."""
    today = datetime.date.today()
    current_year = current_year or today.year
    as_of = as_of or today
    rows = raw.where(F.col("year") == current_year)
    per_series = rows.groupBy("series").agg(F.max(valid_date("data")).alias("last_date"))
    files = rows.select("series", "path").distinct()
    landed = (
        files.join(listing.select("path", "modified_at"), "path")
        .groupBy("series")
        .agg(F.max("modified_at").alias("landed_at"))
    )
    lag = F.datediff(F.lit(as_of), F.col("last_date"))
    return (
        per_series.join(landed, "series", "left")
        .select(
            "series",
            "last_date",
            "landed_at",
            lag.cast("int").alias("lag_days"),
        )
        .withColumn(
            "stale", F.coalesce(F.col("lag_days") > max_lag_days, F.lit(True))
        )
    )


# Test queries over the input tables, in DuckDB SQL.
OBSERVATION_PROFILE_SQL = f"""
SELECT series, count(*) AS n_rows,
       count(*) FILTER (WHERE data_text IS NULL) AS n_null_date,
       count(*) FILTER (WHERE data_text IS NOT NULL AND d IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE valor_text IS NULL) AS n_null_value,
       count(*) FILTER (WHERE valor_text IS NOT NULL AND v IS NULL) AS n_bad_value,
       count(*) FILTER (WHERE (data_text IS NOT NULL AND d IS NULL)
                           OR (valor_text IS NOT NULL AND v IS NULL)) = 0 AS strict_ok
FROM ({TYPED_SQL}) t GROUP BY series
"""

QUARANTINE_SQL = f"""
SELECT path, seq, series, data_text AS data, valor_text AS valor,
       CASE WHEN bd AND bv THEN 'bad_date_and_value' WHEN bd THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM (SELECT *, data_text IS NOT NULL AND d IS NULL AS bd, valor_text IS NOT NULL AND v IS NULL AS bv
      FROM ({TYPED_SQL}) t) x
WHERE bd OR bv
"""

DATE_SPAN_SQL = f"""
SELECT series, count(*) AS n_rows, count(d) AS n_valid_dates, count(DISTINCT d) AS n_distinct_dates,
       min(d) AS first_date, max(d) AS last_date
FROM ({TYPED_SQL}) t GROUP BY series
"""

RAW_VOLUME_SQL = """
SELECT series, count(DISTINCT path) AS n_files, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM raw_observations)::DOUBLE AS share
FROM raw_observations GROUP BY series
"""

DUPLICATE_DATES_SQL = f"""
SELECT series, d AS data, count(*) AS n_rows, count(DISTINCT path) AS n_files, count(DISTINCT v) AS n_values
FROM ({TYPED_SQL}) t WHERE d IS NOT NULL GROUP BY series, d HAVING count(*) >= 2
"""

OUT_OF_PERIOD_SQL = f"""
SELECT path, seq, series, year, d AS data FROM ({TYPED_SQL}) t
WHERE d IS NOT NULL AND year(d) <> year
"""

MISSING_MONTHS_SQL = f"""
WITH m AS (SELECT DISTINCT series, CAST(date_trunc('month', d) AS DATE) AS m FROM ({TYPED_SQL}) t
           WHERE d IS NOT NULL),
     s AS (SELECT series, min(m) AS lo, max(m) AS hi FROM m GROUP BY series),
     g AS (SELECT series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM s)
SELECT series, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS INTEGER) AS mes FROM g
WHERE NOT EXISTS (SELECT 1 FROM m x WHERE x.series = g.series AND x.m = g.m)
"""

GRAIN_MISMATCH_SQL = f"""
WITH pm AS (SELECT series, year(d) AS y, month(d) AS mo, count(DISTINCT d) AS n FROM ({TYPED_SQL}) t
            WHERE d IS NOT NULL GROUP BY ALL),
     ps AS (SELECT series, max(n) AS max_dates FROM pm GROUP BY series)
SELECT * FROM (
  SELECT c.series, lower(trim(c.grain)) AS declared,
         CASE WHEN ps.max_dates >= 2 THEN 'daily' ELSE 'monthly' END AS observed, ps.max_dates
  FROM series_catalog c JOIN ps ON ps.series = c.series
  WHERE lower(trim(c.grain)) IN ('daily', 'monthly')) x
WHERE observed <> declared
"""

MONTHLY_CONFLICTS_SQL = f"""
SELECT series, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, count(*) AS n_rows,
       count(DISTINCT d) AS n_dates, count(DISTINCT v) AS n_values
FROM ({TYPED_SQL}) t
WHERE d IS NOT NULL AND series IN (SELECT series FROM series_catalog WHERE {grain_sql()} = 'monthly')
GROUP BY ALL HAVING count(*) >= 2
"""

STALE_CURRENT_YEAR_SQL = f"""
WITH r AS (SELECT * FROM ({TYPED_SQL}) t WHERE year = 2026),
     s AS (SELECT series, max(d) AS last_date FROM r GROUP BY series),
     l AS (SELECT f.series, max(lf.modified_at) AS landed_at
           FROM (SELECT DISTINCT series, path FROM r) f JOIN landed_files lf ON lf.path = f.path
           GROUP BY f.series)
SELECT series, last_date, landed_at, lag_days, coalesce(lag_days > 7, true) AS stale
FROM (SELECT s.series, s.last_date, l.landed_at,
             CAST(DATE '2026-12-31' - s.last_date AS INTEGER) AS lag_days
      FROM s LEFT JOIN l ON l.series = s.series) x
"""

"""Monthly statistics of series: averages, compounded changes, an aligned panel and its history.

All of them reduce the raw rows to one row per series and month (or day, or file
date) before anything else, so windows and the catalog join meet few rows even for
a series that holds a large share of the raw layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import calendar_month, calendar_year, series_label, valid_date, valid_value
from almanac.functions.sql import TYPED_SQL, grain_sql
from almanac.operators.catalog import series_of_grain, supported_series
from almanac.operators.observations import month_ends_by_file, monthly_last


def _month_number() -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.col("ano") * 12 + F.col("mes") - 1


def month_end_average(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``ano, mes, valor_mensal, indicador``: mean of each daily series' valid values per month.

    A date counts once, with the valid value of its greatest row by ``(path, seq)``,
    so repeated rows and refreshed files add no weight.  A month whose dates all lack
    a valid value has a NULL mean; a NaN among the values makes the mean NaN.
    """
    value = valid_value("valor")
    by_date = (
        raw.select("series", valid_date("data").alias("d"), "path", "seq", value.alias("v"))
        .where(F.col("d").isNotNull())
        .groupBy("series", "d")
        .agg(F.max(F.when(F.col("v").isNotNull(), F.struct("path", "seq", "v")))["v"].alias("v"))
    )
    by_month = by_date.groupBy("series", calendar_year("d").alias("ano"), calendar_month("d").alias("mes")).agg(
        F.avg("v").alias("valor_mensal")
    )
    return by_month.join(series_of_grain(catalog, "daily"), "series").select(
        "ano", "mes", "valor_mensal", series_label("series").alias("indicador")
    )


def accumulated_12_months(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicador, ano, mes, valor_mensal, acumulado_12m`` of the monthly series of percent changes.

    The last column compounds a month with the eleven calendar months before it and
    is NULL unless all twelve have a value.
    """
    months = monthly_last(raw).where(F.col("ano").isNotNull()).join(series_of_grain(catalog, "monthly"), "series")
    year = Window.partitionBy("series").orderBy("month").rangeBetween(-11, 0)
    factor = F.product(1 + F.col("valor_mensal") / 100).over(year)
    complete = F.count("valor_mensal").over(year) == 12
    return months.withColumn("month", _month_number()).select(
        series_label("series").alias("indicador"),
        "ano",
        "mes",
        "valor_mensal",
        F.when(complete, 100 * (factor - 1)).alias("acumulado_12m"),
    )


def monthly_panel(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicador, ano, mes, valor_mensal, age_months``: every series on one gapless monthly grid.

    A month without a value of its own carries the nearest earlier one;
    ``age_months`` says how many months old that value is.  Each observed month is
    repeated up to the next observed one, so the grid needs no join.
    """
    months = (
        monthly_last(raw)
        .where(F.col("ano").isNotNull())
        .join(supported_series(catalog).select("series"), "series")
        .select("series", _month_number().alias("month"), "valor_mensal")
    )
    in_order = Window.partitionBy("series").orderBy("month")
    own = F.when(F.col("valor_mensal").isNotNull(), F.struct("valor_mensal", "month"))
    known = months.select(
        "series",
        F.last(own, ignorenulls=True).over(in_order).alias("known"),
        F.sequence("month", F.coalesce(F.lead("month").over(in_order) - 1, "month")).alias("months"),
    )
    return known.select("series", "known", F.explode("months").alias("month")).select(
        series_label("series").alias("indicador"),
        F.floor(F.col("month") / 12).cast("int").alias("ano"),
        (F.col("month") % 12 + 1).cast("int").alias("mes"),
        F.col("known.valor_mensal").alias("valor_mensal"),
        (F.col("month") - F.col("known.month")).cast("int").alias("age_months"),
    )


def month_end_history(raw: DataFrame, listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicador, ano, mes, valor_mensal, valid_from, valid_to``: month-end values as known over time.

    A row is known from the time its file was written.  One row per stretch of time
    with an unchanged value; ``valid_to`` is NULL for the current one.  Reading the
    rows valid at a past time gives the month-end table as it stood then.
    """
    month = ("series", "ano", "mes")
    by_file_time = (
        month_ends_by_file(raw)
        .where(F.col("ano").isNotNull())
        .join(listing.select("path", "modified_at"), "path")
        .groupBy(*month, "modified_at")
        .agg(F.max(F.struct("d", "modified_at", "path", "v")).alias("latest"))
        .join(series_of_grain(catalog, "daily"), "series")
    )
    in_time = Window.partitionBy(*month).orderBy("modified_at")
    values = by_file_time.select(*month, "modified_at", F.max("latest").over(in_time)["v"].alias("valor_mensal"))
    first = F.row_number().over(in_time) == 1
    same = F.lag("valor_mensal").over(in_time).eqNullSafe(F.col("valor_mensal"))
    changes = values.withColumn("changed", first | ~same).where("changed")
    return changes.select(
        series_label("series").alias("indicador"),
        "ano",
        "mes",
        "valor_mensal",
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(in_time).alias("valid_to"),
    )


# Test queries over the input tables, in DuckDB SQL.
_OF_GRAIN = f"series IN (SELECT series FROM series_catalog WHERE {grain_sql()} IN"

MONTH_AVERAGES_SQL = f"""
WITH days AS (SELECT series, d, arg_max_null(v, (path, seq)) FILTER (WHERE v IS NOT NULL) AS v
              FROM ({TYPED_SQL}) t WHERE d IS NOT NULL AND {_OF_GRAIN} ('daily')) GROUP BY series, d)
SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, avg(v) AS valor_mensal,
       upper(series) AS indicador
FROM days GROUP BY series, year(d), month(d)
"""

_MONTHS = f"""
SELECT series, CAST(date_trunc('month', d) AS DATE) AS m, arg_max_null(v, (d, path, seq)) AS v,
       any_value((SELECT {grain_sql()} FROM series_catalog c WHERE c.series = t.series)) AS grain
FROM ({TYPED_SQL}) t WHERE d IS NOT NULL AND {_OF_GRAIN} ('daily', 'monthly')) GROUP BY series, m
"""

TWELVE_MONTH_CHANGES_SQL = f"""
WITH months AS (SELECT * FROM ({_MONTHS}) m WHERE grain = 'monthly')
SELECT upper(a.series) AS indicador, CAST(year(a.m) AS INTEGER) AS ano, CAST(month(a.m) AS INTEGER) AS mes,
       any_value(a.v) AS valor_mensal,
       CASE WHEN count(b.v) = 12 THEN 100 * (product(1 + b.v / 100 ORDER BY b.m) - 1) END AS acumulado_12m
FROM months a JOIN months b ON b.series = a.series AND b.m BETWEEN a.m - INTERVAL 11 MONTH AND a.m
GROUP BY a.series, a.m
"""

MONTHLY_PANEL_SQL = f"""
WITH months AS ({_MONTHS}),
     grid AS (SELECT series, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
              FROM months GROUP BY series)
SELECT upper(g.series) AS indicador, CAST(year(g.m) AS INTEGER) AS ano, CAST(month(g.m) AS INTEGER) AS mes,
       k.v AS valor_mensal, CAST(date_diff('month', k.m, g.m) AS INTEGER) AS age_months
FROM grid g ASOF LEFT JOIN (SELECT * FROM months WHERE v IS NOT NULL) k ON k.series = g.series AND k.m <= g.m
"""

MONTH_END_HISTORY_SQL = f"""
WITH known AS (SELECT t.series, date_trunc('month', d) AS m, d, modified_at, path, seq, v
               FROM ({TYPED_SQL}) t JOIN landed_files USING (path)
               WHERE d IS NOT NULL AND {_OF_GRAIN} ('daily'))),
     times AS (SELECT DISTINCT series, m, modified_at AS since FROM known),
     vals AS (SELECT series, m, since, arg_max_null(v, (d, modified_at, path, seq)) AS v
              FROM times JOIN known USING (series, m) WHERE modified_at <= since GROUP BY ALL),
     marked AS (SELECT *, row_number() OVER w = 1 OR lag(v) OVER w IS DISTINCT FROM v AS changed
                FROM vals WINDOW w AS (PARTITION BY series, m ORDER BY since))
SELECT upper(series) AS indicador, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS INTEGER) AS mes,
       v AS valor_mensal, since AS valid_from,
       lead(since) OVER (PARTITION BY series, m ORDER BY since) AS valid_to
FROM marked WHERE changed
"""

"""Series made comparable: interest after inflation, and months without their yearly pattern.

Both reduce the raw rows to one row per series and month first, so the windows and joins after that meet few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import calendar_month, calendar_year, series_label, valid_date, valid_value
from almanac.functions.sql import TYPED_SQL, grain_sql
from almanac.operators.catalog import series_of_grain
from almanac.operators.observations import monthly_last


def finite(value: Column) -> Column:
    """The number, or NULL for NaN and the infinities."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def real_monthly_returns(raw: DataFrame, catalog: DataFrame, deflator: str | None = None) -> DataFrame:
    """``indicador, ano, mes, nominal, inflacao, juro_real``: what each daily rate earned per month, before and after inflation.

    Daily series hold percent per day, and a date counts once, with its greatest row by ``(path, seq)``.
    ``deflator`` names a monthly series of percent on the month before; by default it is the one with
    values in most months.  Without inflation for a month, or with one of -100, the real return is NULL.
    """
    typed = raw.select("series", "path", "seq", valid_date("data").alias("d"), finite(valid_value("valor")).alias("v"))
    dates = (
        typed.where(F.col("d").isNotNull() & F.col("v").isNotNull())
        .groupBy("series", "d")
        .agg(F.max_by("v", F.struct("path", "seq")).alias("v"))
        .select("series", calendar_year("d").alias("ano"), calendar_month("d").alias("mes"), "d", "v")
    )
    nominal = (
        dates.join(series_of_grain(catalog, "daily"), "series")
        .groupBy("series", "ano", "mes")
        .agg((100 * (F.product(1 + F.col("v") / 100) - 1)).alias("nominal"))
    )
    indexes = dates.join(series_of_grain(catalog, "monthly"), "series").groupBy("series", "ano", "mes").agg(F.max_by("v", "d").alias("inflacao"))
    if deflator is None:
        fullest = indexes.groupBy("series").count().orderBy(F.desc("count"), "series").limit(1).select("series")
        inflation = indexes.join(fullest, "series", "left_semi")
    else:
        inflation = indexes.where(F.col("series") == deflator)
    real = 100 * (F.try_divide(1 + F.col("nominal") / 100, 1 + F.col("inflacao") / 100) - 1)
    return nominal.join(inflation.drop("series"), ["ano", "mes"], "left").select(
        series_label("series").alias("indicador"), "ano", "mes", "nominal", "inflacao", real.alias("juro_real")
    )


def seasonally_adjusted(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicador, ano, mes, valor_mensal, sazonal, ajustado`` of the monthly series.

    The trend is a centred average over twelve months.  A calendar month's seasonal part is its mean distance from
    the trend, less the mean of all twelve; a series that lacks one of them has none.
    """
    months = monthly_last(raw).where(F.col("ano").isNotNull()).join(series_of_grain(catalog, "monthly"), "series")
    months = months.select("series", "ano", "mes", finite(F.col("valor_mensal")).alias("v"), (F.col("ano") * 12 + F.col("mes")).alias("month"))
    within = lambda first, last: Window.partitionBy("series").orderBy("month").rangeBetween(first, last)
    trend = (F.sum("v").over(within(-5, 5)) + (F.sum("v").over(within(-6, -6)) + F.sum("v").over(within(6, 6))) / 2) / 12
    complete = F.count("v").over(within(-6, 6)) == 13
    distances = months.select("series", "mes", F.when(complete, F.col("v") - trend).alias("distance"))
    factors = distances.groupBy("series", "mes").agg(F.avg("distance").alias("factor"))
    twelve = Window.partitionBy("series")
    seasonal = F.when(F.count("factor").over(twelve) == 12, F.col("factor") - F.avg("factor").over(twelve))
    return months.join(factors.select("series", "mes", seasonal.alias("sazonal")), ["series", "mes"]).select(
        series_label("series").alias("indicador"),
        "ano",
        "mes",
        F.col("v").alias("valor_mensal"),
        "sazonal",
        (F.col("v") - F.col("sazonal")).alias("ajustado"),
    )


# Test queries over the input tables, in DuckDB SQL.
REAL_RETURNS_SQL = f"""
WITH dates AS (SELECT series, d, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, arg_max(v, (path, seq)) AS v
               FROM ({TYPED_SQL}) t WHERE d IS NOT NULL AND isfinite(v) GROUP BY series, d),
     grains AS (SELECT series, {grain_sql()} AS grain FROM series_catalog),
     indexes AS (SELECT series, ano, mes, arg_max(v, d) AS inflacao FROM dates JOIN grains USING (series)
                 WHERE grain = 'monthly' GROUP BY ALL),
     deflator AS (SELECT series FROM indexes GROUP BY series ORDER BY count(*) DESC, series LIMIT 1),
     rates AS (SELECT series, ano, mes, 100 * (product(1 + v / 100) - 1) AS nominal FROM dates JOIN grains USING (series)
               WHERE grain = 'daily' GROUP BY ALL)
SELECT upper(series) AS indicador, ano, mes, nominal, inflacao,
       CASE WHEN inflacao <> -100 THEN 100 * ((1 + nominal / 100) / (1 + inflacao / 100) - 1) END AS juro_real
FROM rates LEFT JOIN (SELECT * EXCLUDE (series) FROM indexes WHERE series IN (FROM deflator)) USING (ano, mes)
"""

SEASONALLY_ADJUSTED_SQL = f"""
WITH months AS (SELECT series, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, arg_max_null(v, (d, path, seq)) AS last
                FROM ({TYPED_SQL}) t JOIN series_catalog USING (series)
                WHERE d IS NOT NULL AND {grain_sql()} = 'monthly' GROUP BY ALL),
     valid AS (SELECT series, ano, mes, ano * 12 + mes AS month, CASE WHEN isfinite(last) THEN last END AS v FROM months),
     trends AS (SELECT a.series, a.mes, a.month, a.v - sum(CASE WHEN abs(b.month - a.month) = 6 THEN b.v / 2 ELSE b.v END) / 12 AS distance
                FROM valid a JOIN valid b ON a.series = b.series AND b.month BETWEEN a.month - 6 AND a.month + 6
                GROUP BY a.series, a.mes, a.month, a.v HAVING count(b.v) = 13),
     factors AS (SELECT series, mes, avg(distance) AS factor FROM trends GROUP BY ALL),
     level AS (SELECT series, avg(factor) AS mean FROM factors GROUP BY series HAVING count(*) = 12)
SELECT upper(series) AS indicador, ano, mes, v AS valor_mensal, factor - mean AS sazonal, v - (factor - mean) AS ajustado
FROM valid LEFT JOIN (factors JOIN level USING (series)) USING (series, mes)
"""

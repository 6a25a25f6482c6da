"""Gaps of daily series, measured against each series' own working-day calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import valid_date
from almanac.functions.sql import TYPED_SQL, grain_sql
from almanac.operators.catalog import series_of_grain


def series_gaps_by_working_day(
    raw: DataFrame, catalog: DataFrame, calendars: DataFrame, holidays: DataFrame
) -> DataFrame:
    """``series, data``: working days inside a daily series' span on which it has no observation.

    Working days are Mondays to Fridays that are no holiday of the series' calendar;
    a series without a calendar has no holidays.  Only the days between neighbouring
    observations are listed, so a complete series costs one row per date.
    """
    dates = (
        raw.select("series", valid_date("data").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .join(series_of_grain(catalog, "daily"), "series")
    )
    following = F.lead("d").over(Window.partitionBy("series").orderBy("d"))
    days = (
        dates.select("series", "d", following.alias("following"))
        .where(F.datediff("following", "d") > 1)
        .select("series", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("following", 1))).alias("data"))
        .where(F.weekday("data") < 5)
    )
    closed = holidays.select("calendar_id", F.col("day").alias("data"))
    return (
        days.join(calendars.select("series", "calendar_id"), "series", "left")
        .join(closed, ["calendar_id", "data"], "left_anti")
        .select("series", "data")
    )


# Test query over the input tables, in DuckDB SQL.
WORKING_DAY_GAPS_SQL = f"""
WITH seen AS (SELECT DISTINCT series, d FROM ({TYPED_SQL}) t
              WHERE d IS NOT NULL AND series IN (SELECT series FROM series_catalog WHERE {grain_sql()} = 'daily')),
     days AS (SELECT series, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS data
              FROM seen GROUP BY series)
SELECT series, data FROM days
WHERE isodow(data) < 6
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.series = days.series AND s.d = days.data)
  AND NOT EXISTS (SELECT 1 FROM series_calendars c JOIN calendar_holidays h USING (calendar_id)
                  WHERE c.series = days.series AND h.day = days.data)
"""

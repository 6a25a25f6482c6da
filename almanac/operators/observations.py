"""Typing, labelling and month-end reduction of raw observations.

Raw observations are rows ``(path, series, year, seq, data, valor)``: one per
element of a raw file's JSON array, ``seq`` being the element's position.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import (
    calendar_month,
    calendar_year,
    cast_value,
    is_bad_date,
    is_bad_value,
    parse_date,
    series_label,
    valid_date,
    valid_value,
)
from almanac.functions.grouping import sort_prefix
from almanac.functions.sql import DAILY_MONTH_END_SQL as _DAILY
from almanac.functions.sql import TYPED_SQL as _TYPED
from almanac.functions.sql import grain_sql as _g
from almanac.operators.catalog import series_of_grain

MONTH_KEYS = ("ano", "mes")


def parsed_dates(raw: DataFrame, strict: bool = True) -> DataFrame:
    """``path, seq, data_parsed``: each raw date text parsed, strictly by default."""
    return raw.select("path", "seq", parse_date("data", strict).alias("data_parsed"))


def parsed_values(raw: DataFrame, strict: bool = True) -> DataFrame:
    """``path, seq, valor_parsed``: each raw value text parsed, strictly by default."""
    return raw.select("path", "seq", cast_value("valor", strict).alias("valor_parsed"))


def calendar_parts(raw: DataFrame) -> DataFrame:
    """``path, seq, ano, mes`` of each row's valid date (NULL when it has none)."""
    d = valid_date("data")
    return raw.select("path", "seq", calendar_year(d).alias("ano"), calendar_month(d).alias("mes"))


def tag_series(raw: DataFrame, series_col: str = "series") -> DataFrame:
    """Every column unchanged plus ``indicador``, the upper-cased series, as the last column."""
    return raw.withColumn("indicador", series_label(series_col))


def typed_observations(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One long typed table: ``path, seq, series, data, valor, ano, mes, indicador``."""
    return (
        raw.select(
            "path",
            "seq",
            "series",
            parse_date("data", strict).alias("data"),
            cast_value("valor", strict).alias("valor"),
        )
        .withColumn("ano", calendar_year("data"))
        .withColumn("mes", calendar_month("data"))
        .withColumn("indicador", series_label("series"))
    )


def rename_value(raw: DataFrame, name: str = "valor_mensal", strict: bool = False) -> DataFrame:
    """``series, data, <name>``: typed observations with the value column renamed in place."""
    return raw.select(
        "series",
        parse_date("data", strict).alias("data"),
        cast_value("valor", strict).alias("valor"),
    ).withColumnRenamed("valor", name)


def month_ends_by_file(raw: DataFrame) -> DataFrame:
    """``series, path, ano, mes, d, v``: each file's greatest row by (date, ``seq``) per series and month.

    Date and ``seq`` are compared as one number, so that all of the aggregate's values have a fixed
    width and Spark reduces the rows in a hash table that holds one entry per file and month, instead
    of sorting all of them.  Rows without a valid date form one group per file with NULL ``ano`` and ``mes``.
    """
    rows = raw.select("series", "path", "seq", valid_date("data").alias("d"), valid_value("valor").alias("v"))
    day = F.coalesce(F.dayofmonth("d"), F.lit(0)).cast("decimal(2,0)")
    seq = F.coalesce("seq", F.lit(-(2**63))).cast("decimal(19,0)")
    place = day * F.lit(Decimal(10**20)) + seq
    return rows.groupBy("series", "path", calendar_year("d").alias("ano"), calendar_month("d").alias("mes")).agg(
        F.max("d").alias("d"), F.max_by("v", place).alias("v")
    )


def _month_end_aggregate(raw: DataFrame, strict: bool, with_as_of: bool) -> DataFrame:
    """Per series and calendar month, the value of the greatest row by (date, path, seq).

    The rows are reduced to one per file and month first, so a series holding a large share of all rows
    sends few of them, and the choice among files, which compares paths, meets few rows too.  Rows
    without a valid date form one group per series with NULL ``ano`` and ``mes``.
    """
    picked = F.struct("v", "d") if with_as_of else F.col("v")
    ends = month_ends_by_file(raw).groupBy(sort_prefix("series", "d"), "series", "ano", "mes").agg(
        F.max_by(picked, F.struct("d", "path")).alias("pick")
    ).drop("prefix")
    if not strict:
        return ends
    bad = raw.where(is_bad_date("data") | is_bad_value("valor")).groupBy("series").agg(
        F.first(F.struct(F.col("data").alias("data_text"), F.col("valor").alias("valor_text"))).alias("bad_row"),
        F.count("*").alias("n_bad"),
    )
    return ends.join(bad, "series", "left")


def _keep_grain(agg: DataFrame, catalog: DataFrame, grain: str) -> DataFrame:
    """Month groups of the series of one grain.

    An inner join, not a semi join: the optimizer pushes a semi join below the
    aggregate onto the raw rows, where a large catalog would mean a sort-merge
    join keyed by series and a hot series in one task.  Joined here, the catalog
    meets one row per series and month, broadcast or not.
    """
    keep = series_of_grain(catalog, grain).withColumn("keep", F.lit(True))
    return agg.join(keep, "series").drop("keep")


def _raise_if_bad(df: DataFrame) -> DataFrame:
    message = F.concat(
        F.lit("invalid observation text in series "),
        F.col("series"),
        F.lit(": data='"),
        F.coalesce(F.col("bad_row.data_text"), F.lit("NULL")),
        F.lit("', valor='"),
        F.coalesce(F.col("bad_row.valor_text"), F.lit("NULL")),
        F.lit("'"),
    )
    return df.withColumn(
        "pick", F.when(F.col("n_bad") > 0, F.raise_error(message)).otherwise(F.col("pick"))
    )


def monthly_last(raw: DataFrame, strict: bool = False) -> DataFrame:
    """``series, ano, mes, valor_mensal`` for every series: the month's latest observation.

    Latest means the greatest valid date; ties go to the greater path, then the
    greater ``seq``, so the result does not depend on row order or partitioning.
    """
    agg = _month_end_aggregate(raw, strict, with_as_of=False)
    if strict:
        agg = _raise_if_bad(agg)
    return agg.select("series", "ano", "mes", F.col("pick").alias("valor_mensal"))


def daily_to_monthly(
    raw: DataFrame, catalog: DataFrame, strict: bool = False, sort: bool = True
) -> DataFrame:
    """``ano, mes, valor_mensal, indicador``: month-end values of the daily series.

    The reduction runs before the catalog join, so only one row per series and
    month meets the catalog; series absent from it or of another grain drop out
    there.  Strict mode checks the rows of every series during the reduction and
    fails only for groups that survive the join.  With ``sort`` the rows come ordered by label, year and month with
    NULLs first.  Strict mode fails on any malformed text of a daily series.
    """
    agg = _month_end_aggregate(raw, strict, with_as_of=False)
    agg = _keep_grain(agg, catalog, "daily")
    if strict:
        agg = _raise_if_bad(agg)
    out = agg.select(
        "ano", "mes", F.col("pick").alias("valor_mensal"), series_label("series").alias("indicador")
    )
    return sort_periods(out) if sort else out


def month_end_with_as_of_date(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicador, ano, mes, valor_mensal, as_of_date``: month-end values with their source date."""
    agg = _month_end_aggregate(raw, strict=False, with_as_of=True)
    agg = _keep_grain(agg, catalog, "daily")
    return agg.select(
        series_label("series").alias("indicador"),
        "ano",
        "mes",
        F.col("pick.v").alias("valor_mensal"),
        F.col("pick.d").alias("as_of_date"),
    )


def monthly_passthrough(
    raw: DataFrame, catalog: DataFrame, strict: bool = False, value_name: str = "valor_mensal"
) -> DataFrame:
    """``data, valor_mensal, indicador``: typed rows of the monthly series, one per raw row.

    Nothing is sorted, merged or dropped; the only exchange is the semi join with
    the catalog, which adaptive execution turns into a broadcast when it is small.
    """
    rows = raw.join(series_of_grain(catalog, "monthly"), "series", "left_semi")
    return rows.select(
        parse_date("data", strict).alias("data"),
        cast_value("valor", strict).alias(value_name),
        series_label("series").alias("indicador"),
    )


def sort_periods(df: DataFrame, keys: tuple[str, ...] = ("indicador",)) -> DataFrame:
    """Rows ordered by the keys, then ``ano`` and ``mes``, ascending with NULLs first."""
    cols = [F.col(k).asc_nulls_first() for k in (*keys, *MONTH_KEYS)]
    return df.orderBy(*cols)


def preview_rows(df: DataFrame, n: int = 20, keys: tuple[str, ...] = ("indicador",)) -> DataFrame:
    """The first ``n`` rows in period order, as a notebook would show them."""
    return sort_periods(df, keys).limit(n)


# Test queries over the input tables, in DuckDB SQL.

MONTH_END_VALUES_SQL = _DAILY

MONTH_END_PREVIEW_SQL = f"""
SELECT * FROM ({_DAILY}) m ORDER BY indicador, ano NULLS FIRST, mes NULLS FIRST LIMIT 20
"""

MONTH_END_WITH_SOURCE_DATE_SQL = f"""
SELECT upper(series) AS indicador, ano, mes, s.v AS valor_mensal, s.d AS as_of_date
FROM (SELECT series, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
             arg_max_null({{'v': v, 'd': d}}, (d, path, seq)) AS s
      FROM ({_TYPED}) t
      WHERE series IN (SELECT series FROM series_catalog WHERE {_g()} = 'daily')
      GROUP BY ALL) x
"""

MONTH_END_ALL_SERIES_SQL = f"""
SELECT series, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
       arg_max_null(v, (d, path, seq)) AS valor_mensal
FROM ({_TYPED}) t GROUP BY ALL
"""

MONTHLY_ROWS_SQL = f"""
SELECT d AS data, v AS valor_mensal, upper(series) AS indicador FROM ({_TYPED}) t
WHERE series IN (SELECT series FROM series_catalog WHERE {_g()} = 'monthly')
"""

TYPED_ROWS_SQL = f"""
SELECT path, seq, series, d AS data, v AS valor, CAST(year(d) AS INTEGER) AS ano,
       CAST(month(d) AS INTEGER) AS mes, upper(series) AS indicador
FROM ({_TYPED}) t
"""

PARSED_DATES_SQL = f"SELECT path, seq, d AS data_parsed FROM ({_TYPED}) t"

PARSED_VALUES_SQL = f"SELECT path, seq, v AS valor_parsed FROM ({_TYPED}) t"

CALENDAR_PARTS_SQL = f"""
SELECT path, seq, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes FROM ({_TYPED}) t
"""

RENAMED_VALUES_SQL = f"SELECT series, d AS data, v AS valor_mensal FROM ({_TYPED}) t"

TAGGED_ROWS_SQL = """
SELECT path, series, year, seq, data, valor, upper(series) AS indicador FROM raw_observations
"""

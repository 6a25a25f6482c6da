"""Load periods: the request plan and what the raw folder holds for each period.

A period is one series and one calendar year.  The raw folder listing has one
row per file ``(path, bytes, modified_at)``; only data files count for a period.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import data_file_parts, stray_kind
from almanac.functions.sql import DATA_FILES_SQL, PLAN_SQL, data_file_sql

PERIOD = ("series", "year")

# Request URL of the statistics API; {series_id}, {start} and {end} are filled in.
DEFAULT_URL_TEMPLATE = (
    "https://data.stats.invalid/api/series/{series_id}/values?format=json&start={start}&end={end}"
)


def _template_column(template: str, values: dict) -> F.Column:
    parts = []
    for piece in re.split(r"(\{[a-z_]+\})", template):
        if not piece:
            continue
        name = piece[1:-1] if piece.startswith("{") and piece.endswith("}") else None
        parts.append(values[name] if name in values else F.lit(piece))
    return F.concat(*parts)


def request_plan(
    catalog: DataFrame,
    first_year: int = 2015,
    last_year: int | None = None,
    url_template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """``series, year, start_date, end_date, url, file_name``: one request per series and year.

    The last year defaults to the current one; a first year after the last one
    plans nothing.
    """
    if last_year is None:
        last_year = datetime.date.today().year
    years = F.sequence(F.lit(first_year), F.lit(last_year)) if first_year <= last_year else None
    if years is None:
        years = F.array().cast("array<int>")
    plan = catalog.select(
        "series", "series_id", "file_prefix", F.explode(years).alias("year")
    )
    start = F.format_string("01/01/%d", F.col("year"))
    end = F.format_string("31/12/%d", F.col("year"))
    url = _template_column(
        url_template, {"series_id": F.col("series_id"), "start": start, "end": end}
    )
    return plan.select(
        "series",
        F.col("year").cast("int").alias("year"),
        start.alias("start_date"),
        end.alias("end_date"),
        url.alias("url"),
        F.concat(F.col("file_prefix"), F.col("year").cast("string"), F.lit(".json")).alias(
            "file_name"
        ),
    )


def data_files(
    listing: DataFrame, root: str = "bronze", extensions: tuple[str, ...] = (".json",)
) -> DataFrame:
    """``series, year, path, bytes, modified_at`` of the data files in a raw folder listing."""
    parts = data_file_parts("path", root, extensions)
    return (
        listing.select("path", "bytes", "modified_at", parts.alias("p"))
        .where(F.col("p").isNotNull())
        .select("p.series", "p.year", "path", "bytes", "modified_at")
    )


def discover_landed(listing: DataFrame, root: str = "bronze") -> DataFrame:
    """``series, year, path, bytes``: the raw data files, series and year from the folders."""
    return data_files(listing, root).select("series", "year", "path", "bytes")


def stray_file_report(listing: DataFrame, root: str = "bronze") -> DataFrame:
    """``path, bytes, kind`` of the files in the raw folder that are not data files."""
    return listing.where(data_file_parts("path", root).isNull()).select(
        "path", "bytes", stray_kind("path").alias("kind")
    )


def files_per_period(listing: DataFrame, root: str = "bronze") -> DataFrame:
    """Periods with two or more data files: refreshes or several writers."""
    return (
        data_files(listing, root)
        .groupBy(*PERIOD)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("bytes").alias("bytes"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .where(F.col("n_files") >= 2)
    )


def file_contents(raw: DataFrame) -> DataFrame:
    """``path, n_rows, unreadable`` per file of the raw observations.

    A file cut short reads as exactly one row with NULL ``data`` and ``valor``.
    """
    return raw.groupBy("path").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("data").isNull() & F.col("valor").isNull()).alias("n_null_rows"),
    ).select(
        "path", "n_rows", ((F.col("n_rows") == 1) & (F.col("n_null_rows") == 1)).alias("unreadable")
    )


def detect_broken_files(listing: DataFrame, raw: DataFrame, root: str = "bronze") -> DataFrame:
    """Data files that are empty or could not be read whole; they block refetching."""
    files = data_files(listing, root)
    contents = file_contents(raw).where("unreadable").select("path", "unreadable")
    return (
        files.join(contents, "path", "left")
        .select(
            "path",
            "series",
            "year",
            "bytes",
            "modified_at",
            F.when(F.col("bytes") == 0, F.lit("empty"))
            .when(F.col("unreadable"), F.lit("unreadable"))
            .alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def missing_periods(
    plan: DataFrame, files: DataFrame, refresh_from_year: int | None = None
) -> DataFrame:
    """Planned periods without any data file, plus every year from ``refresh_from_year`` on."""
    present = files.select(*PERIOD)
    if refresh_from_year is not None:
        present = present.where(F.col("year") < refresh_from_year)
    return plan.join(present, list(PERIOD), "left_anti")


def unattempted_periods(missing: DataFrame, responses: DataFrame) -> DataFrame:
    """Missing periods that the run never attempted, whatever the outcome."""
    return missing.join(responses.select(*PERIOD), list(PERIOD), "left_anti")


def resume_ingest_after_stop(
    plan: DataFrame, listing: DataFrame, raw: DataFrame, root: str = "bronze"
) -> DataFrame:
    """``series, year, reason``: periods without a complete data file, which a rerun fetches.

    ``no_file`` when the period has no data file, ``broken_file`` when all of them
    are empty or unreadable.
    """
    files = data_files(listing, root)
    unreadable = file_contents(raw).where("unreadable").select("path", "unreadable")
    per_period = (
        files.join(unreadable, "path", "left")
        .groupBy(*PERIOD)
        .agg(
            F.count_if((F.col("bytes") > 0) & F.col("unreadable").isNull()).alias("n_complete"),
        )
    )
    return (
        plan.select(*PERIOD)
        .join(per_period, list(PERIOD), "left")
        .where(F.col("n_complete").isNull() | (F.col("n_complete") == 0))
        .select(
            *PERIOD,
            F.when(F.col("n_complete").isNull(), F.lit("no_file"))
            .otherwise(F.lit("broken_file"))
            .alias("reason"),
        )
    )


def series_year_coverage(
    catalog: DataFrame, files: DataFrame, first_year: int = 2015, last_year: int = 2026
) -> DataFrame:
    """Per catalog series: years with data, first and last, and the gaps between them.

    The collected year sets hold at most one entry per year of the load period.
    """
    years = (
        files.where(F.col("year").between(first_year, last_year))
        .select(*PERIOD)
        .groupBy("series")
        .agg(F.collect_set("year").alias("years"))
    )
    cov = catalog.select("series").join(years, "series", "left")
    first, last = F.array_min("years"), F.array_max("years")
    gaps = F.filter(
        F.sequence(first, last), lambda y: ~F.array_contains(F.col("years"), y)
    )
    return cov.select(
        "series",
        F.when(F.col("years").isNull(), 0).otherwise(F.size("years")).cast("bigint").alias("n_years"),
        first.alias("first_year"),
        last.alias("last_year"),
        F.coalesce(F.when(F.col("years").isNotNull(), gaps), F.array().cast("array<int>"))
        .alias("missing_years"),
    )


def completeness_gate(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """``series, has_data, all_ok``: every catalog series needs at least one data file."""
    with_data = files.select("series").distinct().withColumn("has", F.lit(True))
    flags = catalog.select("series").join(with_data, "series", "left").select(
        "series", F.coalesce(F.col("has"), F.lit(False)).alias("has_data")
    )
    all_ok = flags.select(F.coalesce(F.bool_and("has_data"), F.lit(True))).scalar()
    return flags.withColumn("all_ok", all_ok)


# Test queries over the input tables, in DuckDB SQL.
REQUEST_PLAN_SQL = """
SELECT series, CAST(y AS INTEGER) AS year, '01/01/' || y AS start_date, '31/12/' || y AS end_date,
       'https://data.stats.invalid/api/series/' || series_id || '/values?format=json&start=01/01/'
         || y || '&end=31/12/' || y AS url,
       file_prefix || y || '.json' AS file_name
FROM (SELECT *, unnest(range(2015, 2027)) AS y FROM series_catalog) c
"""

DISCOVERED_FILES_SQL = f"SELECT series, year, path, bytes FROM ({DATA_FILES_SQL}) f"

STRAY_FILES_SQL = f"""
SELECT path, bytes,
       CASE WHEN regexp_extract(path, '([^/]*)$', 1) = '_SUCCESS' THEN 'marker'
            WHEN regexp_extract(path, '([^/]*)$', 1) LIKE '.%'
                 AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.crc' THEN 'checksum'
            WHEN regexp_matches(path, '(^|/)_temporary(/|$)') THEN 'temporary'
            WHEN path LIKE '%.tmp' THEN 'partial'
            ELSE 'other' END AS kind
FROM landed_files WHERE NOT {data_file_sql()}
"""

MULTI_FILE_PERIODS_SQL = f"""
SELECT series, year, count(*) AS n_files, sum(bytes) AS bytes, min(modified_at) AS first_modified,
       max(modified_at) AS last_modified
FROM ({DATA_FILES_SQL}) f GROUP BY series, year HAVING count(*) >= 2
"""

_UNREADABLE = """
SELECT path FROM raw_observations GROUP BY path
HAVING count(*) = 1 AND count(*) FILTER (WHERE data IS NULL AND valor IS NULL) = 1
"""

BROKEN_FILES_SQL = f"""
SELECT * FROM (
  SELECT f.path, f.series, f.year, f.bytes, f.modified_at,
         CASE WHEN f.bytes = 0 THEN 'empty' WHEN u.path IS NOT NULL THEN 'unreadable' END AS problem
  FROM ({DATA_FILES_SQL}) f LEFT JOIN ({_UNREADABLE}) u ON u.path = f.path) x
WHERE problem IS NOT NULL
"""

MISSING_PERIODS_SQL = f"""
SELECT series, year FROM ({PLAN_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({DATA_FILES_SQL}) f WHERE f.series = p.series AND f.year = p.year)
"""

UNATTEMPTED_PERIODS_SQL = f"""
SELECT series, year FROM ({MISSING_PERIODS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM api_responses a WHERE a.series = m.series AND a.year = m.year)
"""

RESUME_PERIODS_SQL = f"""
WITH f AS ({DATA_FILES_SQL}),
     pp AS (SELECT series, year,
                   count(*) FILTER (WHERE bytes > 0 AND path NOT IN (SELECT path FROM ({_UNREADABLE}) u))
                     AS n_complete
            FROM f GROUP BY series, year)
SELECT p.series, p.year, CASE WHEN pp.series IS NULL THEN 'no_file' ELSE 'broken_file' END AS reason
FROM ({PLAN_SQL}) p LEFT JOIN pp ON pp.series = p.series AND pp.year = p.year
WHERE pp.series IS NULL OR pp.n_complete = 0
"""

YEAR_COVERAGE_SQL = f"""
WITH y AS (SELECT series, list(DISTINCT year ORDER BY year) AS ys FROM ({DATA_FILES_SQL}) f
           WHERE year BETWEEN 2015 AND 2026 GROUP BY series)
SELECT c.series, CAST(coalesce(len(y.ys), 0) AS BIGINT) AS n_years,
       CAST(list_min(y.ys) AS INTEGER) AS first_year, CAST(list_max(y.ys) AS INTEGER) AS last_year,
       CAST(coalesce(list_filter(range(list_min(y.ys), list_max(y.ys) + 1),
                                 lambda x: NOT list_contains(y.ys, x)), []) AS INTEGER[]) AS missing_years
FROM series_catalog c LEFT JOIN y ON y.series = c.series
"""

COMPLETENESS_SQL = f"""
SELECT series, has_data, bool_and(has_data) OVER () AS all_ok
FROM (SELECT c.series, c.series IN (SELECT series FROM ({DATA_FILES_SQL}) f) AS has_data
      FROM series_catalog c) x
"""

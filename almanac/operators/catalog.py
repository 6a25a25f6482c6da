"""The series catalog: which series exist, their API code, file prefix, table and grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import normalize_grain
from almanac.functions.parsing import SUPPORTED_GRAINS


def series_of_grain(catalog: DataFrame, grain: str) -> DataFrame:
    """``series`` of the catalog rows whose normalized grain is ``grain``."""
    return catalog.where(normalize_grain("grain") == grain).select("series")


def supported_series(catalog: DataFrame) -> DataFrame:
    """``series, grain`` of the catalog rows with a supported grain, normalized."""
    return catalog.select("series", normalize_grain("grain").alias("grain")).where(
        F.col("grain").isin(*SUPPORTED_GRAINS)
    )


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """``series, grain, valid, reason``: the checks a catalog entry must pass before any work."""
    g = normalize_grain("grain")
    reason = (
        F.when(F.col("grain").isNull(), F.lit("missing_grain"))
        .when(~g.isin(*SUPPORTED_GRAINS), F.lit("unknown_grain"))
        .when(F.col("table_name").isNull(), F.lit("missing_table"))
    )
    return catalog.select(
        "series", g.alias("g"), reason.alias("reason")
    ).select(
        "series",
        F.col("g").alias("grain"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def route_by_grain(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``path, seq, series, grain``: each raw row of a series with a supported grain."""
    return raw.select("path", "seq", "series").join(supported_series(catalog), "series").select(
        "path", "seq", "series", "grain"
    )


def rejected_series(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``series, grain_text, reason``: raw series that no reduction accepts, and why."""
    present = raw.select("series").distinct()
    cat = catalog.select("series", F.col("grain").alias("grain_text"), F.lit(True).alias("in_catalog"))
    return (
        present.join(cat, "series", "left")
        .select(
            "series",
            "grain_text",
            F.when(F.col("in_catalog").isNull(), F.lit("not_in_catalog"))
            .when(F.col("grain_text").isNull(), F.lit("missing_grain"))
            .when(~normalize_grain("grain_text").isin(*SUPPORTED_GRAINS), F.lit("unknown_grain"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


# Test queries over the input tables, in DuckDB SQL.
ROUTED_ROWS_SQL = """
SELECT r.path, r.seq, r.series, lower(trim(c.grain)) AS grain
FROM raw_observations r JOIN series_catalog c ON r.series = c.series
WHERE lower(trim(c.grain)) IN ('daily', 'monthly')
"""

CATALOG_CHECKS_SQL = """
SELECT series, lower(trim(grain)) AS grain, reason IS NULL AS valid, reason
FROM (SELECT *, CASE WHEN grain IS NULL THEN 'missing_grain'
                     WHEN lower(trim(grain)) NOT IN ('daily', 'monthly') THEN 'unknown_grain'
                     WHEN table_name IS NULL THEN 'missing_table' END AS reason
      FROM series_catalog) c
"""

"""Hand-written bodies, listings and histories that need care."""

import math

from almanac.functions.responses import attempt_outcome
from almanac.operators.forecast import forecast_next_month
from almanac.operators.periods import series_year_coverage


def test_text_around_an_array_makes_a_body_invalid(spark):
    cases = {
        "[1]": "ok",
        " [1, 2] ": "ok",
        "[]": "empty",
        "[1] x": "invalid",
        "[1][2]": "invalid",
        "[1],[2]": "invalid",
        "[1": "invalid",
        "": "invalid",
        '{"a": 1}': "invalid",
    }
    df = spark.createDataFrame([(200, b) for b in cases], "status int, body string")
    assert {r.body: r.outcome for r in df.withColumn("outcome", attempt_outcome("status", "body")).collect()} == cases


def test_a_series_without_files_covers_no_years(spark):
    catalog = spark.createDataFrame([("a",), ("b",)], "series string")
    files = spark.createDataFrame([("a", 2019), ("a", 2021)], "series string, year int")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            rows = {r.series: (r.n_years, r.missing_years) for r in series_year_coverage(catalog, files, 2015, 2026).collect()}
            assert rows == {"a": (2, [2020]), "b": (0, [])}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_a_nan_month_counts_but_does_not_spoil_the_forecast(spark):
    months = [("A", 2020 + i // 12, i % 12 + 1, math.nan if i in (5, 23) else 100.0) for i in range(24)]
    rows = forecast_next_month(spark.createDataFrame(months, "indicador string, ano int, mes int, valor_mensal double")).collect()
    assert [(r.indicador, r.ano, r.mes, r.forecast) for r in rows] == [("A", 2022, 1, 100.0)]

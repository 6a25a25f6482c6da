"""The request plan and the catalog checks."""

from almanac.operators.catalog import rejected_series, validate_catalog
from almanac.operators.periods import request_plan


def catalog(spark):
    return spark.createDataFrame(
        [("selic", "11", "selic_", "t_selic", "daily"), ("ipca", "433", "ipca_", None, " Monthly"),
         ("x", "9", "x_", "t_x", "weekly"), ("y", "8", "y_", "t_y", None)],
        "series string, series_id string, file_prefix string, table_name string, grain string",
    )


def test_plan_spans_inclusive_years_with_urls_and_file_names(spark):
    rows = request_plan(catalog(spark), 2015, 2016).where("series = 'selic'").orderBy("year").collect()
    assert [(r.year, r.start_date, r.end_date, r.file_name) for r in rows] == [
        (2015, "01/01/2015", "31/12/2015", "selic_2015.json"),
        (2016, "01/01/2016", "31/12/2016", "selic_2016.json"),
    ]
    assert rows[0].url == (
        "https://data.stats.invalid/api/series/11/values?format=json&start=01/01/2015&end=31/12/2015"
    )


def test_a_first_year_after_the_last_plans_nothing(spark):
    assert request_plan(catalog(spark), 2017, 2015).count() == 0


def test_catalog_checks_and_rejections(spark):
    got = {r.series: (r.grain, r.valid, r.reason) for r in validate_catalog(catalog(spark)).collect()}
    assert got == {
        "selic": ("daily", True, None),
        "ipca": ("monthly", False, "missing_table"),
        "x": ("weekly", False, "unknown_grain"),
        "y": (None, False, "missing_grain"),
    }
    raw = spark.createDataFrame(
        [("p", "x", 2020, 0, "01/01/2020", "1"), ("p", "z", 2020, 0, "01/01/2020", "1"),
         ("p", "selic", 2020, 0, "01/01/2020", "1")],
        "path string, series string, year int, seq bigint, data string, valor string",
    )
    rejected = sorted(tuple(r) for r in rejected_series(raw, catalog(spark)).collect())
    assert rejected == [("x", "weekly", "unknown_grain"), ("z", None, "not_in_catalog")]

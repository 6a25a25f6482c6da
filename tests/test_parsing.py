import datetime
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from almanac.functions import attempt_outcome, cast_value, parse_date, valid_date, valid_value
from almanac.functions import data_file_parts, stray_kind


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_valid_date_accepts_only_zero_padded_real_days(spark):
    values = ["29/02/2024", "31/02/2024", "2024-02-01", "01/02/2024 x", "", "1/2/2024",
              " 01/02/2024", "01/02/2024 ", "n/a", None, "31/12/2026"]
    got = one_column(spark, values, valid_date)
    assert got == [datetime.date(2024, 2, 29), None, None, None, None, None, None, None, None, None,
                   datetime.date(2026, 12, 31)]


def test_valid_value_rules(spark):
    values = ["-0.08", "1e-3", "NaN", " 1.5 ", "1.5d", "2f", "Infinity", "-Infinity", "1,25", "",
              "-", "n/d", "null", None, ".5", "5.", "+3"]
    got = one_column(spark, values, valid_value)
    assert got[:3] == [-0.08, 0.001, got[2]] and math.isnan(got[2])
    assert got[3:8] == [1.5, 1.5, 2.0, float("inf"), float("-inf")]
    assert got[8:14] == [None] * 6
    assert got[14:] == [0.5, 5.0, 3.0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parsing_fails_on_bad_text_whatever_the_session(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("01/01/2024", "1.0"), ("31/02/2024", "2.0")], "d string, v string")
        with pytest.raises(PySparkException):
            df.select(parse_date("d")).collect()
        df2 = spark.createDataFrame([("1,25",)], "v string")
        with pytest.raises(PySparkException):
            df2.select(cast_value("v")).collect()
        assert df.select(parse_date("d", strict=False)).count() == 2
        nulls = spark.createDataFrame([(None, None)], "d string, v string")
        assert nulls.select(parse_date("d"), cast_value("v")).collect()[0] == (None, None)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_attempt_outcomes(spark):
    rows = [
        (200, '[{"data":"01/01/2024","valor":"1"}]'),
        (200, "[]"),
        (200, "  [ ]  "),
        (404, '{"error":"x"}'),
        (200, '{"erro":"pedido recusado"}'),
        (200, "<!DOCTYPE html><html></html>"),
        (200, '[{"data":"01/01/2024","valor":"1"},{"da'),
        (200, ""),
        (200, None),
        (None, None),
        (None, "[1]"),
    ]
    df = spark.createDataFrame(rows, "status int, body string")
    got = [r[0] for r in df.select(attempt_outcome("status", "body")).collect()]
    assert got == ["ok", "empty", "empty", "http_error", "invalid", "invalid", "invalid",
                   "invalid", "invalid", "transport_error", "transport_error"]


def test_data_file_rule_and_stray_kinds(spark):
    paths = [
        "bronze/series=a_b/year=2021/part-00000-x-c000.json",
        "bronze/series=a/year=2021/part-00000-x-c000.json",
        "bronze/series=a/year=2021/_SUCCESS",
        "bronze/series=a/year=2021/.part-00000-x-c000.json.crc",
        "bronze/series=a/year=2021/_temporary/0/part-00000.json",
        "bronze/series=a/year=2021/part-00000.json.tmp",
        "bronze/series=a/year=21/part.json",
        "bronze/series=a/notes.txt",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(data_file_parts("path").alias("p"), stray_kind("path").alias("k")).collect()
    assert [tuple(r.p) if r.p else None for r in got[:2]] == [("a_b", 2021), ("a", 2021)]
    assert all(r.p is None for r in got[2:])
    assert [r.k for r in got[2:]] == ["marker", "checksum", "temporary", "partial", "other", "other"]

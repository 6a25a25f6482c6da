"""Interest after inflation and seasonal adjustment, against SQL and on series whose answer is known."""

import math
import os

import pytest

from almanac import jobs
from almanac.operators.adjustments import REAL_RETURNS_SQL, SEASONALLY_ADJUSTED_SQL, real_monthly_returns, seasonally_adjusted
from tests.support import duck, duck_rows, spark_rows

RAW = "path string, series string, year int, seq bigint, data string, valor string"


def near(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.real_monthly_returns, REAL_RETURNS_SQL), (jobs.seasonally_adjusted, SEASONALLY_ADJUSTED_SQL)])
def test_jobs_match_their_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = job(spark, folder)
    columns, expected = duck_rows(duck(folder), sql)
    by_key = lambda rows: sorted(rows, key=lambda r: r[:3])
    got = by_key(spark_rows(df))
    assert df.columns == columns and len(got) == len(expected) > 0
    for a, b in zip(got, by_key(expected)):
        assert all(map(near, a, b)), (a, b)


def test_real_returns_by_hand(spark):
    rows = [("1", "rate", 0, "01/01/2020", "1"), ("1", "rate", 1, "02/01/2020", "9"), ("2", "rate", 0, "02/01/2020", "2d"),
            ("1", "rate", 2, "03/01/2020", "NaN"), ("1", "rate", 3, "03/02/2020", "1"), ("1", "cpi", 0, "01/01/2020", "1"), ("1", "cpi", 1, "01/02/2020", "-100")]
    raw = spark.createDataFrame([(p, s, 2020, i, d, v) for p, s, i, d, v in rows], RAW)
    catalog = spark.createDataFrame([("rate", "daily"), ("cpi", "Monthly ")], "series string, grain string")
    first, second = sorted(real_monthly_returns(raw, catalog).collect())
    assert near(first.nominal, 3.02) and first.inflacao == 1 and near(first.juro_real, 2.0)
    assert second.inflacao == -100 and second.juro_real is None
    assert {r.inflacao for r in real_monthly_returns(raw, catalog, deflator="other").collect()} == {None}


def test_a_known_pattern_is_removed(spark):
    pattern = [5, -3, 0, 2, -4, 1, 1, -2, 3, 0, -1, -2]
    level = lambda i: 100 + 0.5 * i
    rows = [("p", "s", 2015 + i // 12, i, f"01/{i % 12 + 1:02d}/{2015 + i // 12}", str(level(i) + pattern[i % 12])) for i in range(60)]
    catalog = spark.createDataFrame([("s", "monthly")], "series string, grain string")
    for r in seasonally_adjusted(spark.createDataFrame(rows, RAW), catalog).collect():
        assert near(r.sazonal, float(pattern[r.mes - 1])) and near(r.ajustado, level((r.ano - 2015) * 12 + r.mes - 1))
    short = seasonally_adjusted(spark.createDataFrame(rows[:20], RAW), catalog).collect()
    assert len(short) == 20 and {(r.sazonal, r.ajustado) for r in short} == {(None, None)}

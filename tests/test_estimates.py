"""Queries without an exact answer: sketches, the sample, the forecast and anomaly flags."""

import datetime
import math
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from almanac import jobs
from almanac.functions.sql import TYPED_SQL
from almanac.operators.forecast import forecast_next_month
from almanac.session import read_table
from tests.support import duck


def test_approx_distinct_dates_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(f"SELECT series, count(DISTINCT d) FROM ({TYPED_SQL}) t GROUP BY series").fetchall())
    got = {r.series: r.approx_dates for r in jobs.approx_distinct_dates_per_series(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert (got[s] == 0) if n == 0 else abs(got[s] - n) <= 0.05 * n


def test_approx_quantiles_rank_error_is_bounded(spark, sf001):
    values = {}
    con = duck(sf001)
    rows = con.execute(f"SELECT series, v FROM ({TYPED_SQL}) t WHERE v IS NOT NULL AND isfinite(v)").fetchall()
    for s, v in rows:
        values.setdefault(s, []).append(v)
    got = jobs.approx_value_quantiles(spark, sf001).collect()
    assert {r.series for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.series])
        n = len(vs)
        for q, est in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == est]
            assert ranks, (r.series, q, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_a_bernoulli_draw_and_repeats_with_its_seed(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    n = raw.count()
    first = jobs.sample_observations(spark, sf001)
    k = first.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(k - 0.01 * n) <= 4 * sd
    assert first.select("path", "seq").distinct().count() == k
    again = jobs.sample_observations(spark, sf001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_forecast_beats_the_last_value_on_held_out_months(spark, sf001):
    monthly = jobs.daily_to_monthly(spark, sf001).where(
        F.col("ano").isNotNull() & F.col("valor_mensal").isNotNull() & ~F.isnan("valor_mensal")
    )
    w = Window.partitionBy("indicador").orderBy(F.col("ano").desc(), F.col("mes").desc())
    ranked = monthly.withColumn("r", F.row_number().over(w))
    fc = forecast_next_month(ranked.where("r > 1").drop("r"))
    actual = ranked.where("r = 1").select("indicador", "ano", "mes", F.col("valor_mensal").alias("actual"))
    prev = ranked.where("r = 2").select("indicador", F.col("valor_mensal").alias("prev"))
    rows = fc.join(actual, ["indicador", "ano", "mes"]).join(prev, "indicador").collect()
    ratios = [abs(r.forecast - r.actual) / abs(r.actual - r.prev) for r in rows if r.actual != r.prev]
    assert len(ratios) >= 10
    assert statistics.median(ratios) <= 1.1


def test_forecast_needs_24_months_and_targets_the_next_month(spark):
    rows = [("A", 2020 + (m // 12), m % 12 + 1, float(m)) for m in range(30)]
    rows += [("B", 2020, m + 1, 1.0) for m in range(10)]
    df = spark.createDataFrame(rows, "indicador string, ano int, mes int, valor_mensal double")
    got = [tuple(r)[:3] for r in forecast_next_month(df).collect()]
    assert got == [("A", 2022, 7)]

import collections
import datetime

"""Invariants: partitioning never changes results, and writes are idempotent."""

from pyspark.sql import functions as F
from almanac.operators.observations import monthly_last
from almanac.operators.profiling import duplicate_date_report
from almanac.operators.vintages import latest_vintage_observations
from almanac.session import read_table
from tests.support import spark_rows


def same(a, b):
    return collections.Counter(spark_rows(a)) == collections.Counter(spark_rows(b))


def test_month_end_values_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert same(monthly_last(raw.coalesce(1)), monthly_last(shuffled))


def test_repeated_rows_all_count(spark):
    raw = spark.createDataFrame(
        [("p", "s", 2020, 0, "01/01/2020", "1"), ("p", "s", 2020, 0, "01/01/2020", "1"),
         ("p", "s", 2020, 1, "02/01/2020", "2"), ("p", "s", 2020, 1, "02/01/2020", "2")],
        "path string, series string, year int, seq bigint, data string, valor string",
    )
    assert [tuple(r) for r in monthly_last(raw).collect()] == [("s", 2020, 1, 2.0)]


def test_month_ends_are_reduced_by_hashing_and_pick_the_greatest_place(spark):
    big = 2**63 - 1
    rows = [("p", "s", -big, "31/01/2020", "1"), ("p", "s", big, "30/01/2020", "2"), ("p", "s", 5 - big, "31/01/2020", "3"),
            ("a", "s", big, "31/01/2020", "4"), ("p", "s", 7, "x", "5"), ("q", "s", 0, None, "6"), ("q", "s", 1, "01/02/2020", "x")]
    raw = spark.createDataFrame(rows, "path string, series string, seq bigint, data string, valor string")
    found = monthly_last(raw)
    assert same(found, spark.createDataFrame([("s", 2020, 1, 3.0), ("s", 2020, 2, None), ("s", None, None, 6.0)], found.schema))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    over_raw_rows = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in over_raw_rows


def test_only_months_that_repeat_a_date_are_counted(spark):
    rows = [("p", "s", "31/01/2020", "1"), ("q", "s", "31/01/2020", "NaN"), ("q", "s", "31/01/2020", "x"), ("q", "s", "30/01/2020", "1"),
            ("p", "s", "01/02/2020", "1"), ("p", "s", "29/02/2020", "1"), ("p", "t", "31/01/2020", "1"), ("p", "t", "x", "1"), ("p", "t", "x", "1")]
    found = duplicate_date_report(spark.createDataFrame(rows, "path string, series string, data string, valor string"))
    assert [tuple(r) for r in found.collect()] == [("s", datetime.date(2020, 1, 31), 3, 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan and "Join Inner" in plan[plan.index("Expand"):]

"""Vintages of the same date in several files."""

import datetime

from almanac.operators.vintages import latest_vintage_observations, vintage_revisions

DAY = datetime.date(2020, 1, 31)


def tables(spark):
    raw = spark.createDataFrame(
        [("a", "s", 0, "31/01/2020", "1"), ("a", "s", 1, "31/01/2020", "2"), ("a", "s", 2, "01/01/2020", "3"),
         ("b", "s", 0, "31/01/2020", "x"), ("c", "s", 0, "31/01/2020", "4"), ("c", "s", 1, "02/01/2020", "5"), ("c", "s", 2, "x", "6")],
        "path string, series string, seq bigint, data string, valor string",
    )
    times = [("a", datetime.datetime(2021, 1, 1)), ("b", datetime.datetime(2021, 1, 2))]
    return raw, spark.createDataFrame(times, "path string, modified_at timestamp_ntz")


def test_latest_file_that_holds_a_date_wins_even_without_a_value(spark):
    found = {tuple(r) for r in latest_vintage_observations(*tables(spark)).collect()}
    assert found == {("s", datetime.date(2020, 1, 1), 3.0, "a"), ("s", datetime.date(2020, 1, 2), 5.0, "c"), ("s", DAY, None, "b")}


def test_unlisted_files_are_the_first_vintage(spark):
    assert [tuple(r) for r in vintage_revisions(*tables(spark)).collect()] == [("s", DAY, 4.0, None, "c", "b")]


def test_no_shuffle_carries_a_row_for_each_date(spark):
    for report in (latest_vintage_observations, vintage_revisions):
        plan = report(*tables(spark))._jdf.queryExecution().executedPlan().toString()
        keys = [line for line in plan.splitlines() if "hashpartitioning(" in line]
        assert keys and not any("data#" in line for line in keys)

"""Physical plans: the month-end path stays in the JVM and reduces before the shuffle."""

from almanac import jobs


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_end_reduction_has_no_python_stage_and_aggregates_partially(spark, sf0001):
    df = jobs.daily_to_monthly(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_max_by" in plan
    assert "ReadSchema: struct<path:string,series:string,seq:bigint,data:string,valor:string>" in plan


def test_passthrough_does_not_shuffle_raw_rows_when_catalog_is_small(spark, sf0001):
    plan = executed_plan(jobs.monthly_passthrough(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_prune_columns(spark, sf0001):
    df = jobs.triage_responses(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]

"""One-step forecasts of month-end values.

Each series is modelled on its month-over-month changes: the change follows an
AR(1), ``d_t = a + b * d_(t-1)``, fitted per series by least squares with
Spark's ``regr_*`` aggregates.  The slope is shrunk towards zero (no momentum)
and clipped, so a series with little structure falls back to the last value.
The per-series window holds one row per month, bounded by the time span and not
by the number of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def forecast_next_month(
    monthly: DataFrame, min_months: int = 24, shrink: float = 0.5, max_slope: float = 0.9
) -> DataFrame:
    """``indicador, ano, mes, forecast`` for the month after each series' last month.

    ``monthly`` holds ``indicador, ano, mes, valor_mensal``; undated groups and
    NULL values are left out of the history.  A NaN month counts as a month, but the model
    and the level it starts from come from the others.
    """
    hist = monthly.where(
        F.col("ano").isNotNull() & F.col("valor_mensal").isNotNull()
    ).select("indicador", "ano", "mes", F.when(~F.isnan("valor_mensal"), F.col("valor_mensal")).alias("v"))
    w = Window.partitionBy("indicador").orderBy("ano", "mes")
    diffs = hist.withColumn("d", F.col("v") - F.lag("v").over(w)).withColumn(
        "d_prev", F.lag("d").over(w)
    )
    last = F.struct("ano", "mes")
    fit = diffs.groupBy("indicador").agg(
        F.count("*").alias("n"),
        F.max_by(F.struct("ano", "mes", "d"), last).alias("last"),
        F.max_by("v", F.when(F.col("v").isNotNull(), last)).alias("level"),
        F.regr_slope("d", "d_prev").alias("b"),
        F.regr_intercept("d", "d_prev").alias("a"),
        F.avg("d").alias("mean_d"),
    )
    b = F.greatest(F.lit(-max_slope), F.least(F.lit(max_slope), F.coalesce(F.col("b"), F.lit(0.0))))
    b = b * shrink
    a = F.coalesce(F.col("a"), F.lit(0.0)) * shrink
    step = a + b * F.coalesce(F.col("last.d"), F.lit(0.0))
    next_month = F.add_months(F.make_date("last.ano", "last.mes", F.lit(1)), 1)
    return fit.where(F.col("n") >= min_months).select(
        "indicador",
        F.year(next_month).cast("int").alias("ano"),
        F.month(next_month).cast("int").alias("mes"),
        F.coalesce(F.col("level") + step, F.lit(float("nan"))).alias("forecast"),
    )

"""Monitors over the prediction log. Rows sharing an id are re-appended
copies of one prediction and count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.columns import month_start
from stockpulse.operators.evaluate import scoreable, segment_metrics


def distinct_predictions(log: DataFrame) -> DataFrame:
    """One row per id (copies are identical in every column)."""
    return log.dropDuplicates(["id"])


def monthly_mae(log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean absolute error per calendar month (and ``by``) over predictions with
    both forecast and actual; zero actuals count."""
    p = (log.filter(F.col("forecast").isNotNull() & F.col("actual").isNotNull())
         .select("id", "timestamp", "forecast", "actual", *by).distinct())
    aggs = [F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae")]
    if by:
        aggs.insert(0, F.count(F.lit(1)).alias("predictions"))
    return p.groupBy(month_start("timestamp").alias("date"), *by).agg(*aggs)


def input_drift(log: DataFrame) -> DataFrame:
    """Mean logged lag-1 demand per calendar month."""
    p = log.filter(F.col("demand_lag1").isNotNull()).select("id", "timestamp", "demand_lag1").distinct()
    return p.groupBy(month_start("timestamp").alias("date")).agg(F.avg("demand_lag1").alias("mean_lag1"))


def prediction_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("log_rows"), F.count_distinct("id").alias("predictions"))


def recent_predictions(log: DataFrame, n: int = 20) -> DataFrame:
    """The n newest predictions (a top-k report: ties broken by id).

    Copies of a prediction share its timestamp, so the n newest distinct
    predictions all lie in the newest months that together hold n distinct
    ids. Those months are found walking back from the newest one, one small
    count per month (each reads only that month's rows), and only they are
    de-duplicated: the report never shuffles the whole log."""
    cols = log.select("id", "timestamp", "forecast", "actual")
    bounds = cols.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if bounds["hi"] is None:
        return cols.limit(0)
    first_month = bounds["lo"].date().replace(day=1)
    start = bounds["hi"].date().replace(day=1)
    seen = 0
    while True:
        end = _next_month(start)
        seen += cols.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))) \
            .agg(F.count_distinct("id")).first()[0]
        if seen >= n or start <= first_month:
            break
        start = _previous_month(start)
    recent = cols.filter(F.col("timestamp") >= F.lit(start))
    return distinct_predictions(recent).orderBy(F.desc("timestamp"), F.desc("id")).limit(n)


def _next_month(d):
    return d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)


def _previous_month(d):
    return d.replace(year=d.year - 1, month=12) if d.month == 1 else d.replace(month=d.month - 1)


def log_segment_metrics(log: DataFrame) -> DataFrame:
    """Error metrics per logged demand type plus a pooled row, over predictions
    with a forecast and a positive actual."""
    return segment_metrics(scoreable(distinct_predictions(log)), [])


def settle(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Predictions without an actual, completed with the newest report (ties: the
    larger demand) of their series and calendar month, and the time of that report.
    Predictions without a report are left out."""
    keys = ["product_code", "warehouse"]
    observed = reports.groupBy(*keys, month_start("period").alias("_month")).agg(
        F.max(F.struct("reported_at", "demand")).alias("_report"))
    live = distinct_predictions(log.filter(F.col("actual").isNull())).withColumn("_month", month_start("timestamp"))
    return live.join(observed, [*keys, "_month"]).withColumn(
        "actual", F.col("_report.demand").cast("double")).select(*log.columns, "_report.reported_at")

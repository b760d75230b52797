"""Forecast evaluation: error metrics, per-segment breakdowns with a pooled
row, fold summaries, relative improvement and the deployment gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.columns import error_metric_aggs


def scoreable(scored: DataFrame, forecast: str = "forecast", actual: str = "actual") -> DataFrame:
    """Rows with a forecast and a positive actual: the rows metrics are taken on."""
    return scored.filter(F.col(forecast).isNotNull() & (F.col(actual) > 0))


def segment_metrics(scored: DataFrame, by: list[str], segment: str = "demand_type",
                    all_label: str = "all") -> DataFrame:
    """rows, rmse, mae and bias per (by, segment) plus a pooled ``all_label``
    row per ``by`` group, in one grouping-sets aggregate. Empty groups give no row."""
    agg = scored.groupingSets([[*by, segment], list(by)], *by, segment).agg(
        *error_metric_aggs(), F.grouping(segment).alias("_pooled"))
    seg = F.when(F.col("_pooled") == 1, F.lit(all_label)).otherwise(F.col(segment))
    return agg.select(*by, seg.alias("segment"), "rows", "rmse", "mae", "bias")


def fold_summary(metrics: DataFrame, by: list[str], measures=("rmse", "mae", "bias")) -> DataFrame:
    """Unweighted mean and sample std of each metric over folds."""
    aggs = [F.count(F.lit(1)).alias("folds")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    return metrics.groupBy(*by).agg(*aggs)


def relative_gain(baseline: Column, candidate: Column) -> Column:
    """1 - candidate / baseline; null when the baseline error is 0."""
    return F.lit(1.0) - F.try_divide(candidate, F.when(baseline != 0, baseline))


def quality_gate(scored: DataFrame, max_mae: float, forecast: str = "forecast",
                 actual: str = "actual") -> DataFrame:
    """One row: rows, mae, threshold and passed (mae <= threshold; a missing
    mae fails)."""
    e = F.abs(F.col(forecast) - F.col(actual))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mae")).select(
        "rows", "mae", F.lit(float(max_mae)).alias("threshold"),
        F.coalesce(F.col("mae") <= F.lit(float(max_mae)), F.lit(False)).alias("passed"))

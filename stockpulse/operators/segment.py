"""Syntetos-Boylan classification of product-warehouse demand series.

ADI (average demand interval) = total months / months with demand, where total
months is one value for the whole table; CV^2 is the squared coefficient of
variation of the positive monthly demands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators.prepare import before, series_months


def total_months(monthly: DataFrame) -> Column:
    """Whole months from the earliest to the latest period of the table, without
    +1, as a scalar subquery: Spark computes it once and inlines the value."""
    span = monthly.agg(F.floor(F.months_between(F.max("period"), F.min("period"))).alias("m"))
    return span.scalar()


def series_stats(series: DataFrame, months_total: Column,
                 cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count, mean and sample std of each series' monthly demand, plus ADI and CV^2.

    The std of a single month is 0. CV^2 is computed as the square of the
    ratio std / mean, not as variance over squared mean: the two differ in the
    last bit, which can move a series across the cut.
    """
    stats = series.groupBy(*cfg.series_keys).agg(
        F.count("demand").alias("months_nonzero"),
        F.avg(F.col("demand").cast("double")).alias("nonzero_mean"),
        F.coalesce(F.stddev_samp(F.col("demand").cast("double")), F.lit(0.0)).alias("nonzero_std"),
    )
    ratio = F.try_divide(F.col("nonzero_std"), F.col("nonzero_mean"))
    return stats.select(
        *cfg.series_keys,
        "months_nonzero",
        "nonzero_mean",
        "nonzero_std",
        (months_total.cast("double") / F.col("months_nonzero")).alias("adi"),
        (ratio * ratio).alias("cv2"),
    )


def demand_type(adi: str | Column = "adi", cv2: str | Column = "cv2",
                cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    adi = F.col(adi) if isinstance(adi, str) else adi
    cv2 = F.col(cv2) if isinstance(cv2, str) else cv2
    return (
        F.when((adi < cfg.adi_cut) & (cv2 < cfg.cv2_cut), "smooth")
        .when((adi < cfg.adi_cut) & (cv2 >= cfg.cv2_cut), "erratic")
        .when((adi >= cfg.adi_cut) & (cv2 < cfg.cv2_cut), "intermittent")
        .when((adi >= cfg.adi_cut) & (cv2 >= cfg.cv2_cut), "lumpy")
        .otherwise("unknown")
    )


def classify_series(monthly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG,
                    as_of: dt.date | None = None, span_from: DataFrame | None = None) -> DataFrame:
    """One row per series with its statistics and demand type.

    By default all months are used, test period included. With ``as_of`` only
    months before that date count, and total months is measured on them, so
    later months cannot leak into the label. ``span_from`` (the same rows,
    before any repartitioning) is where total months is measured.
    """
    span_from = monthly if span_from is None else span_from
    if as_of is not None:
        monthly = before(monthly, as_of)
        span_from = before(span_from, as_of)
    stats = series_stats(series_months(monthly, cfg), total_months(span_from), cfg)
    return stats.withColumn("demand_type", demand_type(cfg=cfg))


def attach_segments(df: DataFrame, segments: DataFrame,
                    cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each row takes its series' demand type (left join on the series key)."""
    return df.join(segments.select(*cfg.series_keys, "demand_type"), list(cfg.series_keys), "left")


def segment_mix(segments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Series per demand type and their share of all series (within ``by``)."""
    counts = segments.groupBy(*by, "demand_type").agg(F.count(F.lit(1)).alias("series"))
    if by:
        totals = segments.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
        counts = counts.join(totals, list(by))
    else:
        counts = counts.withColumn("_total", segments.agg(F.count(F.lit(1))).scalar())
    return counts.select(*by, "demand_type", "series",
                         (F.col("series") / F.col("_total")).alias("share"))


def category_segment_profile(monthly_typed: DataFrame) -> DataFrame:
    """Per category and demand type: monthly rows, demand and the share of the
    category's demand."""
    per = monthly_typed.groupBy("product_category", "demand_type").agg(
        F.count(F.lit(1)).alias("monthly_rows"), F.sum("demand").alias("demand"))
    totals = per.groupBy("product_category").agg(F.sum("demand").alias("_total"))
    return per.join(totals, "product_category").select(
        "product_category", "demand_type", "monthly_rows", "demand",
        F.try_divide(F.col("demand").cast("double"), F.col("_total").cast("double")).alias("demand_share"))

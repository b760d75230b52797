"""Cleaning order lines, monthly demand and time splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.functions.columns import (
    is_cancelled,
    month_start,
    order_quantity,
    parse_order_date,
)

ORDER_COLUMNS = ["product_code", "warehouse", "product_category", "order_date", "order_demand"]


def profiled_lines(orders: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order lines without cancellations, as profiling sees them.

    Adds ``quantity`` (trimmed text as BIGINT) and ``order_day`` (the parsed
    date; null when undated). Undated and zero lines stay; repeated identical
    lines all count.
    """
    return (
        orders.filter(~is_cancelled("order_demand"))
        .withColumn("quantity", order_quantity("order_demand"))
        .withColumn("order_day", parse_order_date("order_date", cfg.order_date_format))
    )


def parse_quantity(orders: DataFrame, strict: bool = True) -> DataFrame:
    """Adds ``quantity``. Cancelled lines keep a null quantity; any other text
    that is not an integer fails the job when ``strict`` (else becomes null)."""
    q = order_quantity("order_demand")
    if strict:
        malformed = q.isNull() & ~F.coalesce(is_cancelled("order_demand"), F.lit(False))
        q = F.when(malformed, F.raise_error(F.concat(F.lit("malformed quantity: "),
                                                     F.coalesce(F.col("order_demand"), F.lit("null")))))\
             .otherwise(q)
    return orders.withColumn("quantity", q)


def clean_lines(orders: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Profiled lines that carry a date: the input of monthly demand."""
    return profiled_lines(orders, cfg).filter(F.col("order_day").isNotNull())


def monthly_demand(orders: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positive monthly demand per product, warehouse, category and month.

    One partial (map-side) sum per task, then one shuffle on the group key, so a
    product with a large share of the lines costs one pre-aggregated row per
    task and month. Groups summing to 0 are dropped: a month without demand has
    no row. Undated lines sum to null and are dropped with them; a filter on the
    date would parse every date a second time.
    """
    dated = F.when(F.col("order_day").isNotNull(), F.col("quantity"))
    return (
        profiled_lines(orders, cfg)
        .groupBy("product_code", "warehouse", "product_category",
                 month_start("order_day").alias("period"))
        .agg(F.sum(dated).alias("demand"))
        .filter(F.col("demand") > 0)
    )


def series_months(monthly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per series and month, summing monthly rows over category."""
    return monthly.groupBy(*cfg.series_keys, "period").agg(F.sum("demand").alias("demand"))


def exclude_categories(df: DataFrame, categories=None, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    categories = list(cfg.excluded_categories if categories is None else categories)
    if not categories:
        return df
    return df.filter(~F.col("product_category").isin(categories))


def select_segments(df: DataFrame, types) -> DataFrame:
    return df.filter(F.col("demand_type").isin(list(types)))


def split_label(period: str | Column = "period", cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    """'train' before the train cutoff, 'test' from the test cutoff, else 'valid'."""
    p = F.col(period) if isinstance(period, str) else period
    return (
        F.when(p < F.lit(cfg.train_cutoff), "train")
        .when(p >= F.lit(cfg.test_cutoff), "test")
        .when(p.isNotNull(), "valid")
    )


def before(df: DataFrame, cutoff: dt.date, col: str = "period") -> DataFrame:
    return df.filter(F.col(col) < F.lit(cutoff))


def on_or_after(df: DataFrame, cutoff: dt.date, col: str = "period") -> DataFrame:
    return df.filter(F.col(col) >= F.lit(cutoff))


def fold_months(folds: DataFrame) -> DataFrame:
    """Each fold's month starts that fall inside its inclusive window.

    Turning the range condition into month keys lets monthly rows meet folds
    through an equi-join instead of a nested-loop range join.
    """
    months = F.sequence(F.trunc("fold_start", "month"), F.trunc("fold_end", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return (
        folds.filter(F.col("fold_start") <= F.col("fold_end"))
        .select("fold_start", "fold_end", F.explode(months).alias("fold_month"))
        .filter(F.col("fold_month").between(F.col("fold_start"), F.col("fold_end")))
        .select(F.col("fold_start").alias("fold"), "fold_month")
    )


def assign_folds(df: DataFrame, folds: DataFrame, period: str = "period") -> DataFrame:
    """Tag month-start rows with every fold whose window contains them; a row in
    two overlapping folds appears twice and a row in none is dropped."""
    fm = fold_months(folds)
    return df.join(fm, df[period] == fm["fold_month"], "inner").drop("fold_month")

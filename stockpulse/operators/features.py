"""Model features: calendar parts, lags, trailing windows and indicators.

All window features share one window specification partitioned by the series
key, so the whole feature table costs one shuffle and one sort. A series has
at most one row per month and category, so no window partition grows with the
number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig


def _series_window(cfg: DemandConfig, order: tuple[str, ...]):
    return Window.partitionBy(*cfg.series_keys).orderBy(*order)


def lag_and_window_columns(cfg: DemandConfig, order: tuple[str, ...], own: int = 0) -> list:
    """Lag n = demand n rows earlier; rolling mean and sample std over the n
    rows just before, null unless all n rows exist. With ``own`` = 1 the row itself
    is the first of them: what the next row will see."""
    w = _series_window(cfg, order)
    demand = F.col("demand").cast("double")
    cols = [F.lag(demand, n - own).over(w).alias(f"demand_lag{n}") for n in cfg.lags]
    for n in cfg.windows:
        frame = w.rowsBetween(own - n, own - 1)
        full = F.count(demand).over(frame) == n
        cols.append(F.when(full, F.avg(demand).over(frame)).alias(f"demand_rolling_mean_{n}m"))
        cols.append(F.when(full, F.stddev_samp(demand).over(frame)).alias(f"demand_rolling_std_{n}m"))
    return cols


def indicator_columns(cfg: DemandConfig) -> list:
    cols = [F.col("warehouse").eqNullSafe(w).cast("int").alias(f"warehouse_{w.lower()}")
            for w in cfg.warehouses]
    cols += [F.col("demand_type").eqNullSafe(t).cast("int").alias(f"demand_type_{t}")
             for t in cfg.demand_types]
    return cols


def feature_table(monthly_typed: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly rows with demand type -> the feature table with label ln(1 + demand).

    Rows of a series are ordered by period, then category. Lags count observed
    rows, not calendar months: months without demand have no row.
    """
    return _table(monthly_typed, lag_and_window_columns(cfg, ("period", "product_category")), cfg)


def _table(rows: DataFrame, history: list, cfg: DemandConfig) -> DataFrame:
    return rows.select(
        *cfg.series_keys, "product_category", "period", "demand", "demand_type",
        F.month("period").alias("month"), F.quarter("period").alias("quarter"), F.year("period").alias("year"),
        *history,
        *indicator_columns(cfg),
        F.log1p(F.col("demand").cast("double")).alias("label"),
    )


def horizon_features(monthly_typed: DataFrame, horizon: int, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table as known ``horizon`` months ahead: lags and windows count back
    from the newest row that lies at least so many months before each row's month.

    Every row first gets the history that ends with it; a running maximum over the
    allowed months then picks the newest of these."""
    ending = lag_and_window_columns(cfg, ("period", "product_category"), own=1)
    with_state = monthly_typed.select("*", *ending)
    names = with_state.columns[len(monthly_typed.columns):]
    known = (Window.partitionBy(*cfg.series_keys).orderBy(F.year("period") * 12 + F.month("period"))
             .rangeBetween(Window.unboundedPreceding, -horizon))
    newest = F.max(F.struct("period", "product_category", *names)).over(known)
    rows = with_state.withColumn("_known", newest).drop(*names)
    return _table(rows, [F.col(f"_known.{n}").alias(n) for n in names], cfg)


def gap_filled_series(series: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series-month demand with every month between a series' first and last
    month present, missing months as demand 0.

    Each observed month emits itself plus the zero months up to the next
    observed month, found with ``lead`` on the series window: no join.
    """
    w = _series_window(cfg, ("period",))
    nxt = F.lead("period").over(w)
    filled = series.select(*cfg.series_keys, "period", "demand", nxt.alias("_next"))
    gap = F.when(
        F.col("_next").isNotNull() & (F.add_months("period", 1) < F.col("_next")),
        F.sequence(F.add_months("period", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    zeros = F.transform(gap, lambda m: F.struct(m.alias("period"), F.lit(0).cast("bigint").alias("demand")))
    rows = F.concat(F.array(F.struct(F.col("period"), F.col("demand").cast("bigint").alias("demand"))), zeros)
    return filled.select(*cfg.series_keys, F.inline(rows))


def gap_filled_features(series: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lag and trailing-window features over calendar months, zeros included."""
    dense = gap_filled_series(series, cfg)
    return dense.select(*cfg.series_keys, "period", "demand",
                        *lag_and_window_columns(cfg, ("period",)))

"""Backtests of the naive baselines and of Croston's method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import evaluate, prepare
from stockpulse.plans import common, demand
from stockpulse.plans.common import FEATURES_SQL

BASELINE_METHODS = (("lag1", "demand_lag1"), ("rolling_mean_3m", "demand_rolling_mean_3m"))


def naive_forecasts(features: DataFrame) -> DataFrame:
    """Two rows per feature row: previous observed month and trailing 3-month mean."""
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("forecast"))
                        for m, c in BASELINE_METHODS])
    return features.select("product_code", "warehouse", "product_category", "period", "demand_type",
                           F.inline(methods), F.col("demand").alias("actual"))


def baseline_forecasts(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Naive forecasts for every feature row (all categories and types)."""
    return naive_forecasts(common.features(spark, data_dir, cfg))


BASELINE_CTE = FEATURES_SQL + """,
baseline AS (
  SELECT product_code, warehouse, product_category, period, demand_type, 'lag1' AS method,
         demand_lag1 AS forecast, demand AS actual FROM features
  UNION ALL
  SELECT product_code, warehouse, product_category, period, demand_type, 'rolling_mean_3m',
         demand_rolling_mean_3m, demand FROM features)"""

BASELINE_FORECASTS_SQL = "WITH " + BASELINE_CTE + "\nSELECT * FROM baseline"


def _baseline_fold_metrics(spark, data_dir, cfg):
    fc = baseline_forecasts(spark, data_dir, cfg)
    valid = prepare.on_or_after(prepare.before(fc, cfg.test_cutoff), cfg.train_cutoff)
    tagged = prepare.assign_folds(valid, common.folds(spark, data_dir))
    return evaluate.segment_metrics(evaluate.scoreable(tagged), ["method", "fold"])


def baseline_backtest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both naive forecasts scored per validation fold and demand type, plus pooled."""
    return _baseline_fold_metrics(spark, data_dir, cfg)


BASELINE_BACKTEST_CTE = BASELINE_CTE + """,
scored AS (
  SELECT b.*, f.fold_start AS fold, forecast - actual AS e FROM baseline b
  JOIN backtest_folds f ON b.period BETWEEN f.fold_start AND f.fold_end
  WHERE b.period >= DATE '2016-01-01' AND b.period < DATE '2016-07-01'
    AND forecast IS NOT NULL AND actual > 0),
bt AS (
  SELECT method, fold, demand_type AS segment, count(*) AS rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias
  FROM scored GROUP BY method, fold, demand_type
  UNION ALL
  SELECT method, fold, 'all', count(*), sqrt(avg(e * e)), avg(abs(e)), avg(e) FROM scored GROUP BY method, fold)"""

BASELINE_BACKTEST_SQL = "WITH " + BASELINE_BACKTEST_CTE + "\nSELECT * FROM bt"


def baseline_fold_summary(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and spread of each baseline metric across folds."""
    return evaluate.fold_summary(_baseline_fold_metrics(spark, data_dir, cfg), ["method", "segment"])


BASELINE_FOLD_SUMMARY_SQL = "WITH " + BASELINE_BACKTEST_CTE + """
SELECT method, segment, count(*) AS folds, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
       avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std, avg(bias) AS bias_mean, stddev_samp(bias) AS bias_std
FROM bt GROUP BY method, segment"""


def croston_backtest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston fitted before the train cutoff, scored against each fold's first
    month; metrics are means over (series, fold) pairs."""
    base = common.monthly(spark, data_dir, cfg)
    fc = demand.croston_forecasts(spark, data_dir, cfg, cutoff=cfg.train_cutoff, base=base)
    series = prepare.series_months(base, cfg)
    starts = common.folds(spark, data_dir).select(F.col("fold_start").alias("period"))
    actuals = series.join(starts, "period")
    e = F.col("forecast") - F.col("demand")
    pairs = fc.join(actuals, list(cfg.series_keys)).select(F.abs(e).alias("ae"), e.alias("e"))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("ae").alias("rmse_mean"), F.stddev_samp("ae").alias("rmse_std"),
        F.avg("ae").alias("mae_mean"), F.stddev_samp("ae").alias("mae_std"),
        F.avg("e").alias("bias_mean"), F.stddev_samp("e").alias("bias_std"),
    )


def croston_holdout(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston refitted before the test cutoff, scored per series on every
    held-out month."""
    base = common.monthly(spark, data_dir, cfg)
    fc = demand.croston_forecasts(spark, data_dir, cfg, cutoff=cfg.test_cutoff, base=base)
    series = prepare.series_months(base, cfg)
    actuals = prepare.on_or_after(series, cfg.test_cutoff)
    e = F.col("forecast") - F.col("demand").cast("double")
    return fc.join(actuals, list(cfg.series_keys)).groupBy(*cfg.series_keys, "forecast").agg(
        F.count(F.lit(1)).alias("months"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
    ).select(*cfg.series_keys, "months", "forecast", "rmse", "mae", "bias")


CROSTON_BACKTEST_SQL = "WITH RECURSIVE " + demand.croston_cte("2016-01-01") + """,
pairs AS (SELECT c.forecast - s.demand AS e FROM croston c
            JOIN segments_series s USING (product_code, warehouse)
            JOIN backtest_folds f ON s.period = f.fold_start)
SELECT count(*) AS pairs, avg(abs(e)) AS rmse_mean, stddev_samp(abs(e)) AS rmse_std,
       avg(abs(e)) AS mae_mean, stddev_samp(abs(e)) AS mae_std, avg(e) AS bias_mean, stddev_samp(e) AS bias_std
FROM pairs"""

CROSTON_HOLDOUT_SQL = "WITH RECURSIVE " + demand.croston_cte("2016-07-01") + """
SELECT c.product_code, c.warehouse, count(*) AS months, c.forecast,
       sqrt(avg((c.forecast - s.demand) * (c.forecast - s.demand))) AS rmse,
       avg(abs(c.forecast - s.demand)) AS mae, avg(c.forecast - s.demand) AS bias
FROM croston c JOIN segments_series s USING (product_code, warehouse)
WHERE s.period >= DATE '2016-07-01'
GROUP BY c.product_code, c.warehouse, c.forecast"""


def croston_improvement(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston (fitted before the test cutoff) against the trailing 3-month mean
    on identical held-out rows of intermittent series: per warehouse and
    pooled ('all'), rows, both mean absolute errors and the relative gain
    1 - croston_mae / baseline_mae (null when the baseline error is 0).

    Both methods are scored on the same feature rows (held-out, demand > 0, a
    3-month mean present), so the gain is like for like."""
    base = common.monthly(spark, data_dir, cfg)
    fc = demand.croston_forecasts(spark, data_dir, cfg, cutoff=cfg.test_cutoff, base=base)
    feats = common.features(spark, data_dir, cfg, base=base)
    rows = (prepare.on_or_after(prepare.select_segments(feats, ["intermittent"]), cfg.test_cutoff)
            .filter((F.col("demand") > 0) & F.col("demand_rolling_mean_3m").isNotNull())
            .join(fc.select(*cfg.series_keys, F.col("forecast").alias("croston")), list(cfg.series_keys)))
    d = F.col("demand").cast("double")
    agg = rows.groupingSets([["warehouse"], []], "warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("demand_rolling_mean_3m") - d)).alias("baseline_mae"),
        F.avg(F.abs(F.col("croston") - d)).alias("croston_mae"),
        F.grouping("warehouse").alias("_pooled"))
    return agg.select(
        F.when(F.col("_pooled") == 1, F.lit("all")).otherwise(F.col("warehouse")).alias("warehouse"),
        "rows", "baseline_mae", "croston_mae",
        evaluate.relative_gain(F.col("baseline_mae"), F.col("croston_mae")).alias("improvement"))


CROSTON_IMPROVEMENT_SQL = "WITH RECURSIVE " + demand.croston_cte("2016-07-01") + common.features_sql() + """,
r AS (SELECT f.warehouse, CAST(f.demand AS DOUBLE) AS d, f.demand_rolling_mean_3m AS b, c.forecast AS c
      FROM features f JOIN croston c USING (product_code, warehouse)
      WHERE f.demand_type = 'intermittent' AND f.period >= DATE '2016-07-01' AND f.demand > 0
        AND f.demand_rolling_mean_3m IS NOT NULL)
SELECT warehouse, count(*) AS rows, avg(abs(b - d)) AS baseline_mae, avg(abs(c - d)) AS croston_mae,
       1 - avg(abs(c - d)) / nullif(avg(abs(b - d)), 0) AS improvement
FROM r GROUP BY warehouse
UNION ALL
SELECT 'all', count(*), avg(abs(b - d)), avg(abs(c - d)), 1 - avg(abs(c - d)) / nullif(avg(abs(b - d)), 0)
FROM r HAVING count(*) > 0"""

"""Jobs that look ahead: next month's forecasts, forecasts for the outsized category, accuracy
by lead time, the gain of monthly retraining, and retraining when the error drifts."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.functions.columns import error_metric_aggs, is_cancelled, parse_order_date
from stockpulse.operators import evaluate, features as feat, model as gbm, prepare, segment
from stockpulse.plans import common, modeling, monitoring
from stockpulse.session import cut_lineage
from stockpulse.sources.tables import published_path, publish_table


def first_open_month(orders: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> dt.date | None:
    """The month of the latest order day, or the next one if that day ends its month."""
    # Many lines share a day, so each date text is parsed once.
    texts = orders.filter(~is_cancelled("order_demand")).select("order_date").distinct()
    last = texts.agg(F.max(parse_order_date("order_date", cfg.order_date_format)).alias("d"))
    return last.select(F.trunc(F.date_add("d", 1), "month")).first()[0]


def forecast_next_month(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The published model's forecast of the first month not yet fully observed, for every
    smooth or erratic series; published as ``next_month_forecasts``.

    Each series gets one more row, for that month and without demand, whose features
    come from the same windows as all others. No rows while no model is published."""
    target = first_open_month(common.orders(spark, data_dir), cfg)
    base = common.monthly(spark, data_dir, cfg)
    model = modeling.published_model(spark, data_dir, cfg, base)
    known = base.filter(F.col("period") < F.lit(target).cast("date"))
    typed = prepare.select_segments(common.typed_monthly(spark, data_dir, cfg, exclude=True, base=known), cfg.model_segments)
    ahead = typed.select(*cfg.series_keys, "demand_type").distinct().select(
        *cfg.series_keys, F.lit("").alias("product_category"), F.lit(target).cast("date").alias("period"),
        F.lit(None).cast("bigint").alias("demand"), "demand_type")
    rows = feat.feature_table(typed.unionByName(ahead), cfg).filter(F.col("demand").isNull())
    scored = gbm.predict(model, rows) if model else rows.limit(0).withColumn("forecast", F.lit(None).cast("double"))
    out = scored.select(*cfg.series_keys, "period", "demand_type", "demand_lag1", "demand_rolling_mean_3m", "forecast")
    return publish_table(out, published_path(spark, data_dir, "next_month_forecasts"))


def forecast_excluded_category(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Held-out forecasts of the categories that the shared model leaves out, from a model of
    their own, beside the mean of the three months before.

    Demand types come from these categories alone. Without any earlier row to learn from, the
    forecast is the newest demand known, or 0."""
    own = common.monthly(spark, data_dir, cfg).filter(F.col("product_category").isin(list(cfg.excluded_categories)))
    rows = cut_lineage(prepare.select_segments(common.features(spark, data_dir, cfg, base=own), cfg.model_segments))
    train, test = prepare.before(rows, cfg.test_cutoff), prepare.on_or_after(rows, cfg.test_cutoff)
    if train.isEmpty():
        scored = test.withColumn("forecast", F.coalesce("demand_lag1", F.lit(0.0)))
    else:
        model, _ = modeling.stored_fit(spark, data_dir, "excluded_categories", train, cfg)
        scored = gbm.predict(model, test)
    return scored.select(*cfg.series_keys, "period", "demand", "demand_type", F.col("demand_rolling_mean_3m").alias("baseline"),
                         F.greatest("forecast", F.lit(0.0)).alias("forecast"))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error over the held-out months of forecasts made one to ``cfg.horizons`` months ahead.

    Each lead time has a model of its own, fitted on rows that know as little. The fits
    are independent and share the cluster."""
    rows = common.monthly(spark, data_dir, cfg)
    types = segment.classify_series(rows, cfg, as_of=cfg.train_cutoff)
    typed = cut_lineage(prepare.select_segments(segment.attach_segments(rows, types, cfg), cfg.model_segments))

    def measure(horizon: int) -> tuple:
        known = cut_lineage(prepare.exclude_categories(feat.horizon_features(typed, horizon, cfg), cfg=cfg))
        train = modeling.rows_to_train(known, cfg.train_cutoff)
        model, _ = modeling.stored_fit(spark, data_dir, f"horizon-{horizon}", train, cfg)
        scored = gbm.predict(model, prepare.on_or_after(known, cfg.test_cutoff))
        return horizon, *scored.agg(*error_metric_aggs("forecast", "demand")).first()

    with ThreadPoolExecutor(max_workers=gbm.fits_at_once(typed, cfg)) as pool:
        found = list(pool.map(measure, range(1, cfg.horizons + 1)))
    return spark.createDataFrame(found, "horizon int, rows bigint, rmse double, mae double, bias double")


def monthly_retraining_backtest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Held-out error per month of a model refitted before each month, beside that of one
    fitted once. The published model stays as it is."""
    rows = cut_lineage(modeling.production_rows(spark, data_dir, cfg))
    test = prepare.on_or_after(rows, cfg.test_cutoff)
    frozen, _ = modeling.stage_model(spark, data_dir, cfg, rows)
    months = sorted(r[0] for r in test.select("period").distinct().collect())
    mae = F.avg(F.abs(F.col("forecast") - F.col("demand")))

    def measure(month: dt.date) -> tuple:
        this = test.filter(F.col("period") == F.lit(month))
        refitted = frozen
        if month > cfg.test_cutoff:
            refitted, _ = modeling.stored_fit(spark, data_dir, f"before-{month}", modeling.rows_to_train(rows, month), cfg)
        n, old = gbm.predict(frozen, this).agg(F.count(F.lit(1)), mae).first()
        return month, n, old, gbm.predict(refitted, this).agg(mae).first()[0]

    with ThreadPoolExecutor(max_workers=gbm.fits_at_once(rows, cfg)) as pool:
        found = list(pool.map(measure, months))
    out = spark.createDataFrame(found, "period date, rows bigint, frozen_mae double, refitted_mae double")
    return out.withColumn("gain", evaluate.relative_gain(F.col("frozen_mae"), F.col("refitted_mae")))


def retrain_on_drift(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Look at the newest monitored month and retrain only if its error exceeds the limit.

    ``promoted`` tells whether a new model passed its gate; it is null if none was fitted."""
    schema = "date date, mae double, mean_lag1 double, triggered boolean, promoted boolean"
    newest = monitoring.monitor_monthly_mae(spark, data_dir, cfg).orderBy(F.desc("date")).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    drift = monitoring.monitor_input_drift(spark, data_dir, cfg).filter(F.col("date") == F.lit(newest["date"])).first()
    triggered = newest["mae"] > cfg.max_mae
    promoted = modeling.retrain_forecast_model(spark, data_dir, cfg).first()["passed"] if triggered else None
    return spark.createDataFrame([(newest["date"], newest["mae"], drift and drift["mean_lag1"], triggered, promoted)], schema)

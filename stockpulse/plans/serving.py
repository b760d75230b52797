"""Serving jobs: the routing table, batch request scoring, unroutable
requests, and the replay of held-out months into the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import model as gbm, prepare, scoring
from stockpulse.plans import common, demand, modeling
from stockpulse.sources import artifacts, models as store, prediction_log
from stockpulse.session import cut_lineage
from stockpulse.sources.tables import path_exists, published_path, publish_table, read_table


def routes(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
           base: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    base = common.monthly(spark, data_dir, cfg, base=base)
    return scoring.route_table(demand.lumpy_policy(spark, data_dir, cfg, base=base),
                               demand.croston_forecasts(spark, data_dir, cfg, base=base),
                               modeling.model_forecasts(spark, data_dir, cfg, base=base, rows=rows), cfg)


def build_routing_table(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                        base: DataFrame | None = None) -> DataFrame:
    """One route per series (policy, then Croston, then model); published as ``routes``."""
    return publish_table(routes(spark, data_dir, cfg, base), published_path(spark, data_dir, "routes"))


def current_routes(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                   base: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """The routes for the order files and published model of this moment.

    They are built once for each version of the two, so answering further requests reads
    no order lines. Pass the monthly demand and the production rows if they are there already."""
    promoted = modeling.published_model_path(spark, data_dir)
    if modeling.needs_training(spark, data_dir, cfg):
        base = common.monthly(spark, data_dir, cfg, base=base)
        rows = rows if rows is not None else cut_lineage(modeling.production_rows(spark, data_dir, cfg, base))
        modeling.retrain_forecast_model(spark, data_dir, cfg, base, rows)
    version = store.fingerprint(modeling.input_version(spark, data_dir), cfg, store.published_version(promoted))
    path = published_path(spark, data_dir, f"routes_of/{version}")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return publish_table(routes(spark, data_dir, cfg, base, rows), path)


def route_keys(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series that have a route, without scoring the model: membership of the
    model table depends only on which series have a test-period feature row."""
    keys = list(cfg.series_keys)
    base = common.monthly(spark, data_dir, cfg)
    model_keys = prepare.on_or_after(modeling.production_rows(spark, data_dir, cfg, base), cfg.test_cutoff)
    return (demand.lumpy_policy(spark, data_dir, cfg, base=base).select(*keys)
            .unionByName(demand.croston_forecasts(spark, data_dir, cfg, base=base).select(*keys))
            .unionByName(model_keys.select(*keys))
            .distinct())


def _requests(spark, data_dir) -> DataFrame:
    return scoring.distinct_requests(read_table(spark, data_dir, common.FORECAST_REQUESTS))


def prediction_log_path(spark: SparkSession, data_dir: str, name: str = "prediction_log") -> str:
    return published_path(spark, data_dir, name)


def score_requests(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer a batch of requests from the published routes, log each answer
    once (a rerun logs nothing new) and set unroutable requests aside."""
    requests = cut_lineage(_requests(spark, data_dir))
    route = current_routes(spark, data_dir, cfg)
    answers = cut_lineage(scoring.answer_requests(requests, route, cfg))
    publish_table(scoring.unroutable(requests, route, cfg),
                  published_path(spark, data_dir, "unroutable_requests"))
    prediction_log.append_predictions(spark, scoring.answers_as_log_records(answers),
                                      prediction_log_path(spark, data_dir))
    return answers


def unroutable_requests(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests that cannot be answered, with reason 'invalid' or 'unknown'."""
    return scoring.unroutable(_requests(spark, data_dir), route_keys(spark, data_dir, cfg), cfg)


def test_actuals(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                 base: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Held-out actuals of model-routed series (feature rows, with lag 1) and of
    Croston-routed series (monthly rows, no lag), stacked with duplicates kept.
    ``source`` tells the two apart."""
    base = common.monthly(spark, data_dir, cfg, base=base)
    rows = rows if rows is not None else modeling.production_rows(spark, data_dir, cfg, base)
    model_part = prepare.on_or_after(rows, cfg.test_cutoff).select(
        "product_code", "warehouse", "product_category", "period", "demand", "demand_type", "demand_lag1",
        F.lit("model").alias("source"))
    inter = prepare.select_segments(
        prepare.on_or_after(common.typed_monthly(spark, data_dir, cfg, base=base), cfg.test_cutoff), ["intermittent"])
    croston_part = inter.select(
        "product_code", "warehouse", "product_category", "period", "demand", "demand_type",
        F.lit(None).cast("double").alias("demand_lag1"), F.lit("croston").alias("source"))
    return model_part.unionByName(croston_part)


def combine_test_actuals(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Held-out actuals of model-routed and Croston-routed series, for replay; published as
    ``test_actuals``."""
    return artifacts.publish(test_actuals(spark, data_dir, cfg), published_path(spark, data_dir, "test_actuals"), "test_actuals")


def backfill_prediction_log(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replay held-out months into the log, each with its series' current route.
    Ids derive from key, month, category and source, so a rerun adds nothing."""
    base = common.monthly(spark, data_dir, cfg)
    rows = cut_lineage(modeling.production_rows(spark, data_dir, cfg, base))
    records = cut_lineage(scoring.replay_records(test_actuals(spark, data_dir, cfg, base, rows),
                                                 current_routes(spark, data_dir, cfg, base, rows), cfg))
    prediction_log.append_predictions(spark, records, prediction_log_path(spark, data_dir))
    return records


def as_of_records(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Log records of the held-out months in which each model-routed month carries the
    published model's forecast from that month's own feature row."""
    base = common.monthly(spark, data_dir, cfg)
    rows = cut_lineage(modeling.production_rows(spark, data_dir, cfg, base))
    model = modeling.published_model(spark, data_dir, cfg, base, rows)
    actuals = test_actuals(spark, data_dir, cfg, base, rows)
    model_rows = prepare.on_or_after(rows, cfg.test_cutoff)
    predicted = gbm.predict(model, model_rows) if model else model_rows.limit(0).withColumn("forecast", F.lit(None).cast("double"))
    scored = predicted.select(
        "product_code", "warehouse", "product_category", "period", F.col("forecast").alias("_as_of"))
    keyed = actuals.join(scored, ["product_code", "warehouse", "product_category", "period"], "left")
    as_of = F.when(F.col("source") == "model", F.col("_as_of")).otherwise(F.col("_route_forecast"))
    return cut_lineage(scoring.replay_records(keyed, current_routes(spark, data_dir, cfg, base, rows), cfg, forecast=as_of))


def backfill_log_as_of(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replay in which no month sees a later forecast. Written to a separate log
    (``prediction_log_as_of``)."""
    records = as_of_records(spark, data_dir, cfg)
    prediction_log.append_predictions(spark, records, prediction_log_path(spark, data_dir, "prediction_log_as_of"))
    return records


def replenishment_plan(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected demand, safety stock and reorder point of every routed series;
    published as ``replenishment_plan``.

    Lumpy series keep their stock policy. For the others the spread of past forecast
    errors sets the safety stock; without replayed months it stays unknown."""
    keys = list(cfg.series_keys)
    error = F.col("forecast") - F.col("actual")
    spread = as_of_records(spark, data_dir, cfg).filter(error.isNotNull()).groupBy(*keys).agg(
        F.coalesce(F.stddev_samp(error), F.lit(0.0)).alias("sigma"))
    lumpy = F.col("demand_type") == "lumpy"
    plan = current_routes(spark, data_dir, cfg).join(spread, keys, "left").select(
        *keys, "demand_type",
        F.when(lumpy, F.col("mean_demand")).otherwise(F.col("forecast")).alias("expected_demand"),
        F.when(lumpy, F.col("safety_stock")).otherwise(cfg.service_factor * F.sqrt(F.lit(cfg.lead_time)) * F.col("sigma")).alias("safety_stock"),
        F.col("reorder_point").alias("_policy"))
    plan = plan.withColumn("reorder_point", F.when(lumpy, F.col("_policy")).otherwise(F.col("expected_demand") + F.col("safety_stock")))
    return publish_table(plan.drop("_policy"), published_path(spark, data_dir, "replenishment_plan"))


# --- DuckDB SQL (DuckDB) for the results that do not depend on the model ---

PRODUCTION_FEATURES_CTE = (
    demand.LUMPY_POLICY_CTE
    + ",\nmonthly_x AS (SELECT * FROM monthly WHERE product_category <> 'Category_019')"
    + common.segments_sql("monthly_x", "segments_x")
    + common.features_sql("monthly_x", "segments_x", "features_x")
)

TEST_ACTUALS_CTE = PRODUCTION_FEATURES_CTE + """,
test_actuals AS (
  SELECT product_code, warehouse, period, demand, demand_type, demand_lag1 FROM features_x
  WHERE demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019' AND period >= DATE '2016-07-01'
  UNION ALL
  SELECT m.product_code, m.warehouse, m.period, m.demand, s.demand_type, CAST(NULL AS DOUBLE)
  FROM monthly m JOIN segments s USING (product_code, warehouse)
  WHERE s.demand_type = 'intermittent' AND m.period >= DATE '2016-07-01')"""

COMBINE_TEST_ACTUALS_SQL = "WITH " + TEST_ACTUALS_CTE + "\nSELECT * FROM test_actuals"

UNROUTABLE_REQUESTS_SQL = "WITH " + PRODUCTION_FEATURES_CTE + """,
req AS (
  SELECT request_id, requested_at, product_code, warehouse FROM forecast_requests
  QUALIFY row_number() OVER (PARTITION BY request_id
                             ORDER BY requested_at, product_code NULLS FIRST, warehouse NULLS FIRST) = 1),
intermittent_hist AS (
  SELECT product_code, warehouse FROM segments_series
  WHERE period < DATE '2016-07-01'
    AND (product_code, warehouse) IN (SELECT (product_code, warehouse) FROM segments WHERE demand_type = 'intermittent')
  GROUP BY ALL HAVING count(*) >= 2),
route_keys AS (
  SELECT product_code, warehouse FROM lumpy_policy
  UNION SELECT product_code, warehouse FROM intermittent_hist
  UNION SELECT product_code, warehouse FROM features_x
        WHERE demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019'
          AND period >= DATE '2016-07-01')
SELECT request_id, requested_at, product_code, warehouse, 'invalid' AS reason FROM req
WHERE product_code IS NULL OR product_code = '' OR warehouse IS NULL OR warehouse = ''
UNION ALL
SELECT r.request_id, r.requested_at, r.product_code, r.warehouse, 'unknown' FROM req r
WHERE NOT (r.product_code IS NULL OR r.product_code = '' OR r.warehouse IS NULL OR r.warehouse = '')
  AND NOT EXISTS (SELECT 1 FROM route_keys k WHERE k.product_code = r.product_code AND k.warehouse = r.warehouse)"""

"""Routing and scoring: one route per series, request validation, answers,
and the replay of observed months into the prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.functions.columns import nonblank

ROUTE_COLUMNS = ["demand_type", "forecast", "mean_demand", "safety_stock", "reorder_point"]
REQUEST_COLUMNS = ["request_id", "requested_at", "product_code", "warehouse"]


def route_table(policy: DataFrame, croston: DataFrame, model_forecasts: DataFrame,
                cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """One route per series by priority: stock policy (lumpy), then Croston
    (intermittent), then the model. Keys match exactly as text.

    The three tables are stacked with a priority and reduced with one
    aggregate (``min`` of a struct led by the priority), which combines
    partially before the shuffle.
    """
    keys = list(cfg.series_keys)
    null = F.lit(None).cast("double")
    parts = [
        policy.select(*keys, F.lit(0).alias("_prio"), F.lit("lumpy").alias("demand_type"),
                      null.alias("forecast"), "mean_demand", "safety_stock", "reorder_point"),
        croston.select(*keys, F.lit(1).alias("_prio"), F.lit("intermittent").alias("demand_type"),
                       F.col("forecast").cast("double"), null.alias("mean_demand"),
                       null.alias("safety_stock"), null.alias("reorder_point")),
        model_forecasts.select(*keys, F.lit(2).alias("_prio"), "demand_type",
                               F.col("forecast").cast("double"), null.alias("mean_demand"),
                               null.alias("safety_stock"), null.alias("reorder_point")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    best = stacked.groupBy(*keys).agg(F.min(F.struct("_prio", *ROUTE_COLUMNS)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in ROUTE_COLUMNS])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests sharing a request_id are one request, taken from its earliest copy."""
    first = F.min(F.struct("requested_at", "product_code", "warehouse")).alias("_r")
    return requests.groupBy("request_id").agg(first).select(
        "request_id", "_r.requested_at", "_r.product_code", "_r.warehouse")


def valid_request(cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    out = F.lit(True)
    for k in cfg.series_keys:
        out = out & nonblank(k)
    return out


def answer_requests(requests: DataFrame, routes: DataFrame,
                    cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Routed requests with their route's answer (exact key match)."""
    valid = requests.filter(valid_request(cfg))
    return valid.join(routes, list(cfg.series_keys), "inner").select(*REQUEST_COLUMNS, *ROUTE_COLUMNS)


def unroutable(requests: DataFrame, route_keys: DataFrame,
               cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests that get no answer: 'invalid' when a key part is null or empty,
    else 'unknown' when no route has the key."""
    keys = list(cfg.series_keys)
    invalid = requests.filter(~valid_request(cfg)).withColumn("reason", F.lit("invalid"))
    unknown = (requests.filter(valid_request(cfg))
               .join(route_keys.select(*keys), keys, "left_anti")
               .withColumn("reason", F.lit("unknown")))
    return invalid.unionByName(unknown).select(*REQUEST_COLUMNS, "reason")


def answers_as_log_records(answers: DataFrame) -> DataFrame:
    """Answered requests as log records: id = request_id, timestamp = request
    time, no actual and no lag-1 input."""
    return answers.select(
        F.col("request_id").alias("id"), F.col("requested_at").alias("timestamp"),
        "product_code", "warehouse", *ROUTE_COLUMNS,
        F.lit(None).cast("double").alias("actual"), F.lit(None).cast("double").alias("demand_lag1"))


def replay_id(*parts: str) -> Column:
    """A stable UUID-shaped id from the given columns, so replays are idempotent."""
    h = F.sha2(F.concat_ws("|", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def replay_records(actuals: DataFrame, routes: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG,
                   forecast: Column | None = None) -> DataFrame:
    """Observed months joined to their series' route; rows without a route are
    dropped. The forecast is the route's unless ``forecast`` overrides it."""
    keys = list(cfg.series_keys)
    joined = actuals.drop("demand_type").join(routes.select(*keys, "demand_type", F.col("forecast").alias("_route_forecast")),
                          keys, "inner")
    fc = forecast if forecast is not None else F.col("_route_forecast")
    null = F.lit(None).cast("double")
    return joined.select(
        replay_id("product_code", "warehouse", "product_category", "period", "source").alias("id"),
        F.col("period").cast("timestamp_ntz").alias("timestamp"),
        "product_code", "warehouse", "demand_type", fc.cast("double").alias("forecast"),
        null.alias("mean_demand"), null.alias("safety_stock"), null.alias("reorder_point"),
        F.col("demand").cast("double").alias("actual"), F.col("demand_lag1").cast("double"),
    )

"""Monitoring and dashboard jobs over the prediction log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import monitor
from stockpulse.plans.common import MONTHLY_ACTUALS, PREDICTION_LOG
from stockpulse.session import cut_lineage
from stockpulse.sources import prediction_log
from stockpulse.sources.tables import path_exists, publish_table, published_path, read_table

SETTLED_SCHEMA = StructType(prediction_log.STORED_SCHEMA.fields + [StructField("reported_at", TimestampNTZType())])


def _log(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, PREDICTION_LOG)


def monitor_monthly_mae(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast error per calendar month."""
    return monitor.monthly_mae(_log(spark, data_dir))


def monitor_segment_monthly_mae(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast error per calendar month and logged demand type."""
    return monitor.monthly_mae(_log(spark, data_dir), by=("demand_type",))


def monitor_input_drift(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean logged lag-1 demand per calendar month."""
    return monitor.input_drift(_log(spark, data_dir))


def prediction_count(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logged rows and distinct predictions."""
    return monitor.prediction_count(_log(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The newest logged predictions."""
    return monitor.recent_predictions(_log(spark, data_dir), cfg.recent_rows)


def log_segment_metrics(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error metrics of logged predictions per demand type, plus pooled."""
    return monitor.log_segment_metrics(_log(spark, data_dir))


def settle_live_predictions(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live predictions completed with the demand reported since.

    They are kept in the log ``settled_predictions``, which takes each report of a prediction once: a
    corrected demand adds a row, and readers take the newest. The monthly error over all known
    actuals is published as ``settled_monthly_mae``."""
    month = prediction_log.PARTITION_COLUMN
    settled = cut_lineage(monitor.settle(_log(spark, data_dir), read_table(spark, data_dir, MONTHLY_ACTUALS))
                          .withColumn(month, F.date_format("timestamp", "yyyy-MM")))
    path = published_path(spark, data_dir, "settled_predictions")
    version = [month, "id", "reported_at", "actual"]
    fresh = settled
    if path_exists(spark, path):
        known = spark.read.schema(SETTLED_SCHEMA).parquet(path).select(*[F.col(c).alias(f"_{c}") for c in version])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version]
        fresh = cut_lineage(settled.join(known, same, "left_anti"))
    fresh.write.mode("append").partitionBy(month).parquet(path)
    publish_table(settled_monthly_mae(spark, data_dir), published_path(spark, data_dir, "settled_monthly_mae"))
    return settled.drop("reported_at", month)


def settled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live predictions with the newest demand reported for each, as settled so far."""
    stored = spark.read.schema(SETTLED_SCHEMA).parquet(published_path(spark, data_dir, "settled_predictions"))
    newest = F.max_by(F.struct(*prediction_log.LOG_COLUMNS), F.struct("reported_at", "actual"))
    return stored.groupBy("id").agg(newest.alias("p")).select("p.*")


def settled_monthly_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per calendar month, settled live predictions included."""
    return monitor.monthly_mae(prediction_log.conform(_log(spark, data_dir)).unionByName(settled_predictions(spark, data_dir)))


SETTLED_PREDICTIONS_SQL = """
WITH live AS (SELECT DISTINCT ON (id) * FROM prediction_log WHERE actual IS NULL),
observed AS (SELECT product_code, warehouse, date_trunc('month', period) AS month, demand FROM monthly_actuals
  QUALIFY row_number() OVER (PARTITION BY product_code, warehouse, month ORDER BY reported_at DESC, demand DESC) = 1)
SELECT l.* REPLACE (CAST(o.demand AS DOUBLE) AS actual) FROM live l JOIN observed o
  ON l.product_code = o.product_code AND l.warehouse = o.warehouse AND date_trunc('month', l.timestamp) = o.month"""


_DISTINCT = "WITH p AS (SELECT DISTINCT ON (id) * FROM prediction_log)\n"

MONITOR_MONTHLY_MAE_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS date, avg(abs(forecast - actual)) AS mae
FROM p WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1"""

MONITOR_SEGMENT_MONTHLY_MAE_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS date, demand_type, count(*) AS predictions,
       avg(abs(forecast - actual)) AS mae
FROM p WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1, 2"""

MONITOR_INPUT_DRIFT_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS date, avg(demand_lag1) AS mean_lag1
FROM p WHERE demand_lag1 IS NOT NULL GROUP BY 1"""

PREDICTION_COUNT_SQL = "SELECT count(*) AS log_rows, count(DISTINCT id) AS predictions FROM prediction_log"

RECENT_PREDICTIONS_SQL = _DISTINCT + """
SELECT id, timestamp, forecast, actual FROM p ORDER BY timestamp DESC, id DESC LIMIT 20"""

LOG_SEGMENT_METRICS_SQL = _DISTINCT + """,
k AS (SELECT demand_type, forecast - actual AS e FROM p WHERE forecast IS NOT NULL AND actual > 0)
SELECT demand_type AS segment, count(*) AS rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias
FROM k GROUP BY demand_type
UNION ALL
SELECT 'all', count(*), sqrt(avg(e * e)), avg(abs(e)), avg(e) FROM k HAVING count(*) > 0"""

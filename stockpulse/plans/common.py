"""Loaders and intermediate results shared by the jobs, plus the shared parts
of their DuckDB SQL (DuckDB dialect, over views named like the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import features as feat
from stockpulse.operators import prepare, segment
from stockpulse.session import cut_lineage
from stockpulse.sources.tables import read_table

ORDER_LINES = "order_lines"
FORECAST_REQUESTS = "forecast_requests"
PREDICTION_LOG = "prediction_log"
MONTHLY_ACTUALS = "monthly_actuals"
BACKTEST_FOLDS = "backtest_folds"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES)


def folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BACKTEST_FOLDS)


def profiled(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    return prepare.profiled_lines(orders(spark, data_dir), cfg)


def monthly(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
            exclude: bool = False, base: DataFrame | None = None, reuse: bool = True) -> DataFrame:
    """Positive monthly demand, materialised once per job.

    Monthly rows are a small fraction of the order lines, and every later step
    (segments, total months, features, policy, Croston) reads them, some more
    than once. Materialising them to the checkpoint folder means the raw lines
    are scanned and parsed once per job. Pass ``base`` to reuse a table already
    materialised by the caller, or ``reuse=False`` when the job reads the rows
    only once and a lazy plan is cheaper."""
    if base is not None:
        m = base
    else:
        m = prepare.monthly_demand(orders(spark, data_dir), cfg)
        m = cut_lineage(m) if reuse else m
    return prepare.exclude_categories(m, cfg=cfg) if exclude else m


def segments(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
             exclude: bool = False, as_of=None, base: DataFrame | None = None) -> DataFrame:
    """Series demand types. ``exclude`` drops the excluded categories before
    classifying (the retraining path); otherwise all categories count."""
    rows = monthly(spark, data_dir, cfg, exclude, base)
    return segment.classify_series(by_series(rows, cfg), cfg, as_of=as_of, span_from=rows)


def by_series(rows: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows hash-partitioned by series key, so that series-month sums, series
    statistics, joins on the key and windows over a series share one shuffle."""
    return rows.repartition(*cfg.series_keys)


def typed_monthly(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                  exclude: bool = False, base: DataFrame | None = None) -> DataFrame:
    """Monthly rows with their series' demand type.

    The rows are hash-partitioned by series key once; the series aggregates,
    the join back and any later window on the series key all reuse that one
    shuffle instead of adding their own."""
    rows = monthly(spark, data_dir, cfg, exclude, base)
    m = by_series(rows, cfg)
    segs = segment.classify_series(m, cfg, span_from=rows)
    return segment.attach_segments(m, segs, cfg)


def features(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
             exclude: bool = False, base: DataFrame | None = None) -> DataFrame:
    return feat.feature_table(typed_monthly(spark, data_dir, cfg, exclude, base), cfg)


def model_rows(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
               exclude_first: bool = False, base: DataFrame | None = None) -> DataFrame:
    """Smooth and erratic feature rows without the excluded categories.

    With ``exclude_first`` the categories are removed before classifying (as the
    retraining job does); otherwise series are classified on all categories and
    the excluded rows are dropped afterwards. A series has one demand type, so the
    series of other types are left out before their windows are computed."""
    typed = prepare.select_segments(typed_monthly(spark, data_dir, cfg, exclude_first, base), cfg.model_segments)
    return prepare.exclude_categories(feat.feature_table(typed, cfg), cfg=cfg)


# --- DuckDB SQL building blocks (DuckDB) -------------------------------

PROFILED_LINES_SQL = """
profiled AS (
  SELECT product_code, warehouse, product_category, order_date, order_demand,
         TRY_CAST(trim(order_demand) AS BIGINT) AS quantity,
         CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) AS order_day
  FROM order_lines
  WHERE NOT contains(order_demand, '(')
)"""

MONTHLY_SQL = PROFILED_LINES_SQL + """,
monthly AS (
  SELECT product_code, warehouse, product_category,
         CAST(date_trunc('month', order_day) AS DATE) AS period,
         CAST(sum(quantity) AS BIGINT) AS demand
  FROM profiled
  WHERE order_day IS NOT NULL
  GROUP BY ALL
  HAVING sum(quantity) > 0
)"""


def segments_sql(source: str = "monthly", name: str = "segments") -> str:
    """CTEs classifying the series of the monthly rows in ``source``."""
    return f""",
{name}_series AS (
  SELECT product_code, warehouse, period, sum(demand) AS demand FROM {source} GROUP BY ALL
),
{name}_span AS (
  SELECT date_diff('month', min(period), max(period)) AS total_months FROM {source}
),
{name}_stats AS (
  SELECT product_code, warehouse, count(*) AS months_nonzero,
         avg(CAST(demand AS DOUBLE)) AS nonzero_mean,
         coalesce(stddev_samp(CAST(demand AS DOUBLE)), 0.0) AS nonzero_std
  FROM {name}_series GROUP BY ALL
),
{name}_ratio AS (
  SELECT s.*, CAST(t.total_months AS DOUBLE) / months_nonzero AS adi,
         (nonzero_std / nonzero_mean) * (nonzero_std / nonzero_mean) AS cv2
  FROM {name}_stats s, {name}_span t
),
{name} AS (
  SELECT *, CASE WHEN adi < 1.32::DOUBLE AND cv2 < 0.49::DOUBLE THEN 'smooth'
                 WHEN adi < 1.32::DOUBLE AND cv2 >= 0.49::DOUBLE THEN 'erratic'
                 WHEN adi >= 1.32::DOUBLE AND cv2 < 0.49::DOUBLE THEN 'intermittent'
                 WHEN adi >= 1.32::DOUBLE AND cv2 >= 0.49::DOUBLE THEN 'lumpy'
                 ELSE 'unknown' END AS demand_type
  FROM {name}_ratio
)"""


SEGMENTS_SQL = MONTHLY_SQL + segments_sql()


def features_sql(source: str = "monthly", segs: str = "segments", name: str = "features") -> str:
    w = "PARTITION BY product_code, warehouse ORDER BY period, product_category"
    lags = ",\n".join(f"    CAST(lag(demand, {n}) OVER ({w}) AS DOUBLE) AS demand_lag{n}" for n in (1, 2, 3, 6, 12))
    rolls = []
    for n in (3, 6, 12):
        fr = f"({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        rolls.append(f"    CASE WHEN count(demand) OVER {fr} = {n} THEN avg(CAST(demand AS DOUBLE)) OVER {fr} END AS demand_rolling_mean_{n}m")
        rolls.append(f"    CASE WHEN count(demand) OVER {fr} = {n} THEN stddev_samp(CAST(demand AS DOUBLE)) OVER {fr} END AS demand_rolling_std_{n}m")
    rolls_s = ",\n".join(rolls)
    return f""",
{name} AS (
  SELECT m.product_code, m.warehouse, m.product_category, m.period, m.demand, s.demand_type,
    CAST(month(m.period) AS INTEGER) AS month, CAST(quarter(m.period) AS INTEGER) AS quarter,
    CAST(year(m.period) AS INTEGER) AS year,
{lags},
{rolls_s},
    CAST(m.warehouse IS NOT DISTINCT FROM 'Whse_A' AS INTEGER) AS warehouse_whse_a,
    CAST(m.warehouse IS NOT DISTINCT FROM 'Whse_C' AS INTEGER) AS warehouse_whse_c,
    CAST(m.warehouse IS NOT DISTINCT FROM 'Whse_J' AS INTEGER) AS warehouse_whse_j,
    CAST(m.warehouse IS NOT DISTINCT FROM 'Whse_S' AS INTEGER) AS warehouse_whse_s,
    CAST(s.demand_type IS NOT DISTINCT FROM 'erratic' AS INTEGER) AS demand_type_erratic,
    CAST(s.demand_type IS NOT DISTINCT FROM 'intermittent' AS INTEGER) AS demand_type_intermittent,
    CAST(s.demand_type IS NOT DISTINCT FROM 'lumpy' AS INTEGER) AS demand_type_lumpy,
    CAST(s.demand_type IS NOT DISTINCT FROM 'smooth' AS INTEGER) AS demand_type_smooth,
    ln(1 + CAST(m.demand AS DOUBLE)) AS label
  FROM {source} m LEFT JOIN {segs} s USING (product_code, warehouse)
)"""


FEATURES_SQL = SEGMENTS_SQL + features_sql()

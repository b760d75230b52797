"""Jobs that build and publish the demand tables: monthly demand, series
segments, features, the lumpy stock policy and Croston forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.functions.columns import month_start
from stockpulse.operators import croston, features as feat, policy, prepare, segment
from stockpulse.plans import common
from stockpulse.plans.common import FEATURES_SQL, MONTHLY_SQL, SEGMENTS_SQL, segments_sql
from stockpulse.session import cut_lineage
from stockpulse.sources import artifacts, ingest
from stockpulse.sources.tables import published_path, publish_table

SEGMENT_COLUMNS = ["product_code", "warehouse", "months_nonzero", "nonzero_mean",
                   "nonzero_std", "adi", "cv2", "demand_type"]


def build_monthly_demand(spark: SparkSession, data_dir: str,
                         cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean order lines -> positive monthly demand per product, warehouse,
    category and month; published as ``monthly_demand``. Lines with a malformed
    quantity or date are set aside as ``malformed_order_lines``.

    One aggregate makes both tables, so the lines are read once: a malformed line is
    a group of its own text, beside the groups of each month."""
    lines = ingest.typed_order_lines(common.orders(spark, data_dir), cfg.order_date_format)
    counted = F.col("_bad") | ~F.col("cancelled") & F.col("order_day").isNotNull()
    codes = ["product_code", "warehouse", "product_category"]
    groups = cut_lineage(lines.filter(counted).groupBy(
        *codes, F.when(~F.col("_bad"), month_start("order_day")).alias("period"),
        F.when(F.col("_bad"), F.struct("order_date", "order_demand")).alias("malformed"),
    ).agg(F.sum("quantity").alias("demand"), F.count(F.lit(1)).alias("copies")))
    aside = groups.filter("malformed is not null").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    publish_table(aside.select(*codes, "malformed.*"), published_path(spark, data_dir, "malformed_order_lines"))
    monthly = groups.filter("malformed is null and demand > 0").select(*codes, "period", "demand")
    return publish_table(monthly, published_path(spark, data_dir, "monthly_demand"))


MONTHLY_DEMAND_SQL = "WITH " + MONTHLY_SQL + "\nSELECT * FROM monthly"


def classify_demand_series(spark: SparkSession, data_dir: str,
                           cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy label of every series, from all
    history; published as ``series_segments``."""
    segs = common.segments(spark, data_dir, cfg).select(*SEGMENT_COLUMNS)
    return publish_table(segs, published_path(spark, data_dir, "series_segments"))


SERIES_SEGMENTS_SQL = "WITH " + SEGMENTS_SQL + "\nSELECT " + ", ".join(SEGMENT_COLUMNS) + " FROM segments"


def classify_series_as_of(spark: SparkSession, data_dir: str,
                          cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labels from months before the train cutoff only, so the test period
    cannot leak into a series' demand type."""
    return common.segments(spark, data_dir, cfg, as_of=cfg.train_cutoff).select(*SEGMENT_COLUMNS)


SEGMENTS_AS_OF_SQL = ("WITH " + MONTHLY_SQL + ",\nearly AS (SELECT * FROM monthly WHERE period < DATE '2016-01-01')"
                      + segments_sql("early", "segments_as_of")
                      + "\nSELECT " + ", ".join(SEGMENT_COLUMNS) + " FROM segments_as_of")


def segment_leak_check(spark: SparkSession, data_dir: str,
                       cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cross-count of as-of-cutoff labels against all-history labels."""
    m = common.monthly(spark, data_dir, cfg)
    everything = segment.classify_series(m, cfg).select(*cfg.series_keys, F.col("demand_type").alias("type_all"))
    early = segment.classify_series(m, cfg, as_of=cfg.train_cutoff).select(
        *cfg.series_keys, F.col("demand_type").alias("type_as_of"))
    both = everything.join(early, list(cfg.series_keys), "left")
    return both.groupBy(F.coalesce("type_as_of", F.lit("none")).alias("type_as_of"), "type_all").agg(
        F.count(F.lit(1)).alias("series"))


SEGMENT_LEAK_CHECK_SQL = ("WITH " + SEGMENTS_SQL + ",\nearly AS (SELECT * FROM monthly WHERE period < DATE '2016-01-01')"
                          + segments_sql("early", "segments_as_of") + """
SELECT coalesce(e.demand_type, 'none') AS type_as_of, a.demand_type AS type_all, count(*) AS series
FROM segments a LEFT JOIN segments_as_of e USING (product_code, warehouse)
GROUP BY ALL""")


def segment_mix(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series per demand type and their share of all series."""
    return segment.segment_mix(common.segments(spark, data_dir, cfg))


SEGMENT_MIX_SQL = "WITH " + SEGMENTS_SQL + """
SELECT demand_type, count(*) AS series, count(*) / sum(count(*)) OVER () AS share
FROM segments GROUP BY demand_type"""


def warehouse_segment_mix(spark: SparkSession, data_dir: str,
                          cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Demand-type mix within each warehouse."""
    return segment.segment_mix(common.segments(spark, data_dir, cfg), by=("warehouse",))


WAREHOUSE_SEGMENT_MIX_SQL = "WITH " + SEGMENTS_SQL + """
SELECT warehouse, demand_type, count(*) AS series,
       count(*) / sum(count(*)) OVER (PARTITION BY warehouse) AS share
FROM segments GROUP BY warehouse, demand_type"""


def category_segment_profile(spark: SparkSession, data_dir: str,
                             cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each category's monthly rows and demand split across demand types."""
    return segment.category_segment_profile(common.typed_monthly(spark, data_dir, cfg))


CATEGORY_SEGMENT_PROFILE_SQL = "WITH " + SEGMENTS_SQL + """,
typed AS (SELECT m.*, s.demand_type FROM monthly m LEFT JOIN segments s USING (product_code, warehouse)),
per AS (SELECT product_category, demand_type, count(*) AS monthly_rows, CAST(sum(demand) AS BIGINT) AS demand
        FROM typed GROUP BY ALL)
SELECT *, CAST(demand AS DOUBLE) / sum(demand) OVER (PARTITION BY product_category) AS demand_share FROM per"""


def build_feature_table(spark: SparkSession, data_dir: str,
                        cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar, lag, trailing-window and indicator features with the log label,
    for every monthly row; published as ``features``."""
    f = common.features(spark, data_dir, cfg)
    return artifacts.publish(f, published_path(spark, data_dir, "features"), "features", cfg)


FEATURE_TABLE_SQL = "WITH " + FEATURES_SQL + "\nSELECT * FROM features"


def gap_filled_features(spark: SparkSession, data_dir: str,
                        cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lags and trailing windows over calendar months, zero-demand months filled."""
    series = prepare.series_months(common.monthly(spark, data_dir, cfg), cfg)
    return feat.gap_filled_features(series, cfg)


def _gap_filled_sql() -> str:
    w = "PARTITION BY product_code, warehouse ORDER BY period"
    lags = ",\n".join(f"  CAST(lag(demand, {n}) OVER ({w}) AS DOUBLE) AS demand_lag{n}" for n in (1, 2, 3, 6, 12))
    rolls = []
    for n in (3, 6, 12):
        fr = f"({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        rolls.append(f"  CASE WHEN count(demand) OVER {fr} = {n} THEN avg(CAST(demand AS DOUBLE)) OVER {fr} END AS demand_rolling_mean_{n}m")
        rolls.append(f"  CASE WHEN count(demand) OVER {fr} = {n} THEN stddev_samp(CAST(demand AS DOUBLE)) OVER {fr} END AS demand_rolling_std_{n}m")
    return "WITH " + MONTHLY_SQL + """,
series AS (SELECT product_code, warehouse, period, CAST(sum(demand) AS BIGINT) AS demand FROM monthly GROUP BY ALL),
span AS (SELECT product_code, warehouse, min(period) AS lo, max(period) AS hi FROM series GROUP BY ALL),
grid AS (SELECT product_code, warehouse, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM span),
dense AS (SELECT g.product_code, g.warehouse, g.period, CAST(coalesce(s.demand, 0) AS BIGINT) AS demand
          FROM grid g LEFT JOIN series s USING (product_code, warehouse, period))
SELECT product_code, warehouse, period, demand,
""" + lags + ",\n" + ",\n".join(rolls) + "\nFROM dense"


GAP_FILLED_FEATURES_SQL = _gap_filled_sql()


def training_rows(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows the tree model trains on: smooth and erratic, before the train
    cutoff, outside the excluded categories, short-term features present."""
    rows = common.model_rows(spark, data_dir, cfg)
    rows = prepare.before(rows, cfg.train_cutoff)
    required = ["demand_lag1", "demand_lag2", "demand_lag3",
                "demand_rolling_mean_3m", "demand_rolling_std_3m"]
    return rows.dropna(subset=required).select(
        "product_code", "warehouse", "product_category", "period", "demand", "demand_type")


TRAINING_ROWS_SQL = "WITH " + FEATURES_SQL + """
SELECT product_code, warehouse, product_category, period, demand, demand_type FROM features
WHERE demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019'
  AND period < DATE '2016-01-01'
  AND demand_lag1 IS NOT NULL AND demand_lag2 IS NOT NULL AND demand_lag3 IS NOT NULL
  AND demand_rolling_mean_3m IS NOT NULL AND demand_rolling_std_3m IS NOT NULL"""


def split_summary(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """First month, last month and row count of the train, validation and test splits."""
    m = common.monthly(spark, data_dir, cfg, reuse=False)
    return m.groupBy(prepare.split_label("period", cfg).alias("split")).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("rows"))


SPLIT_SUMMARY_SQL = "WITH " + MONTHLY_SQL + """
SELECT CASE WHEN period < DATE '2016-01-01' THEN 'train' WHEN period >= DATE '2016-07-01' THEN 'test'
            ELSE 'valid' END AS split,
       min(period) AS first_period, max(period) AS last_period, count(*) AS rows
FROM monthly GROUP BY 1"""


def fold_rows(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly rows tagged with each validation fold that contains them."""
    m = common.monthly(spark, data_dir, cfg, reuse=False)
    return prepare.assign_folds(m, common.folds(spark, data_dir))


FOLD_ROWS_SQL = "WITH " + MONTHLY_SQL + """
SELECT m.*, f.fold_start AS fold FROM monthly m JOIN backtest_folds f
  ON m.period BETWEEN f.fold_start AND f.fold_end"""


def latest_feature_rows(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each series' most recent feature row (ties: greatest category)."""
    f = common.features(spark, data_dir, cfg)
    return latest_rows(f, cfg).select(
        "product_code", "warehouse", "product_category", "period", "demand", "demand_type", "demand_lag1")


def latest_rows(df: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The row with the latest (period, product_category) per series, as a
    ``max_by`` aggregate: partial per task, one small row per series shuffled."""
    cols = [c for c in df.columns if c not in cfg.series_keys]
    order = F.struct("period", "product_category")
    picked = df.groupBy(*cfg.series_keys).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return picked.select(*cfg.series_keys, "_r.*")


LATEST_FEATURE_ROWS_SQL = "WITH " + FEATURES_SQL + """
SELECT product_code, warehouse, product_category, period, demand, demand_type, demand_lag1 FROM features
QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY period DESC, product_category DESC) = 1"""


def lumpy_policy(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                 base: DataFrame | None = None) -> DataFrame:
    rows = common.monthly(spark, data_dir, cfg, base=base)
    m = common.by_series(rows, cfg)
    return policy.inventory_policy(prepare.series_months(m, cfg),
                                   segment.classify_series(m, cfg, span_from=rows), cfg)


def publish_lumpy_policy(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Safety stock and reorder point of every lumpy series from its training
    months; published as ``lumpy_policy``."""
    return artifacts.publish(lumpy_policy(spark, data_dir, cfg), published_path(spark, data_dir, "lumpy_policy"), "lumpy_policy")


LUMPY_POLICY_CTE = SEGMENTS_SQL + """,
pol AS (
  SELECT product_code, warehouse, avg(CAST(demand AS DOUBLE)) AS mean_demand,
         coalesce(stddev_samp(CAST(demand AS DOUBLE)), 0.0) AS sigma
  FROM segments_series
  WHERE period < DATE '2016-01-01'
    AND (product_code, warehouse) IN (SELECT (product_code, warehouse) FROM segments WHERE demand_type = 'lumpy')
  GROUP BY ALL),
lumpy_policy AS (
  SELECT product_code, warehouse, mean_demand, sigma, 2.33 * sigma * sqrt(1.0) AS safety_stock,
         mean_demand * 1.0 + 2.33 * sigma * sqrt(1.0) AS reorder_point
  FROM pol)"""

LUMPY_POLICY_SQL = "WITH " + LUMPY_POLICY_CTE + "\nSELECT * FROM lumpy_policy"


def policy_summary(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series count and distribution of safety stock and reorder point."""
    pol = cut_lineage(lumpy_policy(spark, data_dir, cfg))
    return policy.distribution_summary(pol, ["safety_stock", "reorder_point"])


POLICY_SUMMARY_SQL = "WITH " + LUMPY_POLICY_CTE + """
SELECT m AS measure, count(v) AS series, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT 'safety_stock' AS m, safety_stock AS v FROM lumpy_policy
      UNION ALL SELECT 'reorder_point', reorder_point FROM lumpy_policy)
GROUP BY m"""


def croston_forecasts(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                      cutoff=None, gap_aware: bool = False, base: DataFrame | None = None) -> DataFrame:
    rows = common.monthly(spark, data_dir, cfg, base=base)
    m = common.by_series(rows, cfg)
    hist = croston.croston_history(prepare.series_months(m, cfg), segment.classify_series(m, cfg, span_from=rows),
                                   cutoff or cfg.test_cutoff, cfg)
    return croston.croston_sba(hist, cfg, gap_aware=gap_aware)


def publish_croston_forecasts(spark: SparkSession, data_dir: str,
                              cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston-SBA flat forecast of every intermittent series from history before
    the test cutoff; published as ``croston_forecasts``."""
    return artifacts.publish(croston_forecasts(spark, data_dir, cfg),
                             published_path(spark, data_dir, "croston_forecasts"), "croston_forecasts")


def croston_gap_aware(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston-SBA counting the real months between demands."""
    return croston_forecasts(spark, data_dir, cfg, gap_aware=True)


def croston_cte(cutoff: str = "2016-07-01", gap_aware: bool = False) -> str:
    """Recursive CTEs of the Croston-SBA grid search (DuckDB), ending in a
    ``croston`` CTE of (product_code, warehouse, alpha, forecast)."""
    q = ("CAST(date_diff('month', lag(period) OVER (PARTITION BY product_code, warehouse ORDER BY period), period) AS DOUBLE)"
         if gap_aware else "1.0")
    return SEGMENTS_SQL + f""",
hist AS (
  SELECT product_code, warehouse, period, CAST(demand AS DOUBLE) AS y,
         row_number() OVER (PARTITION BY product_code, warehouse ORDER BY period) AS i,
         count(*) OVER (PARTITION BY product_code, warehouse) AS n,
         coalesce({q}, 1.0) AS q
  FROM segments_series
  WHERE period < DATE '{cutoff}'
    AND (product_code, warehouse) IN (SELECT (product_code, warehouse) FROM segments WHERE demand_type = 'intermittent')
),
alphas AS (SELECT CAST(a AS DOUBLE) / 20.0 AS alpha FROM range(0, 21) t(a)),
rec AS (
  SELECT h.product_code, h.warehouse, a.alpha, h.i, h.n, h.y AS z, h.q AS p, 0.0::DOUBLE AS err, 0.0::DOUBLE AS span
  FROM hist h, alphas a WHERE h.i = 1 AND h.n >= 2
  UNION ALL
  SELECT r.product_code, r.warehouse, r.alpha, h.i, r.n,
         r.z + r.alpha * (h.y - r.z),
         r.p + r.alpha * (h.q - r.p),
         r.err + abs(h.y - (1.0 - r.alpha / 2.0) * r.z / r.p) + (h.q - 1.0) * ((1.0 - r.alpha / 2.0) * r.z / r.p),
         r.span + h.q
  FROM rec r JOIN hist h ON h.product_code = r.product_code AND h.warehouse = r.warehouse AND h.i = r.i + 1
),
fin AS (
  SELECT product_code, warehouse, alpha, round(err / span, 6) AS score, (1.0 - alpha / 2.0) * z / p AS forecast
  FROM rec WHERE i = n
),
croston AS (
  SELECT product_code, warehouse, alpha, forecast FROM fin
  QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY score, alpha) = 1
)"""


def croston_sql(cutoff: str = "2016-07-01", gap_aware: bool = False) -> str:
    return "WITH RECURSIVE " + croston_cte(cutoff, gap_aware) + "\nSELECT * FROM croston"


CROSTON_FORECASTS_SQL = croston_sql()
CROSTON_GAP_AWARE_SQL = croston_sql(gap_aware=True)


def policy_service_level(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the lumpy stock policy, set from training months, would have served
    the held-out months: per warehouse and overall ('all'), the policy series,
    their series-months in the test window (every calendar month from the test
    cutoff to the last month of the data, months without demand included),
    the months whose demand exceeded the reorder point, and that share.

    A service factor of 2.33 aims at about 1% of months short under a normal
    demand model; lumpy demand usually does worse, which is what this shows."""
    base = common.monthly(spark, data_dir, cfg)
    pol = lumpy_policy(spark, data_dir, cfg, base=base)
    series = prepare.on_or_after(prepare.series_months(base, cfg), cfg.test_cutoff)
    last = base.agg(F.max("period")).scalar()
    window_months = (F.floor(F.months_between(last, F.lit(cfg.test_cutoff))) + 1).cast("bigint")
    short = series.join(pol.select(*cfg.series_keys, "reorder_point"), list(cfg.series_keys)) \
        .filter(F.col("demand") > F.col("reorder_point")) \
        .groupBy(*cfg.series_keys).agg(F.count(F.lit(1)).alias("short_months"))
    per_series = pol.select(*cfg.series_keys).join(short, list(cfg.series_keys), "left") \
        .fillna(0, subset=["short_months"])
    agg = per_series.groupingSets([["warehouse"], []], "warehouse").agg(
        F.count(F.lit(1)).alias("series"), F.sum("short_months").alias("short_months"),
        F.grouping("warehouse").alias("_pooled"))
    return agg.select(
        F.when(F.col("_pooled") == 1, F.lit("all")).otherwise(F.col("warehouse")).alias("warehouse"),
        "series", (F.col("series") * window_months).alias("series_months"),
        F.col("short_months").cast("bigint").alias("short_months"),
        F.try_divide(F.col("short_months").cast("double"),
                     (F.col("series") * window_months).cast("double")).alias("short_share"))


POLICY_SERVICE_LEVEL_SQL = "WITH " + LUMPY_POLICY_CTE + """,
span AS (SELECT date_diff('month', DATE '2016-07-01', max(period)) + 1 AS window_months FROM monthly),
short AS (
  SELECT s.product_code, s.warehouse, count(*) AS short_months
  FROM segments_series s JOIN lumpy_policy p USING (product_code, warehouse)
  WHERE s.period >= DATE '2016-07-01' AND s.demand > p.reorder_point GROUP BY ALL),
per AS (SELECT p.product_code, p.warehouse, coalesce(sh.short_months, 0) AS short_months
        FROM lumpy_policy p LEFT JOIN short sh USING (product_code, warehouse))
SELECT warehouse, count(*) AS series, count(*) * window_months AS series_months,
       CAST(sum(short_months) AS BIGINT) AS short_months,
       sum(short_months) / (count(*) * window_months) AS short_share
FROM per, span GROUP BY warehouse, window_months
UNION ALL
SELECT 'all', count(*), count(*) * window_months, CAST(sum(short_months) AS BIGINT),
       sum(short_months) / (count(*) * window_months)
FROM per, span GROUP BY window_months"""

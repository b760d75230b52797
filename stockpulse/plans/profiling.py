"""Profiling jobs over order lines: data quality, distributions, Pareto,
trends and seasonality. Profiled lines are order lines without cancellations;
undated and zero lines stay and repeated lines all count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import prepare, profile
from stockpulse.plans import common
from stockpulse.plans.common import MONTHLY_SQL, PROFILED_LINES_SQL

CODE_COLUMNS = ["product_code", "warehouse", "product_category"]


def cleaning_summary(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw, cancelled and kept line counts, with undated and zero kept lines."""
    return profile.cleaning_summary(common.orders(spark, data_dir))


CLEANING_SUMMARY_SQL = """
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE contains(order_demand, '(')) AS cancelled_rows,
       count(*) FILTER (WHERE NOT contains(order_demand, '(')) AS kept_rows,
       count(*) FILTER (WHERE NOT contains(order_demand, '(') AND order_date IS NULL) AS undated_rows,
       count(*) FILTER (WHERE NOT contains(order_demand, '(') AND TRY_CAST(trim(order_demand) AS BIGINT) = 0) AS zero_rows
FROM order_lines"""


def null_counts(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing values per order-line column, with a total."""
    return profile.null_counts(common.profiled(spark, data_dir, cfg), prepare.ORDER_COLUMNS)


NULL_COUNTS_SQL = "WITH " + PROFILED_LINES_SQL + """,
c AS (SELECT count(*) FILTER (WHERE product_code IS NULL) AS product_code,
             count(*) FILTER (WHERE warehouse IS NULL) AS warehouse,
             count(*) FILTER (WHERE product_category IS NULL) AS product_category,
             count(*) FILTER (WHERE order_date IS NULL) AS order_date,
             count(*) FILTER (WHERE order_demand IS NULL) AS order_demand FROM profiled)
SELECT 'product_code' AS column_name, product_code AS nulls FROM c UNION ALL
SELECT 'warehouse', warehouse FROM c UNION ALL
SELECT 'product_category', product_category FROM c UNION ALL
SELECT 'order_date', order_date FROM c UNION ALL
SELECT 'order_demand', order_demand FROM c UNION ALL
SELECT 'total', product_code + warehouse + product_category + order_date + order_demand FROM c"""


def malformed_codes(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product and category codes lacking their expected prefix (filler values)."""
    return profile.malformed_codes(common.profiled(spark, data_dir, cfg),
                                   {"product_code": "Product", "product_category": "Category"})


MALFORMED_CODES_SQL = "WITH " + PROFILED_LINES_SQL + """
SELECT DISTINCT 'product_code' AS column_name, product_code AS value FROM profiled WHERE NOT contains(product_code, 'Product')
UNION
SELECT DISTINCT 'product_category', product_category FROM profiled WHERE NOT contains(product_category, 'Category')"""


def series_keys(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct product-warehouse series among profiled lines."""
    return common.profiled(spark, data_dir, cfg).select(*cfg.series_keys).distinct()


SERIES_KEYS_SQL = "WITH " + PROFILED_LINES_SQL + "\nSELECT DISTINCT product_code, warehouse FROM profiled"


def column_cardinalities(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact distinct products, warehouses and categories."""
    return profile.cardinalities(common.profiled(spark, data_dir, cfg), CODE_COLUMNS)


COLUMN_CARDINALITIES_SQL = "WITH " + PROFILED_LINES_SQL + """
SELECT 'product_code' AS column_name, count(DISTINCT product_code) AS distinct_values FROM profiled UNION ALL
SELECT 'warehouse', count(DISTINCT warehouse) FROM profiled UNION ALL
SELECT 'product_category', count(DISTINCT product_category) FROM profiled"""


def approx_column_cardinalities(spark: SparkSession, data_dir: str,
                                cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sketch-based distinct counts for very large histories."""
    return profile.cardinalities(common.profiled(spark, data_dir, cfg), CODE_COLUMNS, approx=True)


def missing_date_breakdown(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undated and total profiled lines per warehouse."""
    return profile.missing_date_breakdown(common.profiled(spark, data_dir, cfg), "warehouse")


MISSING_DATE_BREAKDOWN_SQL = "WITH " + PROFILED_LINES_SQL + """
SELECT warehouse, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS undated_rows,
       count(*) FILTER (WHERE order_date IS NULL) / count(*) AS undated_share
FROM profiled GROUP BY warehouse"""


def product_date_coverage(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last order day per product and the days between."""
    return profile.date_coverage(common.profiled(spark, data_dir, cfg), "product_code")


PRODUCT_DATE_COVERAGE_SQL = "WITH " + PROFILED_LINES_SQL + """
SELECT product_code, min(order_day) AS first_date, max(order_day) AS last_date,
       CAST(date_diff('day', min(order_day), max(order_day)) AS INTEGER) AS days
FROM profiled WHERE order_day IS NOT NULL GROUP BY product_code"""


def single_day_products(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every profiled line of products whose dated lines all share one day."""
    lines = profile.single_day_orders(common.profiled(spark, data_dir, cfg))
    return lines.select("product_code", "warehouse", "product_category",
                        F.col("order_day").alias("order_date"), "quantity")


SINGLE_DAY_PRODUCTS_SQL = "WITH " + PROFILED_LINES_SQL + """,
one_day AS (SELECT product_code FROM profiled WHERE order_day IS NOT NULL GROUP BY product_code
            HAVING min(order_day) = max(order_day))
SELECT product_code, warehouse, product_category, order_day AS order_date, quantity
FROM profiled WHERE product_code IN (SELECT product_code FROM one_day)"""


def describe_line_demand(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count, mean, std, min, quartiles and max of line quantities."""
    return profile.describe(common.profiled(spark, data_dir, cfg), "quantity")


DESCRIBE_LINE_DEMAND_SQL = "WITH " + PROFILED_LINES_SQL + """
SELECT count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std, min(quantity) AS min,
       quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
       quantile_cont(quantity, 0.75) AS p75, max(quantity) AS max
FROM profiled"""


def _totals(spark, data_dir, cfg):
    return profile.product_totals(common.profiled(spark, data_dir, cfg))


def product_totals(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total quantity per product over profiled lines, undated included."""
    return _totals(spark, data_dir, cfg)


TOTALS_CTE = PROFILED_LINES_SQL + """,
totals AS (SELECT product_code, CAST(sum(quantity) AS BIGINT) AS total FROM profiled GROUP BY product_code)"""

PRODUCT_TOTALS_SQL = "WITH " + TOTALS_CTE + "\nSELECT * FROM totals"


def demand_skewness(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sample-adjusted skewness of product totals, raw and after log1p."""
    return profile.skewness_summary(_totals(spark, data_dir, cfg))


DEMAND_SKEWNESS_SQL = "WITH " + TOTALS_CTE + """
SELECT count(*) AS products, skewness(CAST(total AS DOUBLE)) AS skew_raw,
       skewness(ln(1 + CAST(total AS DOUBLE))) AS skew_log1p FROM totals"""


def demand_histogram(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Equal-width histogram of product totals."""
    return profile.equal_width_histogram(_totals(spark, data_dir, cfg), "total", cfg.histogram_bins, "products")


DEMAND_HISTOGRAM_SQL = "WITH " + TOTALS_CTE + """,
b AS (SELECT CAST(min(total) AS DOUBLE) AS lo, CAST(max(total) AS DOUBLE) AS hi FROM totals),
binned AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((total - lo) / ((hi - lo) / 100.0)) + 1, 100) END AS INTEGER) AS bin,
                  lo, hi FROM totals, b)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 100.0) AS lower, lo + bin * ((hi - lo) / 100.0) AS upper, count(*) AS products
FROM binned GROUP BY bin, lo, hi"""


def cumulative_demand(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running total and share of demand, smallest product first."""
    return profile.cumulative_demand(_totals(spark, data_dir, cfg))


CUMULATIVE_DEMAND_SQL = "WITH " + TOTALS_CTE + """
SELECT product_code, row_number() OVER w AS position, total,
       CAST(sum(total) OVER w AS BIGINT) AS running_total,
       sum(total) OVER w / sum(total) OVER () AS running_share
FROM totals WINDOW w AS (ORDER BY total, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def pareto_products(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which products together make up the head share of demand."""
    return profile.pareto(_totals(spark, data_dir, cfg), cfg.pareto_share)


PARETO_PRODUCTS_SQL = "WITH " + TOTALS_CTE + """,
r AS (SELECT product_code, row_number() OVER w AS position, total,
             total / sum(total) OVER () AS share,
             sum(total) OVER w / sum(total) OVER () AS running_share
      FROM totals WINDOW w AS (ORDER BY total DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, running_share <= 0.8 AS in_head FROM r"""


def pareto_by_warehouse(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pareto head per warehouse: stocking decisions are made per warehouse,
    and a product's weight differs between them."""
    lines = common.profiled(spark, data_dir, cfg)
    totals = lines.groupBy("warehouse", "product_code").agg(F.sum("quantity").alias("total"))
    return profile.pareto(totals, cfg.pareto_share, "warehouse")


PARETO_BY_WAREHOUSE_SQL = "WITH " + PROFILED_LINES_SQL + """,
wt AS (SELECT warehouse, product_code, CAST(sum(quantity) AS BIGINT) AS total FROM profiled GROUP BY ALL),
r AS (SELECT warehouse, product_code, row_number() OVER w AS position, total,
             total / sum(total) OVER (PARTITION BY warehouse) AS share,
             sum(total) OVER w / sum(total) OVER (PARTITION BY warehouse) AS running_share
      FROM wt WINDOW w AS (PARTITION BY warehouse ORDER BY total DESC, product_code
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, running_share <= 0.8 AS in_head FROM r"""


def warehouse_line_stats(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Line-quantity statistics per warehouse."""
    return profile.group_stats(common.profiled(spark, data_dir, cfg), "warehouse")


def category_line_stats(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Line-quantity statistics per product category."""
    return profile.group_stats(common.profiled(spark, data_dir, cfg), "product_category")


def _line_stats_sql(by: str) -> str:
    return "WITH " + PROFILED_LINES_SQL + f"""
SELECT {by}, count(quantity) AS lines, avg(quantity) AS mean, CAST(median(quantity) AS DOUBLE) AS median,
       stddev_samp(quantity) AS std, min(quantity) AS min, max(quantity) AS max
FROM profiled GROUP BY {by}"""


WAREHOUSE_LINE_STATS_SQL = _line_stats_sql("warehouse")
CATEGORY_LINE_STATS_SQL = _line_stats_sql("product_category")


def monthly_demand_trend(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly quantity per warehouse plus an 'all' row per month."""
    return profile.monthly_trend(common.profiled(spark, data_dir, cfg), "warehouse")


MONTHLY_DEMAND_TREND_SQL = "WITH " + PROFILED_LINES_SQL + """,
d AS (SELECT warehouse, CAST(date_trunc('month', order_day) AS DATE) AS period, quantity FROM profiled WHERE order_day IS NOT NULL)
SELECT warehouse, period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS demand FROM d GROUP BY warehouse, period
UNION ALL
SELECT 'all', period, CAST(year(period) AS INTEGER), CAST(month(period) AS INTEGER), CAST(sum(quantity) AS BIGINT)
FROM d GROUP BY period"""


def seasonality_profile(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean monthly demand per category and calendar month."""
    return profile.seasonality(common.profiled(spark, data_dir, cfg), "product_category")


SEASONALITY_CTE = PROFILED_LINES_SQL + """,
cm AS (SELECT product_category, CAST(date_trunc('month', order_day) AS DATE) AS period, sum(quantity) AS demand
       FROM profiled WHERE order_day IS NOT NULL GROUP BY ALL),
season AS (SELECT product_category, CAST(month(period) AS INTEGER) AS month, count(*) AS years,
                  avg(CAST(demand AS DOUBLE)) AS mean_demand FROM cm GROUP BY ALL)"""

SEASONALITY_PROFILE_SQL = "WITH " + SEASONALITY_CTE + "\nSELECT * FROM season"


def top_seasonal_categories(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The categories with the largest sum of seasonal monthly means."""
    season = profile.seasonality(common.profiled(spark, data_dir, cfg), "product_category")
    return profile.top_seasonal(season, "product_category", cfg.top_categories)


TOP_SEASONAL_CATEGORIES_SQL = "WITH " + SEASONALITY_CTE + """
SELECT product_category, sum(mean_demand) AS seasonal_sum,
       CAST(row_number() OVER (ORDER BY sum(mean_demand) DESC, product_category) AS INTEGER) AS rank
FROM season GROUP BY product_category ORDER BY rank LIMIT 5"""


def category_scale_profile(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scale and skew of training-period monthly demand per category."""
    m = prepare.before(common.monthly(spark, data_dir, cfg), cfg.train_cutoff)
    return profile.category_scale_profile(m)


CATEGORY_SCALE_PROFILE_SQL = "WITH " + MONTHLY_SQL + """,
t AS (SELECT * FROM monthly WHERE period < DATE '2016-01-01')
SELECT product_category, count(*) AS rows, count(*) / (SELECT count(*) FROM t) AS row_share,
       CAST(median(demand) AS DOUBLE) AS median, quantile_cont(demand, 0.99) AS p99, max(demand) AS max,
       quantile_cont(demand, 0.99) / CAST(median(demand) AS DOUBLE) AS p99_over_median,
       skewness(CAST(demand AS DOUBLE)) AS skewness
FROM t GROUP BY product_category"""


def approx_category_quantiles(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sketch-based p50, p90 and p99 of monthly demand per category."""
    m = common.monthly(spark, data_dir, cfg, reuse=False)
    return profile.approx_quantiles(m, "product_category", "demand", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def order_history_report(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where undated lines sit, how each group's demand moves over months and seasons,
    and how its order quantities spread."""
    return profile.order_history(common.profiled(spark, data_dir, cfg), cfg.report_bins, cfg.excluded_categories)


def _order_history_sql() -> str:
    parts = [f"""SELECT 'undated' AS profile, '{level}' AS level, {c} AS name, 0 AS bucket, CAST(count(*) AS DOUBLE) AS value
FROM profiled WHERE order_date IS NULL GROUP BY {c}""" for level, c in (("category", "product_category"), ("product", "product_code"))]
    parts.append("""SELECT 'trend', 'category', product_category, CAST(year(order_day) * 100 + month(order_day) AS INTEGER), CAST(sum(quantity) AS DOUBLE)
FROM profiled WHERE order_day IS NOT NULL GROUP BY ALL""")
    for level, c, where in (("all", "'all'", ""), ("warehouse", "warehouse", ""), ("category", "product_category", "AND product_category <> 'Category_019'")):
        parts.append(f"""SELECT 'season', '{level}', name, CAST(m AS INTEGER), avg(CAST(s AS DOUBLE)) FROM (
  SELECT {c} AS name, year(order_day) AS y, month(order_day) AS m, sum(quantity) AS s FROM profiled WHERE order_day IS NOT NULL {where} GROUP BY ALL)
GROUP BY name, m""")
    for level, c in (("warehouse", "warehouse"), ("category", "product_category")):
        for name, x in (("histogram", "CAST(quantity AS DOUBLE)"), ("log_histogram", "CASE WHEN quantity >= 0 THEN ln(1.0::DOUBLE + quantity) END")):
            parts.append(f"""SELECT '{name}', '{level}', g, CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor(80 * (x - lo) / (hi - lo)) AS INTEGER) + 1, 80) END AS b, CAST(count(*) AS DOUBLE)
FROM (SELECT *, min(x) OVER (PARTITION BY g) AS lo, max(x) OVER (PARTITION BY g) AS hi FROM (SELECT {c} AS g, {x} AS x FROM profiled) WHERE x IS NOT NULL)
GROUP BY g, b""")
    return "WITH " + PROFILED_LINES_SQL + "\n" + "\nUNION ALL\n".join(parts)


ORDER_HISTORY_SQL = _order_history_sql()

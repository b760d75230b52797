"""Profiling jobs against DuckDB SQL, plus the approximate variants against
their exact counterparts within the stated error."""

import pytest
from pyspark.sql import functions as F

from comparison import assert_matches_sql
from stockpulse.plans import demand, profiling

CASES = [
    (profiling.cleaning_summary, profiling.CLEANING_SUMMARY_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.malformed_codes, profiling.MALFORMED_CODES_SQL),
    (profiling.series_keys, profiling.SERIES_KEYS_SQL),
    (profiling.column_cardinalities, profiling.COLUMN_CARDINALITIES_SQL),
    (profiling.missing_date_breakdown, profiling.MISSING_DATE_BREAKDOWN_SQL),
    (profiling.product_date_coverage, profiling.PRODUCT_DATE_COVERAGE_SQL),
    (profiling.single_day_products, profiling.SINGLE_DAY_PRODUCTS_SQL),
    (profiling.describe_line_demand, profiling.DESCRIBE_LINE_DEMAND_SQL),
    (profiling.product_totals, profiling.PRODUCT_TOTALS_SQL),
    (profiling.demand_skewness, profiling.DEMAND_SKEWNESS_SQL),
    (profiling.demand_histogram, profiling.DEMAND_HISTOGRAM_SQL),
    (profiling.cumulative_demand, profiling.CUMULATIVE_DEMAND_SQL),
    (profiling.pareto_products, profiling.PARETO_PRODUCTS_SQL),
    (profiling.pareto_by_warehouse, profiling.PARETO_BY_WAREHOUSE_SQL),
    (profiling.warehouse_line_stats, profiling.WAREHOUSE_LINE_STATS_SQL),
    (profiling.category_line_stats, profiling.CATEGORY_LINE_STATS_SQL),
    (profiling.monthly_demand_trend, profiling.MONTHLY_DEMAND_TREND_SQL),
    (profiling.seasonality_profile, profiling.SEASONALITY_PROFILE_SQL),
    (profiling.top_seasonal_categories, profiling.TOP_SEASONAL_CATEGORIES_SQL),
    (profiling.category_scale_profile, profiling.CATEGORY_SCALE_PROFILE_SQL),
    (profiling.order_history_report, profiling.ORDER_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_approx_cardinalities_close_to_exact(spark, odd_dir):
    approx = {r[0]: r[1] for r in profiling.approx_column_cardinalities(spark, odd_dir).collect()}
    exact = {r[0]: r[1] for r in profiling.column_cardinalities(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = profiling.approx_category_quantiles(spark, odd_dir).collect()
    m = demand.build_monthly_demand(spark, odd_dir)
    for row in got:
        values = sorted(r[0] for r in m.filter(F.col("product_category") == row["product_category"])
                        .select("demand").collect())
        n = len(values)
        assert row["rows"] == n
        slack = max(1, 0.01 * n)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            assert v in values
            # any position holding v must be within the slack of q * n
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - slack <= target <= hi + slack, (name, v, lo, hi, target)
        assert row["p50"] <= row["p90"] <= row["p99"]

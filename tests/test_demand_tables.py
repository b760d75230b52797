"""Demand tables, segments, features, policy and Croston against DuckDB SQL."""

import pytest

from comparison import assert_matches_sql
from stockpulse.plans import demand

CASES = [
    (demand.build_monthly_demand, demand.MONTHLY_DEMAND_SQL),
    (demand.classify_demand_series, demand.SERIES_SEGMENTS_SQL),
    (demand.classify_series_as_of, demand.SEGMENTS_AS_OF_SQL),
    (demand.segment_leak_check, demand.SEGMENT_LEAK_CHECK_SQL),
    (demand.segment_mix, demand.SEGMENT_MIX_SQL),
    (demand.warehouse_segment_mix, demand.WAREHOUSE_SEGMENT_MIX_SQL),
    (demand.category_segment_profile, demand.CATEGORY_SEGMENT_PROFILE_SQL),
    (demand.build_feature_table, demand.FEATURE_TABLE_SQL),
    (demand.gap_filled_features, demand.GAP_FILLED_FEATURES_SQL),
    (demand.training_rows, demand.TRAINING_ROWS_SQL),
    (demand.split_summary, demand.SPLIT_SUMMARY_SQL),
    (demand.fold_rows, demand.FOLD_ROWS_SQL),
    (demand.latest_feature_rows, demand.LATEST_FEATURE_ROWS_SQL),
    (demand.publish_lumpy_policy, demand.LUMPY_POLICY_SQL),
    (demand.policy_summary, demand.POLICY_SUMMARY_SQL),
    (demand.publish_croston_forecasts, demand.CROSTON_FORECASTS_SQL),
    (demand.croston_gap_aware, demand.CROSTON_GAP_AWARE_SQL),
    (demand.policy_service_level, demand.POLICY_SERVICE_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[7:8] + CASES[13:17],
                         ids=[c[0].__name__ for c in CASES[:4] + CASES[7:8] + CASES[13:17]])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)

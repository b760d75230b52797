"""Prediction-log monitors against DuckDB SQL, on clean and odd rows."""

import pytest

from comparison import assert_matches_sql
from stockpulse.plans import monitoring

CASES = [
    (monitoring.monitor_monthly_mae, monitoring.MONITOR_MONTHLY_MAE_SQL),
    (monitoring.monitor_segment_monthly_mae, monitoring.MONITOR_SEGMENT_MONTHLY_MAE_SQL),
    (monitoring.monitor_input_drift, monitoring.MONITOR_INPUT_DRIFT_SQL),
    (monitoring.prediction_count, monitoring.PREDICTION_COUNT_SQL),
    (monitoring.recent_predictions, monitoring.RECENT_PREDICTIONS_SQL),
    (monitoring.log_segment_metrics, monitoring.LOG_SEGMENT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)

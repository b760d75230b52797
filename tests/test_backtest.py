"""Baseline and Croston backtests against DuckDB SQL, plus metric laws."""

import pytest

from comparison import assert_matches_sql
from stockpulse.plans import backtest

CASES = [
    (backtest.baseline_forecasts, backtest.BASELINE_FORECASTS_SQL),
    (backtest.baseline_backtest, backtest.BASELINE_BACKTEST_SQL),
    (backtest.baseline_fold_summary, backtest.BASELINE_FOLD_SUMMARY_SQL),
    (backtest.croston_backtest, backtest.CROSTON_BACKTEST_SQL),
    (backtest.croston_holdout, backtest.CROSTON_HOLDOUT_SQL),
    (backtest.croston_improvement, backtest.CROSTON_IMPROVEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[1:], ids=[c[0].__name__ for c in CASES[1:]])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_metric_laws(spark, odd_dir):
    for r in backtest.baseline_backtest(spark, odd_dir).collect():
        assert r["rmse"] + 1e-9 >= r["mae"] >= abs(r["bias"]) - 1e-9
        assert r["rows"] > 0

"""Jobs that look ahead and the model jobs, with few boosting rounds: their rules do not
depend on the quality of the fit."""

import dataclasses
import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_matches_sql
from stockpulse.config import DEFAULT_CONFIG
from stockpulse.operators import features
from stockpulse.plans import common, demand, modeling, monitoring, outlook, serving
from stockpulse.sources import models as store
from stockpulse.sources.tables import published_path

CFG = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=3, max_rounds=6, patience=2, tuning_trials=2, tuning_rounds=2, horizons=2)


def _add_months(period, n):
    at = period.year * 12 + period.month - 1 + n
    return period.replace(year=at // 12, month=at % 12 + 1)


def test_horizon_features_know_only_earlier_months(spark, small_dir):
    typed = common.typed_monthly(spark, small_dir, CFG)
    rows = typed.collect()
    for horizon in (1, 4):
        found = features.horizon_features(typed, horizon, CFG).collect()
        assert len(found) == len(rows)
        series = {}
        for r in sorted(rows, key=lambda r: (r.period, r.product_category)):
            series.setdefault((r.product_code, r.warehouse), []).append(r)
        for r in found:
            known = [o.demand for o in series[r.product_code, r.warehouse] if o.period <= _add_months(r.period, -horizon)]
            assert r.demand_lag1 == (known[-1] if known else None)
            assert r.demand_lag6 == (known[-6] if len(known) >= 6 else None)
            mean = sum(known[-3:]) / 3 if len(known) >= 3 else None
            assert r.demand_rolling_mean_3m == (pytest.approx(mean) if mean is not None else None)


def test_next_month_ignores_lines_of_that_month(spark, small_dir, monkeypatch):
    model, _ = modeling.stage_model(spark, small_dir, CFG)
    monkeypatch.setattr(modeling, "published_model", lambda *_: model)
    lines = common.orders(spark, small_dir)
    target = outlook.first_open_month(lines, CFG)
    more = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extra = lines.withColumn("order_date", F.lit(f"{target.year}/{target.month}/2"))
    lines.unionByName(extra).write.parquet(f"{more}/order_lines.parquet")
    first = sorted(map(tuple, outlook.forecast_next_month(spark, small_dir, CFG).collect()))
    assert first == sorted(map(tuple, outlook.forecast_next_month(spark, more, CFG).collect()))
    assert first and all(r[2] == target and math.isfinite(r[-1]) and r[-1] > -1 for r in first)
    known = demand.build_monthly_demand(spark, small_dir, CFG).filter(F.col("period") < F.lit(target)).filter("product_category <> 'Category_019'")
    newest = {(r.product_code, r.warehouse): r.demand for r in demand.latest_rows(known, CFG).collect()}
    assert all(r[4] == newest[r[0], r[1]] for r in first)


def test_excluded_category_has_its_own_forecasts(spark, small_dir):
    rows = outlook.forecast_excluded_category(spark, small_dir, CFG).collect()
    assert rows and all(math.isfinite(r.forecast) and r.forecast >= 0 and r.period >= CFG.test_cutoff for r in rows)


def test_accuracy_by_horizon(spark, small_dir):
    rows = outlook.forecast_accuracy_by_horizon(spark, small_dir, CFG).collect()
    assert [r.horizon for r in rows] == [1, 2] and len({r["rows"] for r in rows}) == 1
    assert all(r.rmse >= r.mae >= abs(r.bias) for r in rows)


def test_monthly_retraining_starts_from_the_frozen_model(spark, small_dir):
    rows = sorted(outlook.monthly_retraining_backtest(spark, small_dir, CFG).collect())
    assert rows[0].period == CFG.test_cutoff and rows[0].frozen_mae == rows[0].refitted_mae
    assert sum(r["rows"] for r in rows) == modeling.retrain_forecast_model(spark, small_dir, CFG).first().test_rows


def test_retraining_runs_only_beyond_the_limit(spark, small_dir):
    published = modeling.published_model_path(spark, small_dir)
    before = store.published_version(published)
    calm = outlook.retrain_on_drift(spark, small_dir, dataclasses.replace(CFG, max_mae=1e12)).first()
    assert calm.triggered is False and calm.promoted is None and store.published_version(published) == before
    failing = outlook.retrain_on_drift(spark, small_dir, dataclasses.replace(CFG, max_mae=0.0)).first()
    assert failing.triggered is True and failing.promoted is False and store.published_version(published) == before


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_live_predictions_are_settled_once(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches_sql(monitoring.settle_live_predictions(spark, data_dir), data_dir, monitoring.SETTLED_PREDICTIONS_SQL)
    monitoring.settle_live_predictions(spark, data_dir)
    assert spark.read.parquet(published_path(spark, data_dir, "settled_predictions")).count() == n > 0
    months = {r.date for r in spark.read.parquet(published_path(spark, data_dir, "settled_monthly_mae")).collect()}
    assert months > {r.date for r in monitoring.monitor_monthly_mae(spark, data_dir).collect()}


def test_a_corrected_report_reaches_the_log_and_the_error(spark):
    # A made-up prediction, whose month is reported with 10 at first and with 40 later.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = (dt.datetime(2017, 1, 12), "P", "W", "smooth", 12.0)
    spark.createDataFrame([("a", *live)], "id string, timestamp timestamp_ntz, product_code string, warehouse string, demand_type string, forecast double").selectExpr(
        "*", *[f"CAST(NULL AS DOUBLE) AS {c}" for c in ("mean_demand", "safety_stock", "reorder_point", "actual", "demand_lag1")]).write.parquet(f"{out}/prediction_log.parquet")
    stored = []
    for day, demanded in ((1, 10), (5, 40), (5, 40)):
        reports = [("P", "W", dt.date(2017, 1, 1), demanded, dt.datetime(2017, 2, day))]
        spark.createDataFrame(reports, "product_code string, warehouse string, period date, demand long, reported_at timestamp_ntz").write.mode("append").parquet(f"{out}/monthly_actuals.parquet")
        assert [r.actual for r in monitoring.settle_live_predictions(spark, out).collect()] == [demanded]
        assert [r.actual for r in monitoring.settled_predictions(spark, out).collect()] == [demanded]
        assert [r.mae for r in spark.read.parquet(published_path(spark, out, "settled_monthly_mae")).collect()] == [abs(demanded - 12)]
        stored.append(spark.read.parquet(published_path(spark, out, "settled_predictions")).count())
    assert stored == [1, 2, 2]


def test_replenishment_covers_every_route(spark, small_dir):
    plan = {(r.product_code, r.warehouse): r for r in serving.replenishment_plan(spark, small_dir, CFG).collect()}
    routes = serving.current_routes(spark, small_dir, CFG).collect()
    replayed = {}
    for r in serving.backfill_log_as_of(spark, small_dir, CFG).collect():
        replayed.setdefault((r.product_code, r.warehouse), []).append(r.forecast - r.actual)
    assert len(plan) == len(routes)
    for route in routes:
        row = plan[route.product_code, route.warehouse]
        if route.demand_type == "lumpy":
            assert (row.expected_demand, row.safety_stock, row.reorder_point) == (route.mean_demand, route.safety_stock, route.reorder_point)
            continue
        errors = replayed.get((route.product_code, route.warehouse))
        if errors is None:
            assert row.safety_stock is None and row.reorder_point is None
            continue
        mean = sum(errors) / len(errors)
        sigma = math.sqrt(sum((e - mean) ** 2 for e in errors) / (len(errors) - 1)) if len(errors) > 1 else 0.0
        assert row.safety_stock == pytest.approx(2.33 * sigma)
        assert row.reorder_point == pytest.approx(route.forecast + 2.33 * sigma)


def test_model_jobs_agree_with_the_forecasts(spark, small_dir):
    fitted = modeling.fit_global_model(spark, small_dir, CFG)
    assert fitted.count() == demand.training_rows(spark, small_dir, CFG).count()
    model, _ = modeling.validation_model(spark, small_dir, CFG)
    rows = modeling.validation_rows(spark, small_dir, CFG)
    error = [r.forecast - r.demand for r in modeling.gbm.predict(model, rows.filter(F.col("period") >= F.lit(CFG.test_cutoff))).collect()]
    holdout = {r.segment: r for r in modeling.model_holdout(spark, small_dir, CFG).collect()}
    assert holdout["all"]["rows"] == len(error) and holdout["all"].mae == pytest.approx(sum(map(abs, error)) / len(error))
    folds = [r for r in modeling.model_backtest(spark, small_dir, CFG).collect() if r.segment == "all"]
    assert len(folds) == 3 and all(r.rmse >= r.mae for r in folds)
    gain = {r.segment: r for r in modeling.method_improvement(spark, small_dir, CFG).collect()}
    assert gain["all"].improvement == pytest.approx(1 - gain["all"].model_mae / gain["all"].baseline_mae)
    top = modeling.feature_importance(spark, small_dir, CFG).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, CFG.top_features + 1))


def test_search_and_early_stopping(spark, small_dir):
    curve = modeling.select_boosting_rounds(spark, small_dir, CFG).collect()
    best = [r for r in curve if r.best]
    assert len(best) == 1 and best[0].rmse_log == min(r.rmse_log for r in curve)
    trials = modeling.tune_forecast_model(spark, small_dir, CFG).collect()
    assert [r.trial for r in trials] == [1, 2] and all(r.rounds == 2 and r.folds == 3 for r in trials)
    compared = modeling.compare_tuned_model(spark, small_dir, CFG).collect()
    assert sorted((r.model, r.fold) for r in compared) == sorted((m, r.fold) for m in ("default", "tuned") for r in compared if r.model == "tuned")
    gate = modeling.deployment_gate(spark, small_dir, CFG).first()
    assert gate.passed == (gate.mae <= gate.threshold)


def test_search_runs_at_the_early_stopped_round_count(spark, small_dir):
    assert DEFAULT_CONFIG.tuning_trials == 50 and DEFAULT_CONFIG.tuning_rounds is None
    cfg = dataclasses.replace(CFG, tuning_rounds=None)
    best = modeling.select_boosting_rounds(spark, small_dir, cfg).where("best").first()["round"]
    assert [r.rounds for r in modeling.tune_forecast_model(spark, small_dir, cfg).collect()] == [best] * 2

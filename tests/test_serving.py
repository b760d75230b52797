"""Routing, request scoring, unroutable requests and log replay."""

import dataclasses
import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_matches_sql
from stockpulse.config import DEFAULT_CONFIG
from stockpulse.operators import features, model as gbm, prepare, scoring
from stockpulse.plans import common, modeling, serving
from stockpulse.session import STORAGE_ROOT_CONF
from stockpulse.sources import prediction_log

FEW_ROUNDS = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=3)


def test_unroutable_matches_duckdb_sql(spark, small_dir):
    assert_matches_sql(serving.unroutable_requests(spark, small_dir), small_dir,
                       serving.UNROUTABLE_REQUESTS_SQL)


def test_unroutable_matches_duckdb_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(serving.unroutable_requests(spark, odd_dir), odd_dir,
                       serving.UNROUTABLE_REQUESTS_SQL)


def test_combined_actuals_match_duckdb_sql(spark, odd_dir):
    assert_matches_sql(serving.combine_test_actuals(spark, odd_dir), odd_dir,
                       serving.COMBINE_TEST_ACTUALS_SQL)


def test_route_priority(spark):
    policy = spark.createDataFrame(
        [("P1", "W", 5.0, 1.0, 6.0)], "product_code string, warehouse string, mean_demand double, "
        "safety_stock double, reorder_point double")
    croston = spark.createDataFrame([("P1", "W", 7.0), ("P2", "W", 200.0)],
                                    "product_code string, warehouse string, forecast double")
    model = spark.createDataFrame(
        [("P1", "W", "smooth", 9.0), ("P2", "W", "erratic", 9.0), ("P3", "W", "smooth", 3.5),
         ("p3", "W", "smooth", 4.0)],
        "product_code string, warehouse string, demand_type string, forecast double")
    got = {(r.product_code, r.warehouse): r for r in scoring.route_table(policy, croston, model).collect()}
    assert got[("P1", "W")].demand_type == "lumpy" and got[("P1", "W")].forecast is None
    assert got[("P1", "W")].reorder_point == 6.0
    assert got[("P2", "W")].demand_type == "intermittent" and got[("P2", "W")].forecast == 200.0
    assert got[("P2", "W")].safety_stock is None
    assert got[("P3", "W")].forecast == 3.5 and got[("p3", "W")].forecast == 4.0
    assert len(got) == 4


def test_request_validation_and_dedup(spark):
    # Made-up requests: a retry with a later time, blank and null keys, padded code.
    t0 = dt.datetime(2017, 1, 10, 8, 0, 0)
    reqs = spark.createDataFrame([
        ("r1", "P1", "W", t0), ("r1", "P1", "W", t0 + dt.timedelta(seconds=20)),
        ("r2", "", "W", t0), ("r3", "P1", None, t0), ("r4", " P1", "W", t0), ("r5", "P9", "W", t0),
    ], "request_id string, product_code string, warehouse string, requested_at timestamp_ntz")
    routes = spark.createDataFrame([("P1", "W", "smooth", 10.0, None, None, None)],
                                   "product_code string, warehouse string, demand_type string, forecast double, "
                                   "mean_demand double, safety_stock double, reorder_point double")
    distinct = scoring.distinct_requests(reqs)
    answered = scoring.answer_requests(distinct, routes).collect()
    assert [(r.request_id, r.requested_at) for r in answered] == [("r1", t0)]
    bad = {r.request_id: r.reason for r in scoring.unroutable(distinct, routes).collect()}
    assert bad == {"r2": "invalid", "r3": "invalid", "r4": "unknown", "r5": "unknown"}


def test_scoring_partitions_requests_and_logs_once(spark, small_dir):
    answered = serving.score_requests(spark, small_dir)
    ids = [r.request_id for r in answered.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    unroutable = serving.unroutable_requests(spark, small_dir).select("request_id")
    all_ids = spark.read.parquet(f"{small_dir}/forecast_requests.parquet").select("request_id").distinct()
    assert answered.select("request_id").unionByName(unroutable).count() == all_ids.count()
    assert answered.join(unroutable, "request_id").count() == 0
    path = serving.prediction_log_path(spark, small_dir)
    before = prediction_log.read_log(spark, path).count()
    assert before >= len(ids)
    serving.score_requests(spark, small_dir)
    assert prediction_log.read_log(spark, path).count() == before
    for r in answered.collect():
        if r.demand_type == "lumpy":
            assert r.forecast is None and r.reorder_point >= r.safety_stock >= 0
        else:
            assert r.forecast is not None and r.mean_demand is None


def _copy_tables(data_dir, *names):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        shutil.copy(f"{data_dir}/{name}.parquet", out)
    os.chmod(f"{out}/order_lines.parquet", 0o644)
    return out


def test_further_requests_open_no_order_file(spark, small_dir):
    """The order file becomes unreadable between two batches; its listing stays the same."""
    data = _copy_tables(small_dir, "order_lines", "forecast_requests")
    first = serving.score_requests(spark, data, FEW_ROUNDS).count()
    file = f"{data}/order_lines.parquet"
    size, time = os.path.getsize(file), os.stat(file).st_mtime_ns
    with open(file, "r+b") as out:
        out.write(bytes(size))
    os.utime(file, ns=(time, time))
    spark.catalog.clearCache()
    with pytest.raises(Exception):
        common.orders(spark, data).count()
    assert serving.score_requests(spark, data, FEW_ROUNDS).count() == first > 0


def test_a_failed_gate_is_not_repeated(spark, small_dir, monkeypatch):
    data = _copy_tables(small_dir, "order_lines", "forecast_requests")
    strict = dataclasses.replace(FEW_ROUNDS, max_mae=0.0)
    first = serving.score_requests(spark, data, strict).count()

    def used(*args, **kwargs):
        raise AssertionError("a model was fitted or scored")

    monkeypatch.setattr(gbm, "fit_model", used)
    monkeypatch.setattr(gbm, "predict", used)
    assert serving.score_requests(spark, data, strict).count() == first > 0
    assert modeling.published_model(spark, data, strict) is None


def test_backfill_is_idempotent_and_uses_final_forecast(spark, small_dir):
    records = serving.backfill_prediction_log(spark, small_dir)
    n = records.count()
    assert n > 0
    assert records.select("id").distinct().count() == n
    per_series = records.groupBy("product_code", "warehouse").agg(
        F.countDistinct(F.coalesce("forecast", F.lit(-1.0))).alias("k"))
    assert per_series.filter("k > 1").count() == 0
    path = serving.prediction_log_path(spark, small_dir)
    total = prediction_log.read_log(spark, path).count()
    serving.backfill_prediction_log(spark, small_dir)
    assert prediction_log.read_log(spark, path).count() == total
    actuals = serving.combine_test_actuals(spark, small_dir).count()
    assert n <= actuals


def test_backfill_as_of_keeps_rows_and_ids(spark, small_dir):
    a = serving.backfill_prediction_log(spark, small_dir)
    b = serving.backfill_log_as_of(spark, small_dir)
    assert sorted(r.id for r in a.select("id").collect()) == sorted(r.id for r in b.select("id").collect())
    intermittent = b.filter(F.col("demand_type") == "intermittent").join(
        a.select("id", F.col("forecast").alias("f0")), "id")
    assert intermittent.filter(F.col("forecast") != F.col("f0")).count() == 0


def test_first_requests_sum_the_order_lines_once(spark, small_dir, monkeypatch):
    sums, monthly_demand = [], prepare.monthly_demand
    monkeypatch.setattr(prepare, "monthly_demand", lambda *a: sums.append(1) or monthly_demand(*a))
    old_root = spark.conf.get(STORAGE_ROOT_CONF)
    spark.conf.set(STORAGE_ROOT_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        assert serving.score_requests(spark, small_dir, dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=2)).count()
    finally:
        spark.conf.set(STORAGE_ROOT_CONF, old_root)
    assert len(sums) == 1


def test_replay_computes_the_feature_rows_once(spark, small_dir, monkeypatch):
    tables, feature_table = [], features.feature_table
    monkeypatch.setattr(features, "feature_table", lambda rows, *a: tables.append(rows) or feature_table(rows, *a))
    old_root = spark.conf.get(STORAGE_ROOT_CONF)
    spark.conf.set(STORAGE_ROOT_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        assert serving.backfill_prediction_log(spark, small_dir, dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=2)).count()
    finally:
        spark.conf.set(STORAGE_ROOT_CONF, old_root)
    assert len(tables) == 1
    # Series that the model never sees don't go through the windows.
    assert {r[0] for r in tables[0].select("demand_type").distinct().collect()} <= {"smooth", "erratic"}

"""Model invariants. A 10-round budget keeps fits quick; the properties do
not depend on the number of rounds."""

import dataclasses
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG
from stockpulse.operators import boosting, model as gbm, prepare
from stockpulse.plans import modeling
from stockpulse.session import STORAGE_ROOT_CONF
from stockpulse.sources import models as store

CFG = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=10)


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return modeling.validation_rows(spark, small_dir, CFG)


@pytest.fixture(scope="module")
def fitted(spark, rows):
    train = prepare.before(rows, CFG.train_cutoff).dropna(subset=modeling.SHORT_TERM)
    return gbm.fit_model(train, CFG)


def test_forecasts_finite_for_rows_with_null_features(fitted, rows):
    scored = gbm.predict(fitted, rows.filter(F.col("demand_lag12").isNull() | F.col("demand_lag1").isNull()))
    values = [r.forecast for r in scored.select("forecast").collect()]
    assert values
    assert all(math.isfinite(v) and v > -1 for v in values)


def test_save_and_load_give_identical_forecasts(fitted, rows):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    store.save_model(fitted, path)
    again = store.load_model(path)
    a = sorted((r.product_code, r.warehouse, str(r.period), r.forecast) for r in gbm.predict(fitted, rows).collect())
    b = sorted((r.product_code, r.warehouse, str(r.period), r.forecast) for r in gbm.predict(again, rows).collect())
    assert a == b


def test_importances_are_shares(spark, fitted):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    store.save_model(fitted, path)
    imp = [r.importance for r in gbm.gain_importance(fitted, path, spark, CFG).collect()]
    assert len(imp) == len(CFG.feature_columns)
    assert all(v >= 0 for v in imp)
    assert sum(imp) == pytest.approx(1.0)


def test_same_seed_same_model(spark, rows, fitted):
    train = prepare.before(rows, CFG.train_cutoff).dropna(subset=modeling.SHORT_TERM)
    again = gbm.fit_model(train, CFG)
    a = [r.prediction for r in fitted.transform(train).orderBy("product_code", "warehouse", "period",
                                                                 "product_category").collect()]
    b = [r.prediction for r in again.transform(train).orderBy("product_code", "warehouse", "period",
                                                                "product_category").collect()]
    assert a == b


def test_failed_gate_leaves_published_model(spark, small_dir):
    old_root = spark.conf.get(STORAGE_ROOT_CONF)
    spark.conf.set(STORAGE_ROOT_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        strict = dataclasses.replace(CFG, max_mae=0.0)
        out = modeling.retrain_forecast_model(spark, small_dir, strict).first()
        assert out.passed is False
        assert store.load_published(modeling.published_model_path(spark, small_dir)) is None
        ok = modeling.retrain_forecast_model(spark, small_dir, CFG).first()
        assert ok.passed is True and ok.mae <= CFG.max_mae
        published = store.load_published(modeling.published_model_path(spark, small_dir))
        uid = published.stages[-1].uid
        other = dataclasses.replace(CFG, max_mae=0.0, boosting_rounds=5)
        assert modeling.retrain_forecast_model(spark, small_dir, other).first().passed is False
        assert store.load_published(modeling.published_model_path(spark, small_dir)).stages[-1].uid == uid
    finally:
        spark.conf.set(STORAGE_ROOT_CONF, old_root)


def test_first_trees_are_the_shorter_fit(fitted, rows):
    train = prepare.before(rows, CFG.train_cutoff).dropna(subset=modeling.SHORT_TERM)
    forecasts = lambda model: sorted((str(r.asDict()), r.forecast) for r in gbm.predict(model, rows.limit(300)).drop("prediction").collect())
    short = gbm.first_rounds(fitted, 4)
    assert gbm.rounds_of(short) == 4 and gbm.rounds_of(fitted) == 10 and gbm.first_rounds(fitted, 10) is fitted
    assert forecasts(short) == forecasts(gbm.fit_model(train, CFG, 4))


def test_fits_share_training_vectors(fitted, rows):
    train = modeling.rows_to_train(rows, CFG.train_cutoff)
    vectors = gbm.training_vectors(train, CFG)
    assert vectors.count() == train.count()
    assert vectors.rdd.getNumPartitions() == 1  # few rows: one task for each level of a tree
    forecasts = lambda model: sorted((str(r.asDict()), r.forecast) for r in gbm.predict(model, rows.limit(300)).drop("prediction").collect())
    assert forecasts(gbm.fit_model(vectors, CFG)) == forecasts(fitted)


def test_trees_on_bin_numbers_are_spark_ml_trees(spark, rows, fitted):
    train = modeling.rows_to_train(rows, CFG.train_cutoff)
    vectors = gbm.training_vectors(train, CFG)
    binned = gbm.fit_model(vectors.repartition(3), dataclasses.replace(CFG, binned_fit_rows=0))
    ours, theirs = gbm.booster(binned), gbm.booster(fitted)
    assert ours.uid.startswith("boosted_trees") and [t.numNodes for t in ours.trees] == [t.numNodes for t in theirs.trees]
    assert ours.treeWeights == theirs.treeWeights
    forecasts = lambda model: [r.prediction for r in model.transform(vectors).collect()]
    assert forecasts(ours) == pytest.approx(forecasts(theirs), abs=1e-5)
    assert list(ours.featureImportances) == pytest.approx(list(theirs.featureImportances), abs=1e-3)


def test_large_fit_needs_no_layout(rows, monkeypatch):
    train = modeling.rows_to_train(rows, CFG.train_cutoff).localCheckpoint()
    cfg = dataclasses.replace(CFG, binned_fit_rows=0)
    monkeypatch.setattr(boosting, "BORDER_ROWS", 300)
    laid_out = gbm.fit_model(gbm.training_vectors(train, cfg), cfg, 3)
    laid, layout = [], gbm.training_layout
    monkeypatch.setattr(gbm, "training_layout", lambda *a: laid.append(1) or layout(*a))
    trees = lambda model: gbm.booster(model).toDebugString.split("\n", 1)[1]
    assert {trees(gbm.fit_model(train.repartition(n), cfg, 3)) for n in (2, 5)} == {trees(laid_out)}
    assert not laid


def test_longer_fit_goes_on_from_a_shorter_one(spark, rows, monkeypatch):
    vectors = gbm.training_vectors(modeling.rows_to_train(rows, CFG.train_cutoff), CFG)
    cfg = dataclasses.replace(CFG, binned_fit_rows=0)
    short, whole = gbm.fit_model(vectors, cfg, 3), gbm.fit_model(vectors, cfg, 6)
    grown, grow = [], boosting.grow_tree
    monkeypatch.setattr(boosting, "grow_tree", lambda rows, how, number, *a: grown.append(number) or grow(rows, how, number, *a))
    longer = gbm.fit_model(vectors, cfg, 6, short)
    assert grown == [3, 4, 5] and gbm.rounds_of(longer) == 6
    forecasts = lambda model: [r.prediction for r in gbm.booster(model).transform(vectors).collect()]
    assert forecasts(longer) == pytest.approx(forecasts(whole), abs=1e-5)


def test_trees_on_bin_numbers_try_some_rows_and_features(spark, rows):
    vectors = gbm.training_vectors(modeling.rows_to_train(rows, CFG.train_cutoff), CFG)
    cfg = dataclasses.replace(CFG, binned_fit_rows=0)
    fit = lambda **p: [r.prediction for r in gbm.fit_trees(vectors, cfg, 3, **p).transform(vectors).collect()]
    some = {"featureSubsetStrategy": "0.5000", "subsamplingRate": 0.7}
    assert fit(**some) == fit(**some) != fit()


def test_comparison_prepares_its_rows_once(spark, small_dir, monkeypatch):
    made, prepare_vectors = [], gbm.training_vectors
    monkeypatch.setattr(gbm, "training_vectors", lambda *a: made.append(1) or prepare_vectors(*a))
    cfg = dataclasses.replace(CFG, boosting_rounds=3, max_rounds=4, patience=2, seed=7)
    out = modeling.compare_tuned_model(spark, small_dir, cfg, trials=2, rounds=2).collect()
    assert {r.model for r in out} == {"default", "tuned"} and len(made) == 1


def test_patience_rule():
    curve = [5, 4, 3, 3.5, 3.2, 3.1, 3.3]
    assert gbm.pick_rounds(curve, 2) == (3, 5)
    assert gbm.pick_rounds(curve, 10) == (3, 7)
    assert gbm.pick_rounds([1, 1, 1], 1) == (1, 2)


def test_fit_does_not_depend_on_input_partitioning(spark, data_root):
    """Split finding samples rows once there are more than about 10,000; the
    fixed training layout keeps the model independent of upstream partitions."""
    import os
    cfg = dataclasses.replace(CFG, boosting_rounds=3)
    rows = modeling.validation_rows(spark, os.path.join(data_root, "sf0.1"), cfg)
    train = prepare.before(rows, cfg.train_cutoff).dropna(subset=modeling.SHORT_TERM)
    assert train.count() > 10000
    a = gbm.fit_model(train.repartition(3), cfg)
    b = gbm.fit_model(train.repartition(7), cfg)
    probe = train.limit(500)
    pa = sorted(r.prediction for r in a.transform(probe).collect())
    pb = sorted(r.prediction for r in b.transform(probe).collect())
    assert pa == pb

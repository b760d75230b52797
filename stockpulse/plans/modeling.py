"""Jobs around the global boosted-tree model: fitting, early stopping,
tuning, importance, backtests, retraining with a deployment gate, and
publishing the model's forecasts.

Two fits exist per input: the *validation* model, trained before the train
cutoff and scored on the validation folds and the test period, and the
*production* model, trained on everything before the test cutoff, staged,
gated on the test period and promoted to the published location only when
it passes. Fits are stored under a fingerprint of their inputs and
parameters, so the jobs that share a fit train it once.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import evaluate, model as gbm, prepare
from stockpulse.plans import common
from stockpulse.plans.demand import latest_rows
from stockpulse.sources import models as store
from stockpulse.sources.tables import path_exists, published_path, publish_table, table_version
from stockpulse.session import cut_lineage

SHORT_TERM = ["demand_lag1", "demand_lag2", "demand_lag3", "demand_rolling_mean_3m", "demand_rolling_std_3m"]
KEY_COLUMNS = ["product_code", "warehouse", "product_category", "period"]


def input_version(spark: SparkSession, data_dir: str) -> str:
    """Names the state of the order files on which fits, gates and routes depend."""
    return table_version(spark, data_dir, common.ORDER_LINES)


def rows_to_train(rows: DataFrame, cutoff) -> DataFrame:
    return prepare.before(rows, cutoff).dropna(subset=SHORT_TERM)


def stored_fit(spark, data_dir, name, train, cfg, rounds=None, begun: PipelineModel | None = None,
               **params) -> tuple[PipelineModel, str]:
    """``begun`` is a shorter fit of the same rows and parameters, which may save its rounds."""
    rounds = rounds or cfg.boosting_rounds
    fp = store.fingerprint(name, input_version(spark, data_dir), cfg, rounds, params)
    path = store.model_path(spark, data_dir, f"{name}-{fp}")
    model = store.try_load(path)
    if model is None:
        model = gbm.fit_model(train, cfg, rounds, begun, **params)
        store.save_model(model, path)
    return model, path


def validation_rows(spark, data_dir, cfg, base: DataFrame | None = None) -> DataFrame:
    """Smooth and erratic feature rows outside the excluded categories,
    classified on all history."""
    return common.model_rows(spark, data_dir, cfg, base=base)


def validation_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                     rows: DataFrame | None = None):
    rows = rows if rows is not None else validation_rows(spark, data_dir, cfg)
    return stored_fit(spark, data_dir, "validation", rows_to_train(rows, cfg.train_cutoff), cfg)


def fit_global_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit (and save) the model on the training rows; return their fitted forecasts."""
    rows = cut_lineage(validation_rows(spark, data_dir, cfg))
    model, _ = validation_model(spark, data_dir, cfg, rows)
    return gbm.predict(model, rows_to_train(rows, cfg.train_cutoff)).select(*KEY_COLUMNS, "demand", "forecast")


def feature_importance(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The top features by share of total split gain."""
    model, path = validation_model(spark, data_dir, cfg)
    imp = gbm.gain_importance(model, path, spark, cfg)
    top = imp.orderBy(F.desc("importance"), F.asc("feature")).limit(cfg.top_features)
    # At most top_features rows reach this window.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def _fold_rows(spark, data_dir, cfg, rows) -> DataFrame:
    return prepare.assign_folds(rows, common.folds(spark, data_dir))


def _first_fold_rows(spark, data_dir, rows) -> DataFrame:
    first = common.folds(spark, data_dir).orderBy("fold_start").limit(1)
    # One fold row: a fixed-size broadcast.
    return rows.join(F.broadcast(first), F.col("period").between(F.col("fold_start"), F.col("fold_end")))


def model_backtest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fixed-origin validation: fit once before the train cutoff, score every fold."""
    rows = cut_lineage(validation_rows(spark, data_dir, cfg))
    model, _ = validation_model(spark, data_dir, cfg, rows)
    scored = gbm.predict(model, _fold_rows(spark, data_dir, cfg, rows)).withColumnRenamed("demand", "actual")
    m = evaluate.segment_metrics(evaluate.scoreable(scored), ["fold"])
    return m.select(F.lit("model").alias("method"), "fold", "segment", "rows", "rmse", "mae", "bias")


def model_holdout(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The validated model, not refitted, on the whole test period."""
    rows = cut_lineage(validation_rows(spark, data_dir, cfg))
    model, _ = validation_model(spark, data_dir, cfg, rows)
    test = prepare.on_or_after(rows, cfg.test_cutoff)
    scored = gbm.predict(model, test).withColumnRenamed("demand", "actual")
    return evaluate.segment_metrics(evaluate.scoreable(scored), [])


def method_improvement(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model against the 3-month-mean baseline on identical validation rows."""
    rows = cut_lineage(validation_rows(spark, data_dir, cfg))
    model, _ = validation_model(spark, data_dir, cfg, rows)
    fold_rows = _fold_rows(spark, data_dir, cfg, rows).filter(
        F.col("demand_rolling_mean_3m").isNotNull() & (F.col("demand") > 0))
    scored = gbm.predict(model, fold_rows)
    d = F.col("demand").cast("double")
    agg = scored.groupingSets([["demand_type"], []], "demand_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("demand_rolling_mean_3m") - d)).alias("baseline_mae"),
        F.avg(F.abs(F.col("forecast") - d)).alias("model_mae"),
        F.grouping("demand_type").alias("_pooled"))
    return agg.select(
        F.when(F.col("_pooled") == 1, F.lit("all")).otherwise(F.col("demand_type")).alias("segment"),
        "rows", "baseline_mae", "model_mae",
        evaluate.relative_gain(F.col("baseline_mae"), F.col("model_mae")).alias("improvement"))


def _early_stopped(spark, data_dir, cfg, rows: DataFrame, vectors: DataFrame | None = None) -> tuple[list[float], int]:
    """Validation curve of the default parameters on the first fold, and its best round."""
    train = vectors if vectors is not None else rows_to_train(rows, cfg.train_cutoff)
    curve, model = gbm.select_rounds(
        lambda r, begun: stored_fit(spark, data_dir, "validation", train, cfg, r, begun)[0],
        _first_fold_rows(spark, data_dir, rows), cfg)
    return curve, gbm.rounds_of(model)


def select_boosting_rounds(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validation error per boosting round on the first fold, with the best round."""
    curve, best = _early_stopped(spark, data_dir, cfg, cut_lineage(validation_rows(spark, data_dir, cfg)))
    data = [(i + 1, float(v), i + 1 == best) for i, v in enumerate(curve)]
    return spark.createDataFrame(data, "round int, rmse_log double, best boolean")


def _fold_rmse(model, folds_rows) -> DataFrame:
    scored = gbm.predict(model, folds_rows)
    e = F.col("forecast") - F.col("demand")
    return scored.filter(F.col("demand") > 0).groupBy("fold").agg(F.sqrt(F.avg(e * e)).alias("rmse"))


def tune_forecast_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                        trials: int | None = None, rounds: int | None = None,
                        rows: DataFrame | None = None, vectors: DataFrame | None = None) -> DataFrame:
    """Seeded random search at a fixed round count, by default the early-stopped
    one of the default parameters; each trial's mean per-fold RMSE in demand units on the validation folds.

    Trials are independent Spark jobs, submitted from a few driver threads at
    once (as Spark ML's own ``parallelism`` setting does), so small fits share
    the cluster instead of queueing. All read the same training vectors; pass ``rows`` and
    ``vectors`` if they are there already."""
    rows = rows if rows is not None else cut_lineage(validation_rows(spark, data_dir, cfg))
    vectors = vectors if vectors is not None else gbm.training_vectors(rows_to_train(rows, cfg.train_cutoff), cfg)
    fold_rows = cut_lineage(_fold_rows(spark, data_dir, cfg, rows))
    rounds = rounds or cfg.tuning_rounds or _early_stopped(spark, data_dir, cfg, rows, vectors)[1]

    def run(trial: tuple[int, dict]) -> tuple:
        i, params = trial
        model, _ = stored_fit(spark, data_dir, "trial", vectors, cfg, rounds, **dict(params))
        per_fold = _fold_rmse(model, fold_rows).agg(F.avg("rmse"), F.count(F.lit(1))).first()
        return (i, float(params["stepSize"]), int(params["maxDepth"]), int(params["minInstancesPerNode"]),
                float(params["featureSubsetStrategy"]), float(params["subsamplingRate"]), int(rounds),
                int(per_fold[1]), per_fold[0])

    trials_list = list(enumerate(gbm.random_param_maps(trials or cfg.tuning_trials, cfg.seed), start=1))
    with ThreadPoolExecutor(max_workers=gbm.fits_at_once(vectors, cfg)) as pool:
        results = list(pool.map(run, trials_list))
    schema = ("trial int, step_size double, max_depth int, min_instances_per_node int, "
              "feature_fraction double, subsampling_rate double, rounds int, folds int, rmse_mean double")
    return spark.createDataFrame(results, schema)


def compare_tuned_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                        trials: int | None = None, rounds: int | None = None) -> DataFrame:
    """Early-stop the best trial's parameters and set the fold metrics of that model
    beside the default model's. The stopped model consists of the first trees of the
    longest fit, so nothing is fitted after the search for its length."""
    rows = cut_lineage(validation_rows(spark, data_dir, cfg))
    vectors = gbm.training_vectors(rows_to_train(rows, cfg.train_cutoff), cfg)
    best = tune_forecast_model(spark, data_dir, cfg, trials, rounds, rows, vectors).orderBy("rmse_mean", "trial").first()
    params = {"stepSize": best["step_size"], "maxDepth": best["max_depth"],
              "minInstancesPerNode": best["min_instances_per_node"],
              "featureSubsetStrategy": f"{best['feature_fraction']:.4f}",
              "subsamplingRate": best["subsampling_rate"]}
    # Smaller steps need more rounds in proportion; a fit that is long enough at once isn't repeated.
    expected = math.ceil(1.5 * best["rounds"] * cfg.step_size / best["step_size"]) + cfg.patience
    _, tuned = gbm.select_rounds(
        lambda r, begun: stored_fit(spark, data_dir, "tuned", vectors, cfg, r, begun, **dict(params))[0],
        _first_fold_rows(spark, data_dir, rows), cfg, start_rounds=expected)
    default, _ = stored_fit(spark, data_dir, "validation", vectors, cfg)
    fold_rows = _fold_rows(spark, data_dir, cfg, rows)
    out = []
    for name, model, r in (("default", default, cfg.boosting_rounds), ("tuned", tuned, gbm.rounds_of(tuned))):
        scored = gbm.predict(model, fold_rows).withColumnRenamed("demand", "actual")
        m = evaluate.segment_metrics(evaluate.scoreable(scored), ["fold"]).filter(F.col("segment") == "all")
        out.append(m.select(F.lit(name).alias("model"), F.lit(r).alias("rounds"), "fold", "rows", "rmse", "mae", "bias"))
    return out[0].unionByName(out[1])


# --- Production model: retrain, gate, publish ------------------------------

def production_rows(spark, data_dir, cfg, base: DataFrame | None = None) -> DataFrame:
    """Smooth and erratic feature rows with the excluded categories removed
    before classifying, as the retraining job sees them.

    Jobs that need them more than once materialise them and pass them on as ``rows``."""
    return common.model_rows(spark, data_dir, cfg, exclude_first=True, base=base)


def stage_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                rows: DataFrame | None = None):
    """Fit on every pre-test row and save to the staging area."""
    rows = rows if rows is not None else production_rows(spark, data_dir, cfg)
    return stored_fit(spark, data_dir, "staged", rows_to_train(rows, cfg.test_cutoff), cfg)


def published_model_path(spark: SparkSession, data_dir: str) -> str:
    return store.model_path(spark, data_dir, "published")


def deployment_gate(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged model's MAE on smooth and erratic test rows against the limit;
    the model is promoted only when it passes."""
    rows = cut_lineage(production_rows(spark, data_dir, cfg))
    model, path = stage_model(spark, data_dir, cfg, rows)
    scored = gbm.predict(model, prepare.on_or_after(rows, cfg.test_cutoff))
    gate = evaluate.quality_gate(scored.filter(F.col("demand") > 0), cfg.max_mae, actual="demand")
    row = gate.first()
    if row["passed"]:
        store.promote(path, published_model_path(spark, data_dir))
    return spark.createDataFrame([tuple(row)], gate.schema)


def _gate_result(spark: SparkSession, data_dir: str, cfg: DemandConfig) -> str:
    """Where the result of retraining on the order files of this moment lies."""
    return published_path(spark, data_dir, f"gates/{store.fingerprint(input_version(spark, data_dir), cfg)}")


def retrain_forecast_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                           base: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Monthly retraining: clean, classify, build features, fit, stage, gate on
    the test period and promote only a passing model. Safe to rerun: the fit
    is deterministic and promotion overwrites with the same model. The result is kept for each
    version of the order files."""
    rows = rows if rows is not None else cut_lineage(production_rows(spark, data_dir, cfg, base))
    model, path = stage_model(spark, data_dir, cfg, rows)
    train_rows = rows_to_train(rows, cfg.test_cutoff).count()
    scored = gbm.predict(model, prepare.on_or_after(rows, cfg.test_cutoff))
    gate = evaluate.quality_gate(scored, cfg.max_mae, actual="demand").first()
    if gate["passed"]:
        store.promote(path, published_model_path(spark, data_dir))
    schema = "training_rows bigint, test_rows bigint, mae double, threshold double, passed boolean"
    result = spark.createDataFrame([(train_rows, gate["rows"], gate["mae"], gate["threshold"], gate["passed"])], schema)
    return publish_table(result, _gate_result(spark, data_dir, cfg))


def needs_training(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> bool:
    """Whether no model is published and none has failed the gate on the same order files."""
    return (store.published_version(published_model_path(spark, data_dir)) is None
            and not path_exists(spark, f"{_gate_result(spark, data_dir, cfg)}/_SUCCESS"))


def published_model(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                    base: DataFrame | None = None, rows: DataFrame | None = None) -> PipelineModel | None:
    """The published model, running the retraining job first if none exists yet.

    Pass the monthly demand as ``base`` and the production rows as ``rows`` if they are there already."""
    if needs_training(spark, data_dir, cfg):
        retrain_forecast_model(spark, data_dir, cfg, base, rows)
    return store.load_published(published_model_path(spark, data_dir))


def model_forecasts(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG,
                    model: PipelineModel | None = None, base: DataFrame | None = None,
                    rows: DataFrame | None = None) -> DataFrame:
    """Each smooth or erratic series' latest test-period row scored by the
    published model. The forecast estimates that row's month. No rows while no
    model has passed the gate; the other routes do not depend on it."""
    if rows is None:
        rows = production_rows(spark, data_dir, cfg, common.monthly(spark, data_dir, cfg, base=base))
        rows = cut_lineage(rows) if needs_training(spark, data_dir, cfg) else rows
    model = model or published_model(spark, data_dir, cfg, base, rows)
    test = prepare.on_or_after(rows, cfg.test_cutoff)
    latest = latest_rows(test, cfg)
    scored = gbm.predict(model, latest) if model else latest.limit(0).withColumn("forecast", F.lit(None).cast("double"))
    return scored.select(*cfg.series_keys, "period", "demand_type", "forecast")


def publish_model_forecasts(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score and publish the model forecast table (``model_forecasts``)."""
    return publish_table(model_forecasts(spark, data_dir, cfg), published_path(spark, data_dir, "model_forecasts"))

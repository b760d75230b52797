"""The global boosted-tree model for smooth and erratic series.

One ``GBTRegressor`` over all series, squared loss on ln(1 + demand). Spark's
trees reject missing values, and lag and window features are never negative,
so a ``SQLTransformer`` stage inside the saved pipeline maps nulls to -1: the
sentinel travels with the model and scoring needs no extra step.
"""

from __future__ import annotations

import math
import random

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators import boosting
from stockpulse.session import cut_lineage

NULL_SENTINEL = -1.0
VECTOR_COL = "model_features"


def _filled(name: str) -> str:
    return f"{name}__filled"


def input_stages(cfg: DemandConfig = DEFAULT_CONFIG) -> list:
    """The stages that turn feature columns into the trees' input vector."""
    cols = cfg.feature_columns
    fill = ", ".join(f"coalesce(CAST({c} AS DOUBLE), {NULL_SENTINEL}) AS {_filled(c)}" for c in cols)
    return [
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        VectorAssembler(inputCols=[_filled(c) for c in cols], outputCol=VECTOR_COL),
    ]


def regressor(cfg: DemandConfig = DEFAULT_CONFIG, rounds: int | None = None, **params) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=VECTOR_COL, labelCol="label", predictionCol="prediction",
        maxIter=rounds or cfg.boosting_rounds, seed=cfg.seed,
        maxDepth=params.pop("maxDepth", cfg.max_depth),
        minInstancesPerNode=params.pop("minInstancesPerNode", cfg.min_instances_per_node),
        stepSize=params.pop("stepSize", cfg.step_size),
        lossType="squared",
        **params,
    )


def fit_trees(vectors: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG, rounds: int | None = None,
              begun: GBTRegressionModel | None = None, **params) -> GBTRegressionModel:
    """Both ways of fitting grow the same trees, except where feature bins come from another sample
    of the rows. On few rows Spark ML's own is faster, on many the one that keeps rows as bin numbers.
    Only the latter goes on from the trees of ``begun``; the other grows them again."""
    trees = regressor(cfg, rounds, **params)
    if vectors.count() < cfg.binned_fit_rows:
        return trees.fit(vectors)
    return boosting.fit_boosted_trees(trees, vectors, begun)


def training_layout(train: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The training rows in a layout that depends only on their values.

    Split finding samples rows per partition, so the same rows spread over
    partitions differently would give a different model. Hash-partitioning on
    all columns into a count derived from the row count, then sorting within
    partitions, makes a refit on the same data give the same trees whatever
    plan produced the rows. The partition count depends only on the row count
    and the configuration: every level of every tree is a job of its own, so
    few rows get few tasks, and many rows enough for all cores."""
    cols = [*cfg.feature_columns, "label"]
    return train.repartition(partitions_for(train.count(), cfg), *cols).sortWithinPartitions(*cols)


def partitions_for(n: int, cfg: DemandConfig = DEFAULT_CONFIG) -> int:
    return max(1, -(-n // cfg.model_rows_per_partition))


def fits_at_once(train: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> int:
    """How many fits on so many rows share the cluster. Fits on few rows fill few cores each,
    and mostly wait for the next job to begin, so more of them run side by side."""
    return max(1, cfg.tuning_parallelism, train.sparkSession.sparkContext.defaultParallelism // partitions_for(train.count(), cfg))


def training_vectors(train: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG, draws_rows: bool = True) -> DataFrame:
    """Input vector, label and row hash of the training rows, laid out and materialised.

    A fit reads its input several times before the first tree; several fits on the same
    rows can share these vectors. On many rows, only fits that draw rows for each tree depend on the
    layout; without ``draws_rows`` it is left out there."""
    row_hash = F.xxhash64(*train.columns).alias(boosting.ROW_HASH)
    data = cut_lineage(train.select(*cfg.feature_columns, "label", row_hash))
    as_they_lie = not draws_rows and data.count() >= cfg.binned_fit_rows
    if not as_they_lie:
        data = training_layout(data, cfg)
    for stage in input_stages(cfg):
        data = stage.transform(data)
    vectors = data.select(VECTOR_COL, "label", boosting.ROW_HASH)
    return vectors if as_they_lie else cut_lineage(vectors)


def fit_model(train: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG, rounds: int | None = None,
              begun: PipelineModel | None = None, **params) -> PipelineModel:
    """Fit on training rows, or on the ``training_vectors`` made of them. ``begun`` is a shorter fit of the same."""
    draws_rows = params.get("subsamplingRate", 1.0) < 1
    vectors = train if VECTOR_COL in train.columns else training_vectors(train, cfg, draws_rows)
    return PipelineModel([*input_stages(cfg), fit_trees(vectors, cfg, rounds, booster(begun) if begun else None, **params)])


def booster(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``forecast`` = e^prediction - 1, neither clipped nor rounded."""
    scored = model.transform(rows)
    drop = [c for c in scored.columns if c.endswith("__filled")] + [VECTOR_COL]
    return scored.withColumn("forecast", F.expm1("prediction")).drop(*drop)


def rounds_of(model: PipelineModel) -> int:
    return booster(model).getNumTrees


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model as it was after its first ``rounds`` boosting rounds.

    Boosting only adds trees, so a shorter model is the beginning of a longer one."""
    whole = booster(model)
    if rounds >= whole.getNumTrees:
        return model
    jvm = SparkContext._active_spark_context._jvm
    trees, classes = whole._java_obj.trees(), jvm.org.apache.spark.ml.regression
    begin = classes.GBTRegressionModel(
        whole.uid, JavaWrapper._new_java_array([trees[i] for i in range(rounds)], classes.DecisionTreeRegressionModel),
        JavaWrapper._new_java_array(whole.treeWeights[:rounds], jvm.double), whole.numFeatures)
    short = GBTRegressionModel(begin).setFeaturesCol(whole.getFeaturesCol()).setPredictionCol(whole.getPredictionCol())
    return PipelineModel([*model.stages[:-1], short])


def validation_curve(model: PipelineModel, monitor: DataFrame) -> list[float]:
    """Log-scale RMSE on ``monitor`` after each boosting round."""
    prepared = model.stages[1].transform(model.stages[0].transform(monitor))
    losses = booster(model).evaluateEachIteration(prepared, "squared")
    return [math.sqrt(x) for x in losses]


def pick_rounds(curve: list[float], patience: int) -> tuple[int, int]:
    """(best round, last evaluated round), 1-based: evaluation stops once
    ``patience`` rounds pass without a new lowest error."""
    best, best_val = 1, curve[0]
    for r, v in enumerate(curve, start=1):
        if v < best_val:
            best, best_val = r, v
        if r - best >= patience:
            return best, r
    return best, len(curve)


def select_rounds(fit, monitor: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG,
                  start_rounds: int | None = None) -> tuple[list[float], PipelineModel]:
    """Early stopping with patience: the validation curve and the model of its best round.
    ``fit(rounds, begun)`` returns a fitted pipeline; ``begun`` is the one before, if any.

    Boosting is deterministic per round (row and feature sampling are seeded
    by the round), so the first r trees of a longer fit are the r-round
    model: fit the default length, trace the curve, and lengthen the fit only
    while the patience window is still open."""
    rounds, model = min(start_rounds or cfg.boosting_rounds, cfg.max_rounds), None
    while True:
        model = fit(rounds, model)
        curve = validation_curve(model, monitor)
        best, last = pick_rounds(curve, cfg.patience)
        if last - best >= cfg.patience or rounds >= cfg.max_rounds:
            return curve[:last], first_rounds(model, best)
        # Still improving near the end: double the length (the fits then
        # add up to at most about twice the rounds finally needed).
        rounds = min(rounds * 2, cfg.max_rounds)


def gain_importance(model: PipelineModel, model_path: str, spark, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each feature's share of the model's total split gain.

    Read from the saved booster's node table: gain times the node's instance
    count is the squared-error reduction of that split; summed per feature and
    divided by the total. Features never split on get 0."""
    nodes = spark.read.parquet(f"{model_path}/stages/2_{booster(model).uid}/data")
    splits = nodes.select(F.col("nodeData.split.featureIndex").alias("idx"),
                          (F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("g"),
                          F.col("nodeData.leftChild").alias("left"))
    splits = splits.filter((F.col("left") >= 0) & (F.col("g") > 0))
    per = splits.groupBy("idx").agg(F.sum("g").alias("g"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cfg.feature_columns)], "idx int, feature string")
    total = per.agg(F.sum("g")).scalar()
    return names.join(per, "idx", "left").select(
        "feature", F.coalesce(F.try_divide(F.col("g"), total), F.lit(0.0)).alias("importance"))


def random_param_maps(n_trials: int, seed: int) -> list[dict]:
    """Seeded random search over the tree parameters Spark exposes."""
    rng = random.Random(seed)
    maps = []
    for _ in range(n_trials):
        maps.append({
            "stepSize": math.exp(rng.uniform(math.log(0.01), math.log(0.1))),
            "maxDepth": rng.randint(5, 7),
            "minInstancesPerNode": rng.randint(10, 100),
            "featureSubsetStrategy": f"{rng.uniform(0.5, 1.0):.4f}",
            "subsamplingRate": rng.uniform(0.5, 1.0),
        })
    return maps

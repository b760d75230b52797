"""Croston's method with the Syntetos-Boylan correction, one flat forecast per series.

Each series' history is a short array (one entry per month with demand). The
smoothing constant is chosen per series from a grid by in-sample one-step
error. Each task goes along the histories of many series at once, for all
constants of the grid, and Spark picks the best of each series.

Recursion, for alpha on the grid and demands y1..yn with intervals q1..qn
(q1 = 1; qi = 1 for all i unless gaps are counted):
    z = y1, p = q1, f = (1 - alpha/2) * z / p
    for i = 2..n: error += |yi - f| + (qi - 1) * f
                  z += alpha * (yi - z); p += alpha * (qi - p); f = (1 - alpha/2) * z / p
    score = error / (q2 + ... + qn), rounded to 6 places
The lowest score wins, ties going to the smaller alpha.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators.prepare import before


def croston_history(series: DataFrame, segments: DataFrame, cutoff: dt.date,
                    cfg: DemandConfig = DEFAULT_CONFIG, demand_type: str = "intermittent") -> DataFrame:
    """Time-ordered (period, demand) array per series of ``demand_type`` before
    ``cutoff``; series with fewer than ``croston_min_nonzero`` months are dropped.
    The array length is bounded by the number of months, not by order lines."""
    keys = list(cfg.series_keys)
    chosen = segments.filter(F.col("demand_type") == demand_type).select(*keys)
    hist = before(series, cutoff).join(chosen, keys, "left_semi")
    return (
        hist.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("period", F.col("demand").cast("double").alias("y"))))
             .alias("history"))
        .filter(F.size("history") >= cfg.croston_min_nonzero)
    )


def _with_intervals(history: Column, gap_aware: bool) -> Column:
    """Array of (y, q): q is the months since the previous demand month when
    ``gap_aware``, else 1; the first entry has q = 1."""
    if not gap_aware:
        return F.transform(history, lambda s: F.struct(s["y"].alias("y"), F.lit(1.0).alias("q")))
    return F.transform(
        history,
        lambda s, i: F.struct(
            s["y"].alias("y"),
            F.when(i == 0, F.lit(1.0))
            .otherwise(F.months_between(s["period"], F.element_at(history, i)["period"]))
            .alias("q"),
        ),
    )


def _grid_errors(y: np.ndarray, q: np.ndarray, begin: np.ndarray, months: np.ndarray,
                 alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean error and final forecast by series and smoothing constant. The history of a
    series is ``months`` entries of ``y`` and ``q`` from ``begin`` on; longest histories come first."""
    k = 1.0 - alphas / 2.0
    z, p = (np.repeat(v[begin][:, None], len(alphas), axis=1) for v in (y, q))
    error, span = np.zeros_like(z), np.zeros((len(z), 1))
    for i in range(1, months.max(initial=0)):
        n = np.count_nonzero(months > i)
        yi, qi = y[begin[:n] + i, None], q[begin[:n] + i, None]
        f = k * z[:n] / p[:n]
        error[:n] = error[:n] + np.abs(yi - f) + (qi - 1.0) * f
        span[:n] += qi
        z[:n] += alphas * (yi - z[:n])
        p[:n] += alphas * (qi - p[:n])
    with np.errstate(invalid="ignore"):
        return error / span, k * z / p


def croston_sba(history: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG,
                gap_aware: bool = False, alphas: list[float] | None = None) -> DataFrame:
    """One row per series: the chosen alpha and its flat forecast. The grid is
    0, 1/steps, ..., 1 unless ``alphas`` gives the candidates."""
    keys, steps = list(cfg.series_keys), cfg.croston_alpha_steps
    grid = [i / steps for i in range(steps + 1)] if alphas is None else [float(a) for a in alphas]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, q = batch.column("y"), batch.column("q")
            begin = y.offsets.to_numpy()
            months = np.diff(begin)
            order = np.argsort(-months, kind="stable")
            found = _grid_errors(y.values.to_numpy(), q.values.to_numpy(), begin[:-1][order], months[order], np.array(grid))
            ends = np.arange(len(order) + 1, dtype=np.int32) * len(grid)
            lists = [pa.ListArray.from_arrays(ends, part.ravel()) for part in found]
            yield pa.RecordBatch.from_arrays([*batch.select(keys).take(pa.array(order)).columns, *lists], [*keys, "errors", "forecasts"])

    obs = _with_intervals(F.col("history"), gap_aware)
    series = history.select(*keys, obs.alias("obs")).select(*keys, F.col("obs.y").alias("y"), F.col("obs.q").alias("q"))
    schema = series.select(*keys).schema.add("errors", ArrayType(DoubleType())).add("forecasts", ArrayType(DoubleType()))
    tried = F.arrays_zip("errors", F.array(*[F.lit(a) for a in grid]).alias("alphas"), "forecasts")
    # Structs compare field by field: lowest score first, then smaller alpha.
    best = F.array_min(F.transform(tried, lambda t: F.struct(
        F.round(t["errors"], 6).alias("score"), t["alphas"].alias("alpha"), t["forecasts"].alias("forecast"))))
    return series.mapInArrow(search, schema).select(*keys, best.alias("best")).select(
        *keys, F.col("best.alpha").alias("alpha"), F.col("best.forecast").alias("forecast"))

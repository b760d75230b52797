"""Hard negatives by segment summaries: bounds first, exact scores for what they leave open.

Each vector is cut into segments, of which the mean and the deviation are stored. The
inner product of two segments lies within the product of their deviations around their length
times the product of their means. Summed up, that bounds the score of a pair. Bounds start with one segment
and are refined by halving segments; only pairs that may still reach a result are scored exactly.

Anchors meet all rows in a grid of blocks: one task holds one block of anchors and one of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.groups import written

#: Segments that are summarised, and the numbers of joined segments whose bounds are tried in turn.
SEGMENTS, LEVELS = 16, (1, 4, 16)
#: Anchors and rows of one cell of the grid, and anchors scored at a time in it.
ANCHORS, ROWS, CHUNK = 4096, 8192, 128
#: Columns of what a cell finds, all long; rows are named by a number of their own beside their key.
POSITIVE = ["row", "anchor", "positive_row", "positive", "positive_score"]
NEGATIVE = ["row", "positive_row", "negative", "negative_score"]
#: Bounds are widened by this share, which covers rounding.
SLACK = 1e-9


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation (root of the summed squares around it) of each row's segments."""
    width = -(-vectors.shape[1] // SEGMENTS)
    parts = np.zeros((len(vectors), SEGMENTS * width))
    parts[:, : vectors.shape[1]] = vectors
    parts = parts.reshape(len(vectors), SEGMENTS, width)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def joined(means: np.ndarray, deviations: np.ndarray, length: int, into: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Summaries of longer segments, ``into`` for each row, made of those of ``length`` numbers."""
    m, d = (x.reshape(len(x), into, -1) for x in (means, deviations))
    mean = m.mean(axis=2)
    return mean, np.sqrt((d**2).sum(axis=2) + length * ((m - mean[:, :, None]) ** 2).sum(axis=2)), length * m.shape[2]


def open_pairs(anchors: dict, rows: dict, allowed: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Which allowed pairs may still matter after bounds from ever shorter segments.

    ``wanted`` gets lower and upper bounds, which are minus and plus infinity where a pair is no
    longer open, and says which pairs may belong to the result."""
    open_ = allowed.copy()
    for level in LEVELS:
        at = np.flatnonzero(open_.any(axis=0))
        if not len(at):
            break
        m, d, length = joined(anchors["means"], anchors["deviations"], anchors["length"], level)
        n, e, _ = joined(rows["means"][at], rows["deviations"][at], rows["length"], level)
        middle, reach = length * (m @ n.T), d @ e.T
        reach += SLACK * (length * (np.abs(m) @ np.abs(n).T) + reach) + SLACK
        alive = open_[:, at]
        open_[:, at] = alive & wanted(np.where(alive, middle - reach, -np.inf), np.where(alive, middle + reach, np.inf))
    return open_


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row; minus infinity where there are fewer."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k][:, None]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point serves while it holds them exactly."""
    if anchors.shape[1] * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _first(scores: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller key."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((keys[at], -scores[at]))[:k]]


def _block(table: pa.Table) -> dict:
    """A block of rows as arrays."""
    def matrix(name: str, dtype: type) -> np.ndarray:
        flat = pc.list_flatten(table[name]).to_numpy().astype(dtype, copy=False)
        return flat.reshape(len(table), -1)

    vectors = matrix("v", np.int64)
    return {
        "row": table["row"].to_numpy(), "key": table["key"].to_numpy(), "part": table["part"].to_numpy(),
        "v": vectors, "means": matrix("means", float), "deviations": matrix("deviations", float), "length": -(-vectors.shape[1] // SEGMENTS),
    }


def _take(block: dict, at) -> dict:
    return {k: v if k == "length" else v[at] for k, v in block.items()}


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def best_positives(anchors: dict, rows: dict, k: int) -> pa.Table:
    """The k highest scores of each anchor among the other rows of its label in one block."""
    found = []
    for label in np.unique(anchors["part"]):
        mine, near = np.flatnonzero(anchors["part"] == label), _take(rows, rows["part"] == label)
        for at in range(0, len(mine), CHUNK):
            some = _take(anchors, mine[at : at + CHUNK])
            others = some["row"][:, None] != near["row"][None, :]
            left = open_pairs(some, near, others, lambda low, high: high >= _kth(low, k))
            cols = np.flatnonzero(left.any(axis=0))
            scores = _scores(some["v"], near["v"][cols])
            for i, row in enumerate(left[:, cols]):
                c = np.flatnonzero(row)
                top = c[_first(scores[i, c], near["key"][cols[c]], k)]
                n = len(top)
                found.append((np.full(n, some["row"][i]), np.full(n, some["key"][i]), near["row"][cols[top]], near["key"][cols[top]], scores[i, top]))
    return _table(found, POSITIVE)


def best_negatives(anchors: dict, limits: list[np.ndarray], rows: dict, k: int) -> pa.Table:
    """For each anchor and each of its limits (positive row, lowest and highest score), the k
    highest scores between them among the rows of other labels in one block."""
    found = []
    for at in range(0, len(anchors["row"]), CHUNK):
        some, bands = _take(anchors, slice(at, at + CHUNK)), limits[at : at + CHUNK]
        most = max(map(len, bands), default=0)
        floor, top = np.full((most, len(bands), 1), np.inf), np.full((most, len(bands), 1), -np.inf)
        for i, band in enumerate(bands):
            floor[: len(band), i, 0], top[: len(band), i, 0] = band[:, 1], band[:, 2]

        def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            out = np.zeros(low.shape, dtype=bool)
            for lo, hi in zip(floor, top):
                sure = np.where((low >= lo) & (high <= hi), low, -np.inf)
                out |= (low <= hi) & (high >= np.maximum(lo, _kth(sure, k)))
            return out

        left = open_pairs(some, rows, some["part"][:, None] != rows["part"][None, :], wanted)
        cols = np.flatnonzero(left.any(axis=0))
        scores = _scores(some["v"], rows["v"][cols])
        for i, row in enumerate(left[:, cols]):
            c = np.flatnonzero(row)
            s, keys = scores[i, c], rows["key"][cols[c]]
            for positive, lo, hi in bands[i]:
                inside = np.flatnonzero((s >= lo) & (s <= hi))
                best = inside[_first(s[inside], keys[inside], k)]
                n = len(best)
                found.append((np.full(n, some["row"][i]), np.full(n, positive), keys[best], s[best]))
    return _table(found, NEGATIVE)


def whole_numbers(vectors: DataFrame, key: str, vector: str, label: str, scale: int, anchor: Column) -> DataFrame:
    """Rows that take part, with a number of their own, scaled whole components and summaries."""
    doubles = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.pandas_udf("means array<double>, deviations array<double>")
    def summary(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"means": None, "deviations": None}, index=column.index, dtype=object)
        for _, same in column.groupby(column.map(len)):
            means, deviations = summaries(np.stack(same.tolist()).astype(float))
            out.loc[same.index, "means"] = pd.Series(list(means), index=same.index)
            out.loc[same.index, "deviations"] = pd.Series(list(deviations), index=same.index)
        return out

    kept = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
        F.col(label).cast("long").alias("part"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"), F.size(vector).alias("size"),
        F.transform(doubles, lambda x: F.floor(x * scale)).alias("v"),
    )
    return written(kept.withColumn("s", summary("v")).select("*", "s.*").drop("s"))


def mine_negatives(
    vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as rows of its own label do.

    Components become whole numbers, floor(scale * x), and a score is the exact inner product of two rows.
    Anchors are the rows where ``anchor`` holds. Each one's positives are the ``positives`` highest
    other rows of its label. For each of them, the ``negatives`` highest rows of other labels that score between
    ``low`` and ``high`` percent of the positive are returned; ties go to the smaller key.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Keys and labels are whole numbers.
    Rows with a null key or label, or a null or empty vector or one with null or non-finite components, take no part. Rows
    count one by one, also those that repeat a key. Only vectors of equal length are compared.
    Scores must fit a long. Other columns are ignored; an empty table, or one without anchors, gives an empty result.
    """
    rows = whole_numbers(vectors, key, vector, label, scale, anchor)
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_anchor"), 1))).first()
    row_blocks, anchor_blocks = max(1, -(-n_rows // ROWS)), max(1, -(-n_anchors // ANCHORS))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "row_block", "anchor_block"]
    columns = ["row", "key", "part", "v", "means", "deviations"]
    grid_rows = rows.select("size", *columns, block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    anchors = written(rows.where("is_anchor").select("size", *columns, block(anchor_blocks).alias("anchor_block")))

    def meet(left: DataFrame, scored: Callable[[pa.Table, pa.Table], pa.Table], names: list[str]) -> DataFrame:
        def both(some: pa.Table, others: pa.Table) -> pa.Table:
            return scored(some, others) if len(some) and len(others) else _table([], names)

        left = left.withColumn("row_block", every(row_blocks))
        return left.groupBy(*cell).cogroup(grid_rows.groupBy(*cell)).applyInArrow(both, ", ".join(f"{n} long" for n in names))

    def positives_of(some: pa.Table, others: pa.Table) -> pa.Table:
        return best_positives(_block(some), _block(others), positives)

    def negatives_of(some: pa.Table, others: pa.Table) -> pa.Table:
        bands = [np.array([(b["positive_row"], -(-low * b["positive_score"] // 100), high * b["positive_score"] // 100) for b in band], dtype=np.int64)
                 for band in some["found"].to_pylist()]
        return best_negatives(_block(some), bands, _block(others), negatives)

    near = meet(anchors, positives_of, POSITIVE)
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive", "positive_row")
    near = written(near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"))
    found = near.groupBy("row").agg(F.collect_list(F.struct("positive_row", "positive_score")).alias("found"))
    hard = meet(anchors.join(found, "row"), negatives_of, NEGATIVE)
    best = Window.partitionBy("row", "positive_row").orderBy(F.desc("negative_score"), "negative")
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return hard.join(near, ["row", "positive_row"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score")

"""Near-duplicate embeddings by a pivot-permutation index.

Some vectors of the table serve as reference points (pivots). Every vector is described by
its nearest pivots in their order; vectors that lie close together see nearly the same ones first. The
inverted list of a pivot is divided by a second pivot: a vector stands in the lists of one of its
first few pivots and another of its nearest ones. So vectors that meet share two pivots at
least, and their cosine is verified in double precision. More pivots serve larger
tables, which keeps the lists short.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.groups import block_pairs, components, local_roots, written
from stockpulse.session import cut_lineage

#: Cosine from which on two vectors are linked.
SIMILARITY = 0.93
#: Distinct vectors that pivots are chosen from, and the cosine they stay below among each other.
SAMPLE, SPREAD = 8192, 0.6
#: A pivot for so many distinct vectors, and the fewest and most pivots.
VECTORS_PER_PIVOT, FEWEST, MOST = 50, 256, 4096
#: Nearest pivots that describe a vector, and the first of them, one of which leads each of its lists.
NEAREST, LEADING = 8, 4
#: Lists of more vectors are compared as matrices, the others side by side.
LARGE = 32


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as unit rows of ``width`` columns, cut or filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: min(width, len(v))] = v[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def spread_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to n unit vectors of the sample that lie apart, filled up with random directions.

    Pivots from one crowded region would order its vectors by noise."""
    pivots, found = np.random.default_rng(1).normal(size=(n, sample.shape[1])), 0
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    for v in sample:
        if found == n:
            break
        if (pivots[:found] @ v).max(initial=-1) < SPREAD:
            pivots[found] = v
            found += 1
    return pivots


def list_keys(unit: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST, leading: int = LEADING) -> np.ndarray:
    """The lists of each vector: pairs of its nearest pivots that hold one of the first ``leading``, as numbers."""
    keys = []
    for at in range(0, len(unit), 1024):
        close = -(unit[at : at + 1024] @ pivots.T)
        near = np.argpartition(close, nearest - 1, axis=1)[:, :nearest]
        near = np.take_along_axis(near, np.take_along_axis(close, near, axis=1).argsort(axis=1, kind="stable"), axis=1)
        pairs = [(near[:, i], near[:, j]) for i in range(leading) for j in range(i + 1, nearest)]
        keys.append(np.stack([np.minimum(a, b) * len(pivots) + np.maximum(a, b) for a, b in pairs], axis=1))
    return np.concatenate(keys).astype(np.int32)


def _meet_first(a: np.ndarray, b: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether two vectors, by the keys of their lists, share none before ``key``."""
    out = np.ones(len(a), dtype=bool)
    for at in range(0, len(a), 8192):
        x, y, k = a[at : at + 8192], b[at : at + 8192], key[at : at + 8192]
        out[at : at + 8192] = ~((x[:, :, None] == y[:, None, :]) & (x < k[:, None])[:, :, None]).any(axis=(1, 2))
    return out


def _share_earlier(keys: np.ndarray, key: int) -> np.ndarray:
    """For all pairs of a list, whether they share a list before ``key``."""
    row, _ = np.nonzero(keys < key)
    values, at, copies = np.unique(keys[keys < key], return_inverse=True, return_counts=True)
    shared = np.zeros((len(keys), len(values)), dtype=np.float32)
    shared[row, at] = 1
    shared = shared[:, copies > 1]
    return shared @ shared.T > 0


def linked_pairs(unit: np.ndarray, keys: np.ndarray, key: np.ndarray, group: np.ndarray, own: np.ndarray, both: np.ndarray,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked vectors, each pair in the first of its common lists only.

    Rows are sorted by ``group``. ``both``: the group joins two blocks (``own``) of a long list,
    and pairs of one block are compared elsewhere."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    found = [(starts[:0], starts[:0])]
    for start, size in zip(starts[sizes > LARGE], sizes[sizes > LARGE]):
        at = slice(start, start + size)
        close = np.triu(unit[at] @ unit[at].T >= similarity, 1)
        if both[start]:
            close &= own[at, None] != own[None, at]
        a, b = np.nonzero(close & ~_share_earlier(keys[at], key[start]))
        found.append((a + start, b + start))
    after = np.repeat(np.where(sizes > LARGE, 0, starts + sizes), sizes) - np.arange(len(group)) - 1
    for step in range(1, LARGE):
        a = np.flatnonzero(after >= step)
        a = a[(np.einsum("ij,ij->i", unit[a], unit[a + step]) >= similarity) & (~both[a] | (own[a] != own[a + step]))]
        found.append((a[m := _meet_first(keys[a], keys[a + step], key[a])], a[m] + step))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label", similarity: float = SIMILARITY,
    pivots: int | None = None, nearest: int = NEAREST, leading: int = LEADING,
) -> DataFrame:
    """Link vectors of equal ``within`` whose cosine is at least ``similarity``.

    One row per input row: ``key``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest key reachable over links, its own included). Vectors that are null
    or zero, or hold nulls or non-finite numbers, and rows with a null ``within`` have no links; vectors of
    unlike length aren't linked either. Equal vectors are compared once and count as links of
    each other; rows with equal keys count as separate vectors. Keys must not be null. An empty table gives an empty
    result.

    Every vector is indexed. Pivots come from ``SAMPLE`` distinct vectors, the first by a hash, and
    there are ``MOST`` at the most, so what reaches the driver and the executors has a fixed size.
    """
    doubles = F.col(vector).cast("array<double>")
    sound = (
        F.col(within).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)
        & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(doubles, lambda x: x != 0)
    )
    rows = vectors.select(F.col(key).alias("node"), F.col(within).alias("part"), F.col(vector).alias("v"), F.coalesce(sound, F.lit(False)).alias("sound"))
    same = ["part", "v"]
    classes = cut_lineage(rows.where("sound").groupBy(*same).agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")))
    # Materialised first, so that the tasks' own samples meet in a task and not in the driver.
    points = [r[0] for r in cut_lineage(classes.orderBy(F.xxhash64("v"), "node").limit(SAMPLE).select("v")).collect()]
    if not points:
        return rows.select(F.col("node").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component_id"))
    width, n_classes = max(map(len, points)), classes.count()
    pivots = pivots or min(MOST, max(FEWEST, n_classes // VECTORS_PER_PIVOT))
    reference = spread_pivots(_matrix(points, width), pivots)

    @F.pandas_udf("array<int>")
    def lists(batch: pd.Series) -> pd.Series:
        return pd.Series(list(list_keys(_matrix(batch, width), reference, min(nearest, pivots), min(leading, nearest, pivots))))

    # Most vectors are alone in most of their lists; only the others are sent to be compared.
    listed = written(classes.select("*", F.monotonically_increasing_id().alias("id"), lists("v").alias("keys")))
    slim = listed.select("part", "id", F.explode("keys").alias("pair"))
    several = slim.groupBy("part", "pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = written(slim.join(several, ["part", "pair"], "left_semi").join(listed.drop("part"), "id"))

    def links(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.assign(group=pack.groupby(["part", "pair", "lo", "hi", pack["v"].map(len)], sort=False).ngroup()).sort_values("group")
        node, copies = pack["node"].to_numpy(), pack["copies"].to_numpy()
        a, b = linked_pairs(_matrix(pack["v"].tolist(), pack["v"].map(len).max()), np.stack(pack["keys"]), pack["pair"].to_numpy(),
                            pack["group"].to_numpy(), pack["own"].to_numpy(), (pack["lo"] != pack["hi"]).to_numpy(), similarity)
        nodes, where = np.unique(node, return_inverse=True)
        n_links = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(n_links, where[a], copies[b])
        np.add.at(n_links, where[b], copies[a])
        root = local_roots(len(nodes), where[a], where[b])
        return pd.DataFrame({"node": nodes, "links": n_links, "root": nodes[root]})[n_links > 0]

    linked = cut_lineage(block_pairs(met, ["part", "pair"], "id").groupBy("pack").applyInPandas(links, "node long, links long, root long"))
    merged = components(linked.select(F.col("root").alias("a"), F.col("node").alias("b")))
    found = (
        classes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(merged, "node", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.where("sound").join(cut_lineage(found), same).select(F.col("node").alias(key), "n_links", "component_id")
        .union(rows.where("not sound").select("node", F.lit(0).cast("long"), "node"))
    )

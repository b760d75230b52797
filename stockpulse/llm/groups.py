"""Work on groups of any size: block pairs inside hot groups, and connected components.

Both keep the work of one task bounded. A group above ``BLOCK`` rows is split into
blocks, and every pair of blocks becomes a group of its own, so each pair of rows still
meets exactly once. Components are found by contracting the graph in rounds of joins;
no links or components come to Spark's driver.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import cut_lineage, storage_path

#: Rows of one block. A task compares the rows of at most two blocks at a time.
BLOCK = 600
#: Hot keys sent to every executor; above this many they are joined by a shuffle.
MAX_BROADCAST_KEYS = 100_000


def written(df: DataFrame) -> DataFrame:
    """Materialise a large table as Parquet, which takes a fraction of a checkpoint's disk.

    It lies under the shared storage root, in ``_scratch``, where it stays after the job for
    whoever reads the result; clear that folder between runs."""
    path = storage_path(df.sparkSession, "_scratch", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_pairs(rows: DataFrame, keys: list[str], member: str, block: int | None = None) -> DataFrame:
    """Deal rows to bounded groups (keys, ``lo``, ``hi``) in which all pairs of a key meet.

    A key of at most ``block`` rows keeps one group (0, 0). A larger one is split by the
    hash of ``member`` into blocks, and a row goes once to each pair of blocks that holds
    its own; pairs of the same block meet in (b, b) only if the reader skips them
    elsewhere (``own`` is the row's block). ``pack`` gathers groups into bundles of useful
    size for ``groupBy(pack).applyInPandas``. ``rows`` should be materialised: it is read
    twice.
    """
    spark, block = rows.sparkSession, block or BLOCK
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
    hot = cut_lineage(hot.withColumn("_blocks", F.ceil(F.col("_n") / block).cast("int")).drop("_n"))
    n_hot, n_rows = hot.count(), rows.count()
    if n_hot:
        dealt = rows.join(F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot, keys, "left")
    else:
        dealt = rows.withColumn("_blocks", F.lit(1))
    n_blocks = F.coalesce("_blocks", F.lit(1))
    packs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) + n_rows // 20_000
    return (
        dealt.withColumn("own", F.pmod(F.xxhash64(member), n_blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int"))))
        .withColumn("lo", F.least("own", "_other"))
        .withColumn("hi", F.greatest("own", "_other"))
        .withColumn("pack", F.pmod(F.xxhash64(*keys, "lo", "hi"), F.lit(packs)))
        .drop("_blocks", "_other")
    )


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of n positions over the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable. Each round every node joins its
    neighbour of least hash, which merges a constant share of the nodes whatever the
    graph's shape, and the links are rewritten between the merged nodes. An empty table
    of links gives an empty result; loops and repeated links do no harm.
    """
    links = cut_lineage(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("h"), F.col(c).alias("to"))
        both = links.select("a", order("b").alias("o")).union(links.select(F.col("b").alias("a"), order("a").alias("o")))
        step = (
            both.groupBy("a").agg(F.min("o").alias("o"))
            .select(F.col("a").alias("node"), F.least("o", order("a")).getField("to").alias("to"))
        )
        steps.append(step := cut_lineage(step))
        links = cut_lineage(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = cut_lineage(steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to")))
    least = cut_lineage(roots.groupBy("to").agg(F.min("node").alias("component")))
    return roots.join(least, "to").select("node", "component")

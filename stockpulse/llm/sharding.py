"""Proportional stratified interleaving: shards that all match the corpus mixture.

Rows of each stratum are shuffled by a seeded hash and ranked; a row's fractional rank is
its place between 0 and 1 within its stratum. Sorting all rows by fractional rank
interleaves the strata in proportion, and cutting that order into equal runs gives shards
whose counts differ by one at most, overall and (but for rounding) per stratum.

Ranks are exact without sorting a stratum in one task: rows are ranked inside narrow hash
buckets and shifted by the counts of the buckets before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets a stratum is ranked in, and one more for each million rows of the table.
BUCKETS = 1024


def interleave(rows: DataFrame, key: str, stratum: str, n_shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are told apart by ``key``; rows that agree in it are ranked in any order, which no
    result shows if they are copies. A null stratum is a stratum of its own, a null key a key
    like others. An empty table stays empty; with fewer rows than shards some shards stay
    empty. Columns named ``shard`` or ``slot`` are replaced. ``rows`` should hold only the
    columns that are needed: it is shuffled twice.
    """
    total = rows.count()
    n_buckets = BUCKETS + total // 1_000_000
    order = F.xxhash64(F.lit(seed), F.col(key))
    # Strata are compared by a hash that keeps null apart and spares long names in shuffles.
    dealt = (
        rows.drop("shard", "slot")
        .withColumn("_s", F.xxhash64(F.col(stratum).isNull(), F.col(stratum)))
        .withColumn("_h", order)
        .withColumn("_b", F.pmod(F.shiftright("_h", 20), F.lit(n_buckets)).cast("int"))
    )
    counts = dealt.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_s", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy("_s")).alias("_size"))
    # The middle of rank r among n rows is (2r + 1) / 2n, compared between strata in whole numbers.
    ranked = (
        dealt.join(counts, ["_s", "_b"])
        .withColumn("_r", F.col("_before") + F.row_number().over(Window.partitionBy("_s", "_b").orderBy("_h", key)) - 1)
        .withColumn("_slice", F.expr(f"((2 * _r + 1) * {n_buckets}L) div (2 * _size)"))
    )
    # Rows of a stratum of n that lie before slice k: the ranks r with (2r + 1) * slices < 2n * k.
    sizes = dealt.groupBy("_s").agg(F.count(F.lit(1)).alias("_size"))
    starts = (
        sizes.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1).cast("long"))))
        .groupBy("_slice")
        .agg(F.sum(F.expr(f"CASE WHEN _slice = 0 THEN 0 ELSE ((2 * _size * _slice - 1) div {n_buckets}L + 1) div 2 END")).alias("_start"))
    )
    place = Window.partitionBy("_slice").orderBy(F.expr("(2 * _r + 1) / (2 * _size)"), "_s", "_r")
    return (
        ranked.join(starts, "_slice")
        .withColumn("_p", F.col("_start") + F.row_number().over(place) - 1)
        .withColumn("shard", F.expr(f"(_p * {n_shards}L) div {max(total, 1)}L").cast("int"))
        .withColumn("slot", F.expr(f"_p - (shard * {total}L + {n_shards - 1}L) div {n_shards}L"))
        .drop("_s", "_h", "_b", "_before", "_size", "_r", "_slice", "_start", "_p")
    )

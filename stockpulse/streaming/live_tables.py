"""Tables that a stream revises month by month and that survive a stop at any point.

Each month has two slots. A batch merges its changes into the newest state of the months it
touches and writes them to the other slot; the state it read stays whole until a later batch. A
replayed batch reads the same state again and writes the same slot. So a batch reads only its own
months, and the table holds each key at most twice, however many batches there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.session import cut_lineage
from stockpulse.sources.tables import path_exists

MONTH, SLOT, BATCH = "live_month", "live_slot", "live_batch"


def month_of(time: str) -> Column:
    """The partition of a date or time; rows without one have a partition of their own."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, {BATCH} int, {MONTH} string, {SLOT} int").parquet(path)


def _newest(rows: DataFrame) -> dict[str, int]:
    """The slot written last for each month; one entry per calendar month."""
    return dict(rows.groupBy(MONTH).agg(F.max_by(SLOT, BATCH)).collect())


def _slot(slots: dict[str, int]) -> Column:
    """The slot of a row's month, null for other months. Files of other slots are never opened."""
    found = F.lit(None).cast("int")
    for slot in set(slots.values()):
        found = F.when(F.col(MONTH).isin([m for m, s in slots.items() if s == slot]), slot).otherwise(found)
    return found


def revise(changed: DataFrame, path: str, keys: list[str], time: str, batch_id: int) -> None:
    """Replace or add the rows of ``changed`` by their ``keys``, which determine their ``time``."""
    spark = changed.sparkSession
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in changed.schema)
    values = [c for c in changed.columns if c not in keys]
    fresh = cut_lineage(changed.withColumn(BATCH, F.lit(int(batch_id))).withColumn(MONTH, month_of(time)))
    months, slots, rows = [r[0] for r in fresh.select(MONTH).distinct().collect()], {}, fresh
    if not months:
        return
    if path_exists(spark, path):
        before = _stored(spark, path, columns).filter(F.col(MONTH).isin(months) & (F.col(BATCH) < batch_id))
        slots = _newest(before)
        rows = before.filter(F.col(SLOT) == _slot(slots)).drop(SLOT).unionByName(fresh)
    merged = rows.groupBy(MONTH, *keys).agg(F.max_by(F.struct(*values), BATCH).alias("v")).select(MONTH, *keys, "v.*")
    (merged.withColumn(BATCH, F.lit(int(batch_id))).withColumn(SLOT, 1 - F.coalesce(_slot(slots), F.lit(1)))
     .hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH, SLOT).parquet(path))


def read_live(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The newest state of every month; no rows before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    rows = _stored(spark, path, columns)
    return rows.filter(F.col(SLOT) == _slot(_newest(rows))).drop(MONTH, SLOT, BATCH)

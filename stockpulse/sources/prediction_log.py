"""The append-only prediction log.

Stored as Parquet partitioned by the month of ``timestamp`` (``log_month``),
so monitors and duplicate checks read only the months they need. Appends are
idempotent by ``id``: a record whose id is already logged is not written
again, so a rerun or a retried micro-batch adds nothing. Every producer here
derives a record's timestamp from its id's source (request time, or the
replayed month), so an id always lands in the same month partition and the
duplicate check can join on (month, id) and prune the other months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType
from stockpulse.session import cut_lineage

LOG_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("product_code", StringType()),
    StructField("warehouse", StringType()),
    StructField("demand_type", StringType()),
    StructField("forecast", DoubleType()),
    StructField("mean_demand", DoubleType()),
    StructField("safety_stock", DoubleType()),
    StructField("reorder_point", DoubleType()),
    StructField("actual", DoubleType()),
    StructField("demand_lag1", DoubleType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
PARTITION_COLUMN = "log_month"
STORED_SCHEMA = StructType(LOG_SCHEMA.fields + [StructField(PARTITION_COLUMN, StringType())])


def conform(df: DataFrame) -> DataFrame:
    """Project onto the log columns; missing columns become typed nulls."""
    cols = []
    for f in LOG_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def init_log(spark: SparkSession, path: str) -> None:
    """Create an empty log if none exists; safe to repeat."""
    spark.createDataFrame([], STORED_SCHEMA).write.mode("ignore").partitionBy(
        PARTITION_COLUMN).parquet(path)


def read_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The log as a table (or a stream of appended files), with its 11 columns
    plus the ``log_month`` partition column."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(STORED_SCHEMA).parquet(path)


def append_predictions(spark: SparkSession, records: DataFrame, path: str) -> int:
    """Append ``records`` skipping ids already logged or repeated in the batch.

    Missing log columns become null, a missing timestamp becomes now and a
    missing id a generated UUID.
    Returns the number of rows written.
    """
    init_log(spark, path)
    if "timestamp" in records.columns:
        records = records.withColumn(
            "timestamp", F.coalesce(F.col("timestamp").cast("timestamp_ntz"), F.localtimestamp()))
    else:
        records = records.withColumn("timestamp", F.localtimestamp())
    # A record without an id gets a generated one; the batch is materialised
    # below, so the generated id does not change on recomputation.
    batch = (conform(records).withColumn("id", F.coalesce(F.col("id"), F.expr("uuid()")))
             .dropDuplicates(["id"])
             .withColumn(PARTITION_COLUMN, F.date_format("timestamp", "yyyy-MM")))
    batch = cut_lineage(batch)
    # One entry per calendar month, so that only the batch's months are read.
    months = [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]
    existing = read_log(spark, path).filter(F.col(PARTITION_COLUMN).isin(months)).select("id", PARTITION_COLUMN)
    # Materialise what will be written before writing: the anti join reads the
    # log itself, so it must not be re-evaluated after the append.
    fresh = cut_lineage(batch.join(existing, ["id", PARTITION_COLUMN], "left_anti"))
    n = fresh.count()
    if n:
        fresh.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return n

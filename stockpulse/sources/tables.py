"""Named Parquet tables in a data folder, and published result tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.session import storage_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A checksum over path, size and modification time of all files of a table.

    It comes from the listing of the files, none of which is opened; the executors sum it. A
    replaced file changes it."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime"))
    return str(files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0])


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so that results published from
    different inputs never overwrite each other."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def published_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return storage_path(spark, dataset_tag(data_dir), name)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing an earlier version) and return the
    written table. Reading it back cuts the lineage, so a lost executor costs
    a re-read, not a recompute of the whole plan."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

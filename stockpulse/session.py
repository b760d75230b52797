"""Session helpers: a tuned builder and the shared storage location.

Jobs that publish tables, models or logs write under one storage root. On a
cluster that root is the shared folder named by ``spark.checkpoint.dir``; a
caller may point ``stockpulse.storage.root`` elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORAGE_ROOT_CONF = "stockpulse.storage.root"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "stockpulse") -> SparkSession:
    """A session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Where published tables, models and logs live: ``stockpulse.storage.root``
    if set, else a folder under the shared checkpoint folder, else under the
    SQL warehouse (shared storage on a cluster)."""
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if not root:
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        root = base.rstrip("/") + "/stockpulse"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        # Only where the cluster names none: keep checkpoints beside the tables.
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root


def storage_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_root(spark), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it with a
    short lineage: a lost executor then re-reads it instead of recomputing."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Published tables with declared schemas, for readers outside this library: the feature
table, the lumpy policy, the Croston forecasts and the held-out actuals. Written as Parquet, or
as CSV for exchange, and read back with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.config import DEFAULT_CONFIG, DemandConfig

_KEY = "product_code string, warehouse string"
_SCHEMAS = {
    "lumpy_policy": f"{_KEY}, mean_demand double, sigma double, safety_stock double, reorder_point double",
    "croston_forecasts": f"{_KEY}, alpha double, forecast double",
    "test_actuals": f"{_KEY}, period date, demand bigint, demand_type string, demand_lag1 double",
}


def artifact_schema(kind: str, cfg: DemandConfig = DEFAULT_CONFIG) -> str:
    """The columns of an artifact; those of ``features`` follow the configured model inputs."""
    if kind != "features":
        return _SCHEMAS[kind]
    inputs = ", ".join(f"{c} {'double' if c.startswith(('demand_lag', 'demand_rolling')) else 'int'}" for c in cfg.feature_columns)
    return f"{_KEY}, product_category string, period date, demand bigint, demand_type string, {inputs}, label double"


def write_artifact(df: DataFrame, path: str, kind: str, fmt: str = "parquet", cfg: DemandConfig = DEFAULT_CONFIG) -> None:
    """Replace the artifact at ``path`` with ``df``'s columns in schema order."""
    columns = [c.split(" ")[0] for c in artifact_schema(kind, cfg).split(", ")]
    df.select(*columns).write.mode("overwrite").options(header=True).format(fmt).save(path)


def read_artifact(spark: SparkSession, path: str, kind: str, fmt: str = "parquet", cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    return spark.read.schema(artifact_schema(kind, cfg)).options(header=True).format(fmt).load(path)


def publish(df: DataFrame, path: str, kind: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the artifact and return the written table."""
    write_artifact(df, path, kind, cfg=cfg)
    return read_artifact(df.sparkSession, path, kind, cfg=cfg)

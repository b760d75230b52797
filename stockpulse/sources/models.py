"""Model storage: fingerprinted fits, a staging area and the published model."""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockpulse.sources.tables import path_exists, published_path


#: Written into a model's folder once all of it is there.
SAVED = "_saved_whole"


def fingerprint(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return published_path(spark, data_dir, f"models/{name}")


def try_load(path: str) -> PipelineModel | None:
    """The model saved at ``path``; None only if nothing was saved there."""
    if not path_exists(SparkSession.active(), f"{path}/{SAVED}"):
        return None
    return PipelineModel.load(path)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    SparkSession.active().range(1).write.parquet(f"{path}/{SAVED}")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def promote(staged_path: str, published: str) -> None:
    """Make a staged model the published one, by adding a line to the list of promotions.

    The model itself stays where it is, so readers never find a gap."""
    row = SparkSession.active().sql("SELECT :path AS path, current_timestamp() AS promoted_at", {"path": staged_path})
    row.write.mode("append").parquet(published)


def published_version(published: str) -> str | None:
    """Where the model promoted last lies; None if there was no promotion."""
    spark = SparkSession.active()
    if not path_exists(spark, published):
        return None
    return spark.read.schema("path string, promoted_at timestamp").parquet(published).agg(F.max_by("path", "promoted_at")).first()[0]


def load_published(published: str) -> PipelineModel | None:
    """The model promoted last; None if there was no promotion."""
    last = published_version(published)
    return PipelineModel.load(last) if last else None

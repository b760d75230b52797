"""Corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written and read
again as the next stage's documents. All but the last keep the columns of the documents, whatever their
names, and an empty table stays empty. A null text counts as an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import byte_bpe, decontaminate, jobs, line_templates, quality_rules, simhash
from stockpulse.session import storage_path

#: A document of which less than this share of its characters remains without recurring lines is a copy of others.
MIN_REST_PERCENT = 10


def _new_column() -> str:
    """A name that no column of the documents has."""
    return f"_{uuid.uuid4().hex}"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; repeated rows score alike."""
    score = jobs.quality_ensemble(spark, data_dir).score(F.col("text"))
    return docs.where(score >= quality_rules.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines whose template recurs; documents that lose nearly all their text go.

    Copies differ from their original in few lines, which alone are no document. Documents without
    an id keep all their lines, and rows with equal ids count as one document."""
    dropped, chars = _new_column(), _new_column()
    cut = line_templates.drop_recurring_lines(docs.withColumn(chars, F.length("text")), into=dropped)
    whole_enough = (F.length(F.trim("text")) > 0) & (100 * F.length("text") >= MIN_REST_PERCENT * F.col(chars))
    return cut.where((F.col(dropped) == 0) | whole_enough).drop(dropped, chars)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, and all without an id.

    Of several rows with that id, the one with the smallest text stays."""
    prints = simhash.near_duplicates(simhash.add_fingerprints(docs.select("doc_id", "text")).drop("text"))
    kept = prints.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    once = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    several = docs.join(kept.where("rows > 1"), "doc_id", "left_semi")
    row = F.min_by(F.struct(*docs.columns), F.struct(F.col("text").isNotNull(), "text")).alias("row")
    return once.unionByName(several.groupBy("doc_id").agg(row).select("row.*")).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items; empty ones repeat nothing."""
    match = _new_column()
    found = decontaminate.find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), into=match)
    return found.where(~decontaminate.contaminated(match)).drop(match)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left; an empty text has none."""
    return byte_bpe.encode_texts(docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table stays under the storage root."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = storage_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

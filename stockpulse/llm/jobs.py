"""Corpus jobs, each ``job(spark, data_dir)`` over the whole tables of a data folder.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
The jobs report ids and digests, which are easy to compare between runs; the operators they
call return the texts, spans and token ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import byte_bpe, decontaminate, fill_in_middle, line_templates, main_text, pivot_index, quality_rules, sharding, simhash, token_counts

N_SHARDS = 16
#: Texts with more tokens than this do not fit the training window.
MAX_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, on which classifiers are judged."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def quality_ensemble(spark: SparkSession, data_dir: str) -> quality_rules.RuleEnsemble:
    """Quality rules fitted on the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return quality_rules.fit_rules(_table(spark, data_dir, "documents"), labels)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards that each match the mixture of sources."""
    slim = _table(spark, data_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.interleave(slim, "doc_id", "source", N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules fitted on three quarters of the labels."""
    score = quality_ensemble(spark, data_dir).score(F.col("text"))
    scored = _table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_rules.THRESHOLD).cast("int"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label; the one with the smallest id of a group is kept."""
    found = pivot_index.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template an earlier document already has."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "dropped_lines")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates it is in."""
    prints = simhash.add_fingerprints(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return simhash.near_duplicates(prints).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every document, with digests of its ids and of the bytes they decode to."""
    return byte_bpe.digest_tokens(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "tokens.*")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items those are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "benchmark_match.n_words", "benchmark_match.n_hit", F.size("benchmark_match.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_match.item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the training window."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def make_infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of every document, with digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))

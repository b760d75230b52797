"""The corpus pipeline as a whole, and its stages on documents made up for the test."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockpulse.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _dropped string, _match string"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", 1, "own", "own") for i, t in zip(ids, texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bcdfglmnrst") for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_copies_go_as_whole_documents(spark):
    """Two documents of forty lines that differ in one, a repeated row, and nulls."""
    lines = [prose(i, 12) for i in range(40)]
    first, copy, other = "\n".join(lines), "\n".join([*lines[:20], prose("new", 12), *lines[21:]]), prose("other", 80)
    docs = documents(spark, [first, copy, other, other, None, "", other], [1, 2, 3, 3, 4, 5, None])
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert cut.columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each(spark, cut, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, other), (1, first), (3, other), (4, "")]
    assert {(r._dropped, r._match) for r in kept} == {("own", "own")}


def test_near_dedup_keeps_documents_without_an_id(spark):
    text = "one text that stands in all of the documents of this small table"
    docs = documents(spark, [text, text, text, "another"], [1, 2, None, None])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "another"), (0, text), (1, text)]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_from_documents_to_token_ids(spark, odd_dir, rows):
    """Real tables with nulls and repeated rows, and the same without any document."""
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("labels", "benchmark"):
        os.symlink(f"{odd_dir}/{table}.parquet", f"{data}/{table}.parquet")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("own"))
    (docs if rows == "odd" else docs.limit(0)).write.parquet(f"{data}/documents.parquet")
    found = corpus_pipeline.run(spark, data)
    assert found.columns == ["doc_id", "source", "lang", "token_ids"]
    ids = [r.doc_id for r in found.select("doc_id").collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and (0 < len(ids) < docs.count() if rows == "odd" else not ids)
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode_ids(found).collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert all(len(text) <= len(whole[key] or "") for key, text in decoded.items() if ids.count(key) == 1 and whole.get(key))

"""Token counts without token ids: count the pieces of each distinct pre-token once.

A pre-token is what the tokenizer splits a normalised text into before it looks up pieces:
a run of letters, a digit, a run of marks. Tokens never cross its ends, so a document's
count is the sum, over its distinct pre-tokens, of frequency times pieces. The pieces of a
pre-token are counted once for the whole corpus. The most frequent ones go to every executor;
the rest, which are spread thinly over the documents, are joined by a shuffle.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockpulse.llm.groups import written

#: Vocabulary file in the folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"
#: Pre-tokens counted in place, and the longest of them in characters: at most some 40 MB.
FREQUENT_UNITS, FREQUENT_LENGTH = 200_000, 40
#: Words whose pre-tokens a worker remembers.
REMEMBERED_WORDS = 50_000

_ODD_SPACE = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


#: Pre-tokens of lower-case words of printable ASCII, in which all versions of Unicode agree.
_ASCII_UNITS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def words(text: str | None) -> list[str]:
    """The parts of a text between white space, as the tokenizer sees white space."""
    if not text:
        return []
    if _ODD_SPACE.search(text):  # control characters that str.split() takes for spaces
        return [w for w in _SPACE.split(text) if w]
    return text.split()


class PreTokens:
    """Pre-tokens of texts as the vocabulary's tokenizer makes them.

    They never reach over white space, so each distinct word of a text is split once: an ASCII
    word here, any other by the tokenizer's own normaliser and splitter. Special
    strings of the vocabulary are found before normalisation and stand for one token each."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self._short_word = lru_cache(REMEMBERED_WORDS)(self._split)

    def _split(self, word: str) -> tuple[str, ...]:
        units: list[str] = []
        for part in self._special.split(word) if self._special else [word]:
            if part in self.special:
                units.append(part)
            elif part.isascii() and part.isprintable():
                units += _ASCII_UNITS.findall(part.lower())
            else:
                part = self.tokenizer.normalizer.normalize_str(part)
                units += [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return tuple(units)

    def count(self, word_counts: Counter) -> dict[str, int]:
        """How often each pre-token stands in the counted words."""
        units: dict[str, int] = {}
        for word, n in word_counts.items():
            if word.isascii() and word.isalpha():
                word = word.lower()
                units[word] = units.get(word, 0) + n
                continue
            for unit in (self._short_word if len(word) <= FREQUENT_LENGTH else self._split)(word):
                units[unit] = units.get(unit, 0) + n
        return units

    def pieces(self, unit: str) -> int:
        return 1 if unit in self.special else len(self.tokenizer.model.tokenize(unit))


@lru_cache(maxsize=2)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def _frequent(vocabulary: DataFrame, most: int) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens, ``most`` at the most.

    They are counted by level of frequency first, so only those that are wanted leave the executors."""
    short = vocabulary.where(F.length("unit") <= FREQUENT_LENGTH).withColumn("level", F.floor(4 * F.log2("n")))
    lowest, total = None, 0
    for level, n in sorted(map(tuple, short.groupBy("level").count().collect()), reverse=True):
        total += n
        if total > most:
            break
        lowest = level
    if lowest is None:
        return {}
    return {r[0]: r[1] for r in short.where(F.col("level") >= lowest).select("unit", "pieces").collect()}


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None,
                 frequent: int = FREQUENT_UNITS) -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``, both long.

    A null or empty text has no bytes and no tokens. Rows that agree in key and text are
    counted once each and all kept; a key with several texts gives a row for each. Special
    strings in a text count as the vocabulary's tokenizer takes them by default. An empty table
    gives an empty result. Only ``key`` and ``text`` are read.
    """
    file = path or vocabulary_path()
    spark = docs.sparkSession

    def distinct_units(batches):
        for batch in batches:
            found = Counter()
            for t in batch["text"]:
                found.update(words(t.as_py()))
            seen = pre_tokens(file).count(found)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["unit", "n"])

    @F.pandas_udf("int")
    def pieces(column: pd.Series) -> pd.Series:
        return column.map(pre_tokens(file).pieces).astype("int32")

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vocabulary = written(
        source.select("text").mapInArrow(distinct_units, "unit string, n long")
        .groupBy("unit").agg(F.sum("n").alias("n")).withColumn("pieces", pieces("unit"))
    )
    known = spark.sparkContext.broadcast(_frequent(vocabulary, frequent))

    @F.pandas_udf("n_tokens long, rest array<struct<unit: string, n: int>>")
    def count_known(texts: pd.Series) -> pd.DataFrame:
        table, sums, rest = known.value, [], []
        for t in texts:
            total, other = 0, []
            for unit, n in pre_tokens(file).count(Counter(words(t))).items():
                if (p := table.get(unit)) is None:
                    other.append({"unit": unit, "n": n})
                else:
                    total += n * p
            sums.append(total)
            rest.append(other)
        return pd.DataFrame({"n_tokens": sums, "rest": rest})

    counted = source.select(
        "key", F.xxhash64("text").alias("text_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_known("text").alias("c"),
    )
    # One row for the known pre-tokens (unit null, copies 1) and one for each other one.
    parts = counted.select(
        "key", "text_hash",
        F.explode(F.concat(
            F.array(F.struct(F.lit(None).cast("string").alias("unit"), F.lit(1).alias("n"), F.col("c.n_tokens").alias("known"), F.col("n_bytes"))),
            F.transform("c.rest", lambda r: F.struct(r.unit.alias("unit"), r.n.alias("n"), F.lit(None).cast("long").alias("known"), F.lit(None).cast("long").alias("n_bytes"))),
        )).alias("p"),
    ).select("key", "text_hash", "p.*")
    # Null units never match, so they are spread by a join key of their own.
    sums = (
        parts.withColumn("unit", F.coalesce("unit", F.concat(F.lit(" "), F.col("text_hash").cast("string"))))
        .join(vocabulary.select("unit", "pieces"), "unit", "left")
        .groupBy("key", "text_hash")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum(F.coalesce("known", F.col("n") * F.col("pieces"))).alias("total"), F.count("known").alias("copies"))
    )
    return (
        sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("key").alias(key), "n_bytes", F.expr("total div copies").alias("n_tokens"))
    )

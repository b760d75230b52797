"""Line dedup by log templates: drop lines whose template recurs across documents.

Lines descend a tree of fixed depth: by their number of tokens, then by their leading tokens.
Tokens with digits are variable fields from the start, if the line has enough words besides; rows of
numbers recur only as they are. Only leaves with lines of several documents
are looked at further. There, a line takes part in several templates: its
tokens as they are, and its tokens with one fifth of the rest generalised to a variable
field. Two lines of a leaf that agree but for such a field share a template, so each
template is one key, and counting documents for each key replaces comparing lines.

Long lines may differ in any places. Each is compared with the earliest line that has the same
few tokens in the same place, for several places, and recurs if enough of their tokens are equal. Lines
that are unlike the earliest are compared with each other, so that it hides no other template.
"""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.groups import block_pairs, written
from stockpulse.session import cut_lineage

#: Leading tokens that lead to a leaf, after the number of tokens.
LEADING = 3
#: The tokens after them fall into so many fields, of which one may vary.
FIELDS = 5
#: Lines of fewer tokens are common in ordinary prose, so they are templates only from so many copies on.
MIN_TOKENS, SHORT_COPIES = 4, 10
#: Different words for each other token that a template needs; with fewer, its numbers are what the line says.
WORDS = 1.5
#: From so many tokens after the leading ones, lines are also compared token by token.
LONG = 20
#: Share of the constant tokens that two long lines of one template have in common.
SIMILAR = 0.7
#: Places where long lines are looked up, and the tokens read at each.
PLACES, RUN = 8, 4

_DIGIT, _LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z\x80-\xff]")
#: The code of a variable field.
_FIELD = 0
#: Array types of token codes. Two bytes do for long lines, which match if a token differs.
_SHORT_LINE, _LONG_LINE = "I", "H"


def token_codes(line: str) -> array:
    """A code for each token of a line; short lines have codes of their exact tokens.

    A line of numbers with few words gets a digest of its exact tokens, which reads as a line of
    four tokens and so has no variable field.
    """
    raw = line.encode("utf-8", "replace")
    tokens = raw.split()
    codes = array(_SHORT_LINE, map(crc32, tokens))
    if len(tokens) < MIN_TOKENS:
        return codes
    fields = [i for i, t in enumerate(tokens) if _DIGIT.search(t)] if _DIGIT.search(raw) else []
    if fields:
        words = {t for t in tokens if _LETTER.search(t) and not _DIGIT.search(t)}
        others = sum(1 for t in tokens if _DIGIT.search(t) or not _LETTER.search(t))
        if len(words) < WORDS * others:
            return array(_SHORT_LINE, xxhash.xxh3_128_digest(b" ".join(tokens)))
    if len(tokens) >= LEADING + LONG:
        codes = _halved(codes)
    for i in fields:
        codes[i] = _FIELD
    return codes


def _halved(codes: array) -> array:
    """Codes of two bytes, none of them that of a variable field."""
    return array(_LONG_LINE, np.maximum(np.frombuffer(codes, dtype=np.uint32).astype(np.uint16), 1).tobytes())


def _pack(codes: array) -> bytes:
    return codes.typecode.encode() + codes.tobytes()


def _unpack(packed: bytes) -> array:
    return array(chr(packed[0]), packed[1:])


def _key(codes: array, n: int, kind: int) -> int:
    h = xxhash.xxh3_64_intdigest(b"%d %d " % (n, kind) + codes.tobytes())
    return h - (h >> 63 << 64)


def _leaf(codes: array) -> int:
    return _key(codes[:LEADING], len(codes), 0)


def leaves_of(text: str | None) -> list[dict]:
    """The leaf of each line that isn't blank, and how many copies make it a template.

    It depends on the number of tokens and the first few, so the others are only counted."""
    found = []
    for line in (text or "").split("\n"):
        raw = line.encode("utf-8", "replace")
        tokens = raw.split()
        if not tokens:
            continue
        if _DIGIT.search(raw):
            leaf = _leaf(token_codes(line))
        else:
            head = array(_SHORT_LINE, map(crc32, tokens[:LEADING]))
            leaf = _key(_halved(head) if len(tokens) >= LEADING + LONG else head, len(tokens), 0)
        found.append({"leaf": leaf, "least": SHORT_COPIES if len(tokens) < MIN_TOKENS else 2})
    return found


def _has_words(codes: array) -> bool:
    """Whether enough constant tokens stand beside the variable fields."""
    fields = codes.count(_FIELD)
    return not fields or len(set(codes)) - 1 >= WORDS * fields


def _template_keys(codes: array) -> list[int]:
    n = len(codes)
    if not n:
        return []
    keys = [_key(codes, n, 0)]
    if (rest := n - LEADING) >= 2 * FIELDS:  # else a field would be most of what tells lines apart
        cuts = [LEADING + rest * i // FIELDS for i in range(FIELDS + 1)]
        left = [codes[:a] + codes[b:] for a, b in zip(cuts, cuts[1:])]
        keys += [_key(c, n, i) for i, c in enumerate(left, 1) if _has_words(c)]
    return keys


def template_keys(line: str) -> list[int]:
    """Keys of the templates of a line, as signed 64-bit numbers; none for a blank one."""
    return _template_keys(token_codes(line))


def _place_keys(codes: array) -> list[int]:
    """Keys under which a long line finds lines of its leaf to be compared with."""
    n = len(codes)
    if n - LEADING < LONG:
        return []
    starts = [LEADING + (n - LEADING - RUN) * i // (PLACES - 1) for i in range(PLACES)]
    return [_key(codes[:LEADING] + codes[s : s + RUN], n, -1 - i) for i, s in enumerate(starts)]


def similar(a: array, b: array) -> bool:
    """Whether two lines of equal length, as token codes, have enough constant tokens in common."""
    x, y = np.asarray(a), np.asarray(b)
    constant = (x != _FIELD) | (y != _FIELD)
    return int((constant & (x == y)).sum()) >= SIMILAR * int(constant.sum())


def _recurring_in_group(docs: np.ndarray, own: np.ndarray, codes: np.ndarray, both: bool) -> np.ndarray:
    """Which lines of a group are like a line of an earlier document.

    ``both``: the group joins two blocks, and lines of the same block are compared elsewhere."""
    found = np.zeros(len(docs), dtype=bool)
    for i, line in enumerate(codes):
        other = np.flatnonzero((docs < docs[i]) & (own != own[i]) if both else docs < docs[i])
        constant = (codes[other] != _FIELD) | (line != _FIELD)
        found[i] = (((codes[other] == line) & constant).sum(axis=1) >= SIMILAR * constant.sum(axis=1)).any()
    return found


def _recurring_in_pack(pack: pd.DataFrame) -> pd.DataFrame:
    lines = []
    for (_, _, lo, hi), group in pack.groupby(["place", pack["codes"].map(len), "lo", "hi"], sort=False):
        if len(group) > 1:
            codes = np.stack([np.asarray(_unpack(c)) for c in group["codes"]])
            lines.append(group[_recurring_in_group(group["doc"].to_numpy(), group["own"].to_numpy(), codes, lo != hi)])
    return pd.concat(lines)[["doc", "line"]] if lines else pack[["doc", "line"]][:0]


def recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines that repeat a template of an earlier document: ``key`` and ``lines`` (their
    numbers from 0, ascending). The document with the smallest key keeps its lines.

    Documents without such lines are absent. Rows with a null key are never named, nor do they
    make others recur; rows that agree in their key count as one document.
    """

    @F.pandas_udf("array<struct<line: int, leaf: long, codes: binary>>")
    def coded_lines(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"line": i, "leaf": _leaf(c), "codes": _pack(c)} for i, line in enumerate((t or "").split("\n")) if (c := token_codes(line))]
                          for t in texts], dtype=object)

    @F.pandas_udf("array<struct<leaf: long, least: int>>")
    def leaves_in(texts: pd.Series) -> pd.Series:
        return pd.Series([leaves_of(t) for t in texts], dtype=object)

    @F.pandas_udf("array<long>")
    def templates(codes: pd.Series) -> pd.Series:
        return pd.Series([_template_keys(_unpack(c)) for c in codes], dtype=object)

    @F.pandas_udf("array<long>")
    def places(codes: pd.Series) -> pd.Series:
        return pd.Series([_place_keys(_unpack(c)) for c in codes], dtype=object)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(_unpack(x), _unpack(y)) for x, y in zip(a, b)], dtype=bool)

    few = F.length("codes") < 1 + 4 * MIN_TOKENS  # a byte for the type and four for each token

    def shared(rows: DataFrame, by: str) -> DataFrame:
        found = rows.groupBy(by).agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"), F.max("least").alias("least"))
        return found.where("first < last and n >= least").drop("last", "n", "least")

    # The codes of all lines are made for the lines in shared leaves only after those are known.
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    leaves = cut_lineage(shared(named.select("doc", F.explode(leaves_in("text")).alias("l")).select("doc", "l.*"), "leaf").select("leaf"))
    coded = named.select("doc", F.explode(coded_lines("text")).alias("l")).select("doc", "l.line", "l.leaf", "l.codes")
    lines = cut_lineage(coded.join(leaves, "leaf", "left_semi").drop("leaf").withColumn("least", F.when(few, SHORT_COPIES).otherwise(2)))

    keyed = lines.select("doc", "line", "least", F.explode(templates("codes")).alias("template"))
    same = cut_lineage(keyed.join(cut_lineage(shared(keyed, "template")), "template").where("doc > first").select("doc", "line").distinct())

    # Only lines without an earlier copy are compared, so a line that stands everywhere is compared once.
    long = lines.where(F.startswith("codes", F.lit(_LONG_LINE.encode()))).join(same, ["doc", "line"], "left_anti")
    placed = cut_lineage(long.select("doc", "line", F.explode(places("codes")).alias("place")))
    earliest = cut_lineage(placed.groupBy("place").agg(F.min(F.struct("doc", "line")).alias("e"), F.max("doc").alias("last")).where("e.doc < last"))
    pairs = placed.join(earliest, "place").where("doc > e.doc").select("doc", "line", F.col("e.doc").alias("doc0"), F.col("e.line").alias("line0")).distinct()
    codes0 = lines.select(F.col("doc").alias("doc0"), F.col("line").alias("line0"), F.col("codes").alias("codes0"))
    close = cut_lineage(pairs.join(lines, ["doc", "line"]).join(codes0, ["doc0", "line0"]).where(alike("codes", "codes0")).select("doc", "line").distinct())

    # What is like none of the earliest lines may still be like each other.
    left = cut_lineage(placed.join(close, ["doc", "line"], "left_anti"))
    several = left.groupBy("place").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("place")
    rest = written(left.join(several, "place", "left_semi").join(lines.select("doc", "line", "codes"), ["doc", "line"]))
    others = block_pairs(rest.withColumn("at", F.xxhash64("doc", "line")), ["place"], "at")
    kind = docs.schema[key].dataType.simpleString()
    unlike = others.groupBy("pack").applyInPandas(_recurring_in_pack, f"doc {kind}, line int")
    return same.unionByName(close).unionByName(unlike).groupBy(F.col("doc").alias(key)).agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "dropped_lines") -> DataFrame:
    """Remove recurring lines from ``text`` and add how many went as ``into`` (int).

    Every row stays, in any state: one that loses all its lines has an empty text. A null
    text stays null, other texts without recurring lines stay as they are. Rows with equal keys lose the
    union of their recurring lines. Other columns pass through; one named like ``into`` is replaced.
    """
    found = recurring_lines(docs, key, text).withColumnRenamed("lines", "_lines")
    joined = docs.drop(into).join(found, key, "left")
    kept = F.filter(F.split(F.col(text), "\n", -1), lambda _, i: ~F.array_contains("_lines", i))
    return (
        joined.withColumn(into, F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")))
        .withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .drop("_lines").select(*[c for c in docs.columns if c != into], into)
    )

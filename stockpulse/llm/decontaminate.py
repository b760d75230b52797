"""Benchmark decontamination: find benchmark passages in documents with one automaton.

Test questions and answers are normalised to words and cut into windows of consecutive
words. All windows form one Aho-Corasick automaton; every document is scanned once, and
matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.groups import written

#: Words of one window; a shorter item is one window of its own length.
WINDOW = 13
#: A document is contaminated when at least this share of its words lies in windows.
MIN_SHARE_PERCENT = 5
#: Characters of the benchmark that one automaton holds.
AUTOMATON_CHARS = 50_000_000

MATCH = ("n_words long, n_hit long, item_ids array<string>, runs array<struct<first: int, end: int>>, "
         "spans array<struct<start: int, end: int>>")

#: A-Z become lower case, other ASCII but digits and a-z separates words, the rest stays.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS)


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Windows as byte strings between spaces; each leads to its length and its items."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = _normalised(text).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            found.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item_id)
    if not found:
        return None
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton | None, ids: list[str] = (), runs: list[dict] = ()) -> tuple[int, list[str], list[dict]]:
    """Number of words, ids of the items found, and runs of words inside windows (first, end).

    ``ids`` and ``runs`` of an earlier scan with other items are joined with those of this one."""
    words = _normalised(text).split()
    if not words or automaton is None:
        return len(words), list(ids), list(runs)
    joined = f" {b' '.join(words).decode('latin-1')} "
    hit, found, spaces, at = bytearray(len(words)), set(ids), 0, 0
    for run in runs:
        hit[run["first"] : run["end"]] = b"\x01" * (run["end"] - run["first"])
    for end, (n, which) in automaton.iter(joined):
        spaces, at = spaces + joined.count(" ", at, end), end
        hit[spaces - n : spaces] = b"\x01" * n
        found |= which
    return len(words), sorted(found), [{"first": m.start(), "end": m.end()} for m in re.finditer(rb"\x01+", bytes(hit))]


def character_spans(text: str | None, runs: list[dict]) -> list[dict]:
    """Start and end characters, in the original text, of runs of words."""
    if not len(runs):
        return []
    where = [m.span() for m in _WORD.finditer(_normalised(text))]
    raw, spans, at, chars = text.encode("utf-8", "surrogatepass"), [], 0, 0
    for run in runs:
        ends = []
        for byte in (where[run["first"]][0], where[run["end"] - 1][1]):
            chars, at = chars + len(raw[at:byte].decode("utf-8", "surrogatepass")), byte
            ends.append(chars)
        spans.append({"start": ends[0], "end": ends[1]})
    return spans


def _shares(benchmark: DataFrame, most: int) -> list[tuple[tuple[str, str], ...]]:
    """The items in shares of about ``most`` characters; a longer item has one of its own."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").distinct()
    shares, size = [[]], 0
    for item in sorted(tuple(r) for r in rows.collect()):
        if shares[-1] and size + len(item[1]) > most:
            shares.append([])
            size = 0
        shares[-1].append(item)
        size += len(item[1])
    return [tuple(share) for share in shares]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "benchmark_match",
                   window: int = WINDOW, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add a struct column ``into`` with what each document shares with the benchmark.

    Fields: ``n_words``, ``n_hit`` (words inside any window), ``item_ids`` (sorted strings), ``runs``
    (first and end word of each stretch of them) and ``spans`` (its start and end characters in the original text). A null or wordless text
    has no words and no hits. Items without words match nothing; items without an id count
    as id ''. Repeated items and rows count as they are. An empty benchmark leaves every
    document without hits. Other columns pass through; one named like ``into`` is replaced.

    The benchmark is a fixed test set and goes to every executor, ``automaton_chars`` at a time: a
    larger one is searched for in several passes over the documents, each written and read again.
    """

    def matched(texts: pd.Series, automaton: ahocorasick.Automaton | None, ids, runs) -> pd.DataFrame:
        found = [(t, *scan(t, automaton, *before)) for t, *before in zip(texts, ids, runs)]
        rows = [(n, sum(r["end"] - r["first"] for r in hit), items, hit, character_spans(t, hit)) for t, n, items, hit in found]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "runs", "spans"])

    def search(items: tuple[tuple[str, str], ...], first: bool):
        @F.pandas_udf(MATCH)
        def begin(texts: pd.Series) -> pd.DataFrame:
            return matched(texts, _automaton(items, window), repeat(()), repeat(()))

        @F.pandas_udf(MATCH)
        def go_on(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            return matched(texts, _automaton(items, window), before["item_ids"], before["runs"])

        return begin(F.col(text)) if first else go_on(F.col(text), F.col(into))

    found = docs
    for i, items in enumerate(_shares(benchmark, automaton_chars)):
        found = (written(found) if i else found).withColumn(into, search(items, i == 0))
    return found


def contaminated(match: str = "benchmark_match", percent: int = MIN_SHARE_PERCENT) -> Column:
    """True where at least ``percent`` of a document's words lie in benchmark windows."""
    return (F.col(f"{match}.n_hit") > 0) & (100 * F.col(f"{match}.n_hit") >= percent * F.col(f"{match}.n_words"))

"""Fill-in-the-middle examples, cut through a learned index of token boundaries.

The offsets of a text's token boundaries grow almost linearly with their rank. The index keeps a
few straight segments that predict every offset within a fixed error, and the
small difference of each prediction. A cut at any rank is then predicted and corrected exactly,
without reading the text again. One index serves any number of cuts, seeds and epochs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and percent of those that begin with the suffix.
RATE, SUFFIX_FIRST = 50, 80
#: Largest error of a segment before its slope is rounded; the rest must fit a signed byte.
ERROR = 100
#: Slopes are whole numbers of 1 / 2**SHIFT characters, so that all machines predict alike.
SHIFT = 16
#: Boundaries of one segment at the most: rounding its slope then costs 8 characters.
LONGEST = 1 << 20

INDEX = "struct<n: long, segments: array<struct<rank: long, offset: long, slope: long>>, residuals: array<tinyint>>"


def boundaries(text: str) -> np.ndarray:
    """Offsets, in characters, of the start of a text and of the end of each token.

    A token is a run of visible characters with the ASCII white space before it; white space at the end
    of a text is a token too."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    space = (chars == 32) | (chars - np.uint32(9) < 5)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.concatenate([[0], ends, [len(chars)] if len(chars) else []]).astype(np.int64)


def fit_segments(offsets: np.ndarray, error: int = ERROR) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Segments (first rank, its offset, slope) and what each prediction lacks.

    Each segment is as long as one line through its first point can stay within ``error``."""
    segments, residuals, at, size = [], np.zeros(len(offsets), dtype=np.int8), 0, 1024
    while at < len(offsets):
        while True:
            steps = np.arange(1, min(size, LONGEST, len(offsets) - at))
            rise = offsets[at + 1 : at + 1 + len(steps)] - offsets[at]
            low, high = np.maximum.accumulate((rise - error) / steps), np.minimum.accumulate((rise + error) / steps)
            beyond = np.flatnonzero(low > high)
            if len(beyond) or size >= LONGEST or at + size >= len(offsets):
                break
            size *= 2
        n = int(beyond[0]) if len(beyond) else len(steps)
        slope = round((low[n - 1] + high[n - 1]) / 2 * 2**SHIFT) if n else 0
        segments.append((at, int(offsets[at]), slope))
        residuals[at + 1 : at + 1 + n] = rise[:n] - (slope * steps[:n] >> SHIFT)
        at, size = at + 1 + n, max(1024, 2 * n)
    return segments, residuals


def index_boundaries(docs: DataFrame, text: str = "text", into: str = "boundary_index") -> DataFrame:
    """Add the index of each whole text's token boundaries, from rank 0 to its number of tokens ``n``.

    A null or empty text has no tokens and one boundary, 0. Other columns pass through; one named
    like ``into`` is replaced."""

    @F.pandas_udf(INDEX)
    def index(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            offsets = boundaries(t or "")
            segments, residuals = fit_segments(offsets)
            rows.append((len(offsets) - 1, [dict(zip(("rank", "offset", "slope"), s)) for s in segments], residuals))
        return pd.DataFrame(rows, columns=["n", "segments", "residuals"])

    return docs.withColumn(into, index(F.col(text)))


def offset_at(index: str, rank: Column) -> Column:
    """Exact offset of the boundary with this rank: the segment's prediction and its correction."""
    segment = F.element_at(F.filter(f"{index}.segments", lambda s: s["rank"] <= rank), -1)
    predicted = segment["offset"] + F.shiftright(segment["slope"] * (rank - segment["rank"]), SHIFT)
    return predicted + F.get(f"{index}.residuals", rank.cast("int"))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange part of the texts so that a model learns to fill in their middle.

    Adds ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Two cuts between tokens, drawn
    from the ``seed`` and the ``key`` alone, give prefix, middle and suffix, any of which may be empty. Form ``psm`` is
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle; ``spm`` begins with ``<S>`` suffix. Form ``plain`` is the
    text as it is, its numbers of characters null: empty and null texts (output ''), texts that hold one of the marks, and all but ``rate`` percent
    of the others. Rows with equal keys are cut at the same draws, a null key counts as ''.
    Other columns pass through; those named like a result are replaced.
    """
    results = ["n", "form", "prefix_chars", "middle_chars", "output"]
    if clash := {key, text} & set(results):
        raise ValueError(f"rename the input column {clash.pop()!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    whole, n = F.coalesce(F.col(text), F.lit("")), F.col("_index.n")
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    cut = index_boundaries(docs.drop(*results), text, "_index").withColumn("_digest", digest)
    cut = cut.withColumn("_draws", F.array_sort(F.array(draw(0) % (n + 1), draw(1) % (n + 1)))).withColumn(
        "form", F.when((whole == "") | marked | (draw(2) % 100 >= rate), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    rearranged = F.col("form") != "plain"
    placed = cut.withColumn("prefix_chars", F.when(rearranged, offset_at("_index", F.col("_draws")[0]))).withColumn(
        "middle_chars", F.when(rearranged, offset_at("_index", F.col("_draws")[1]) - F.col("prefix_chars")))
    a, b = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle, suffix = F.substring(whole, F.lit(1), a), F.substring(whole, a + 1, b), F.substring(whole, a + b + 1, F.length(whole))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    return placed.withColumn("n", n).withColumn("output", output).select(*[c for c in docs.columns if c not in results], *results)


def restore(form: Column, output: Column) -> Column:
    """The original text, from an example and its form."""
    between = lambda start, end: F.substring_index(F.substring_index(output, start, -1), end, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )

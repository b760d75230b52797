"""Byte-level BPE over a tree: encode halves, then repair the seam between them.

Tokens of a text form a monoid: the tokens of two neighbours give those of their
concatenation once the tokens around the seam are encoded again. A token never runs from a
visible character into the white space after it, and splitting looks only ahead. So
tokens before the last such place on the left, and after the first one on the right,
cannot change: the window between the two places is encoded afresh, and it grows until it
holds them. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is split before merging, as the vocabulary's users do.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are leaves, encoded at once.
LEAF = 1024
#: Rank file in the folder of tokenizers.
RANKS = "byte_bpe_50k.tiktoken"

_SEAM = re.compile(r"\S(?=[ \n])")


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, enc: tiktoken.Encoding, leaf: int = LEAF) -> np.ndarray:
    """Token ids of ``text``, equal to those of encoding it whole."""
    if len(text) <= max(leaf, 1):
        return np.array(enc.encode_ordinary(text), dtype=np.int32)
    middle = len(text) // 2
    left, right = encode(text[:middle], enc, leaf), encode(text[middle:], enc, leaf)
    a, b = _last_seam(text[:middle]), middle + _first_seam(text[middle:])
    old_left, old_right = len(enc.encode_ordinary(text[a:middle])), len(enc.encode_ordinary(text[middle:b]))
    fresh = np.array(enc.encode_ordinary(text[a:b]), dtype=np.int32)
    return np.concatenate([left[: len(left) - old_left], fresh, right[old_right:]])


def _last_seam(text: str) -> int:
    """Start of the last white space after a visible character; 0 if there is none."""
    size = 64
    while True:
        start = max(0, len(text) - size)
        if found := [m.end() for m in _SEAM.finditer(text, start)]:
            return found[-1]
        if start == 0:
            return 0
        size *= 2


def _first_seam(text: str) -> int:
    """Start of the first white space after a visible character; the end if there is none."""
    found = _SEAM.search(text)
    return found.end() if found else len(text)


def decode(ids: np.ndarray, enc: tiktoken.Encoding, leaf: int = LEAF) -> bytes:
    if len(ids) <= max(leaf, 1):
        return enc.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(ids[:middle], enc, leaf) + decode(ids[middle:], enc, leaf)


def encode_texts(docs: DataFrame, text: str = "text", into: str = "token_ids", path: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as array<int>; a null or empty text has none.

    Special strings are ordinary text. Other columns pass through; one named like
    ``into`` is replaced. ``path`` is a rank file that every executor can open.
    """
    file = path or ranks_path()

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        enc = encoding(file)
        return pd.Series([encode(t or "", enc) for t in texts], dtype=object)

    return docs.withColumn(into, ids(F.col(text)))


def decode_ids(docs: DataFrame, ids: str = "token_ids", into: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the bytes that an array of token ids stands for; null ids give no bytes."""
    file = path or ranks_path()

    @F.pandas_udf("binary")
    def whole(values: pd.Series) -> pd.Series:
        enc = encoding(file)
        return pd.Series([decode(np.asarray(v if v is not None else [], dtype=np.int32), enc) for v in values], dtype=object)

    return docs.withColumn(into, whole(F.col(ids)))


def digest_tokens(docs: DataFrame, text: str = "text", into: str = "tokens", path: str | None = None) -> DataFrame:
    """Add a struct that tells whether two runs encode and decode each whole text alike.

    Fields: ``n_tokens``, ``ids_sha256`` (decimal ids joined by spaces) and ``decoded_sha256`` (the bytes that the
    ids decode to). A text is encoded once, and its ids leave the task only as digests. A null text
    counts as empty; other columns pass through, and one named like ``into`` is replaced.
    """
    file = path or ranks_path()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        enc, rows = encoding(file), []
        for t in texts:
            ids = encode(t or "", enc)
            written = " ".join(map(str, ids.tolist())).encode()
            rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decode(ids, enc)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(into, digests(F.col(text)))

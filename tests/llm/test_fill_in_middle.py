"""Fill-in-the-middle cuts against plain ones, and the way back to the text."""

import hashlib
import random
import re

import numpy as np
import pytest

from stockpulse.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text):
    """The same example by cutting a list of tokens."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_cuts(spark, odd_texts):
    # Invented texts, some of words of very unlike length and some with marks or parts of them.
    rng = random.Random(1)
    texts = odd_texts + ["<P>x", "a <M> b", "< P> <S <", " a\x0b\x1c b ", "x" * 70_000 + " y" * 5000 + " " * 3000 + "é z" * 2000]
    texts += ["".join(rng.choice(["a", "<", "S>", " ", "\n", "😀", "w" * rng.randrange(900)]) for _ in range(rng.randrange(400))) for _ in range(150)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "no key here", "x"), (5, texts[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fim.fill_in_middle(docs)
    found = made.withColumn("restored", fim.restore(made.form, made.output)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs.withColumnRenamed("text", "output"), text="output")


@pytest.mark.parametrize("seed", range(4))
def test_segments_give_every_boundary(seed):
    rng = np.random.default_rng(seed)
    steps = [rng.integers(1, 9, 50_000), rng.integers(1, 9, 3000) ** (1 + np.arange(3000) % 7), np.array([5]), np.full(3_000_000, 3)][seed]
    offsets = np.concatenate([[0], np.cumsum(steps)])
    segments, residuals = fim.fit_segments(offsets)
    starts = np.array([s[0] for s in segments])
    of = np.searchsorted(starts, np.arange(len(offsets)), side="right") - 1
    first, offset, slope = np.array(segments).T
    predicted = offset[of] + (slope[of] * (np.arange(len(offsets)) - first[of]) >> fim.SHIFT)
    assert (predicted + residuals == offsets).all()
    if seed in (0, 3):
        assert len(segments) < len(offsets) / 1000

"""Hard negatives and their bounds against brute force over small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import hard_negatives as hn


def plain_negatives(rows, is_anchor):
    """All scores of all anchors, sorted."""
    whole = [(i, k, [int(np.floor(256 * float(x))) for x in v], lab) for i, (k, v, lab, *_) in enumerate(rows)
             if None not in (k, v, lab) and len(v) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, key, v, label in whole:
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, j, lab) for j, k, w, lab in whole if j != i and len(w) == len(v))
        for ps, positive, _, _ in [s for s in scored if s[3] == label][:5]:
            inside = [s for s in scored if s[3] != label and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out += [(key, positive, n, s[1], -ps, -s[0]) for n, s in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(3, 50, 2), (4096, 8192, 128)])
def test_negatives_equal_brute_force(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHORS", "ROWS", "CHUNK"), blocks):
        monkeypatch.setattr(hn, name, size)
    # Random vectors around a few centres, copies, ties, short, odd and very long ones, repeated rows.
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 20)) + 0.5
    vectors = [*(centres[i % 6] + rng.normal(size=20) * 0.6 for i in range(260)), *(np.round(rng.normal(size=20)) for _ in range(60))]
    vectors += vectors[:12]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 4)), 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, 1, 1) for i, v in enumerate([None, [], [None] * 20, [float("nan")] * 20, [0.0] * 20, [1.0] * 3, [2.0] * 3, [-1.0] * 20, [1e6] * 20])]
    rows += [(1020, rows[0][1], None, 1), (None, rows[0][1], 1, 1), rows[0], rows[7], (1030, [0.5] * 3, 2, 1), (1040, [1.0] * 3, 1, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank int")
    found = hn.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda k: k % 10 == 0)
    for few in (table.limit(0), table.where("vec_id % 10 <> 0")):
        assert hn.mine_negatives(few, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 5, 16, 37, 64])
def test_bounds_hold_and_tighten(size):
    rng = np.random.default_rng(size)
    block = lambda n: np.floor(rng.normal(rng.normal(size=size), 1, size=(n, size)) * 256)
    a, b = block(30), block(40)
    exact, widths = a @ b.T, []
    pack = lambda v: dict(zip(("means", "deviations"), hn.summaries(v))) | {"length": -(-size // hn.SEGMENTS)}

    def check(low, high):
        assert (low <= exact).all() and (exact <= high).all()
        widths.append((high - low).mean())
        return np.ones_like(low, dtype=bool)

    hn.open_pairs(pack(a), pack(b), np.ones(exact.shape, dtype=bool), check)
    assert widths == sorted(widths, reverse=True)

"""SimHash near-duplicates by the generalised pigeonhole principle.

A document's fingerprint has 64 bits. Fingerprints within ``distance`` bits of each other
are links. The bits are grouped into parts, correlated bits together; part i gets a threshold
t_i, and if the thresholds sum to distance - parts + 1, any two linked fingerprints are within
t_i of each other in some part i. Dynamic programming picks the thresholds that make the
fewest candidates, as estimated on a sample. The sample steers the speed only: links
are complete for any grouping and thresholds. Candidates are verified by their whole fingerprints.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.groups import block_pairs, components, local_roots
from stockpulse.session import cut_lineage

#: Words of a shingle, seed of its hash, and bits that linked fingerprints may differ in.
SHINGLE, SEED, DISTANCE = 3, 42, 3
#: Distinct fingerprints that the grouping of bits and the thresholds are estimated on.
SAMPLE = 2_000
#: Widest threshold of a part: its keys grow as the part's bits to this power.
MAX_THRESHOLD = 2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """Majority bits over the hashes of all word shingles, repeats included; 0 without words.

    A-Z are lower-cased; ASCII white space separates words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for texts of any length
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint", shingle: int = SHINGLE) -> DataFrame:
    """Add the fingerprint of each whole text as a long (the 64 bits, signed)."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, prints(F.col(text)))


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Bits 0 to 63 in ``parts`` groups of about equal size, correlated bits together."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    spread = bits.std(axis=0)
    bits = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    like = np.abs(bits.T @ bits)
    left, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        group = [max(left, key=lambda b: like[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: like[b, group].sum()))
        groups.append(sorted(group))
        left = [b for b in left if b not in group]
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, each from -1 (part not probed) on, that sum to ``total``.

    ``costs[i][t + 1]`` is the cost of threshold t in part i."""

    @lru_cache(maxsize=None)
    def best(i: int, rest: int) -> tuple[float, tuple[int, ...]]:
        if i == len(costs):
            return (0.0, ()) if rest == 0 else (float("inf"), ())
        options = []
        for t in range(-1, len(costs[i]) - 1):
            cost, more = best(i + 1, rest - t)
            options.append((costs[i][t + 1] + cost, (t, *more)))
        return min(options)

    cost, thresholds = best(0, total)
    return cost, list(thresholds)


def plan_probes(sample: np.ndarray, n: int, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(part, mask) of every probe: fingerprints that agree in the masked bits are candidates.

    A part of w bits with threshold t has a mask for each choice of t bits to leave out,
    so exactly the pairs within t bits in that part agree in one of them. All numbers of parts
    up to distance + 1 are costed for ``n`` fingerprints: one unit a key and one a candidate pair."""
    plans = []
    pairs = n * (n - 1) / 2
    a, b = np.triu_indices(len(sample), 1)
    differ = sample[a] ^ sample[b]
    for parts in range(1, distance + 2):
        groups, costs = group_bits(sample, parts), []
        for group in groups:
            apart = np.bitwise_count(differ & np.uint64(sum(1 << bit for bit in group)))
            row = [0.0]
            for t in range(min(MAX_THRESHOLD, distance) + 1):
                # One expected pair at least: a sample can't show rarer ones.
                share = (np.count_nonzero(apart <= t) + 2.0 ** -len(group) * len(differ)) / max(1, len(differ))
                row.append(_choices(len(group), t) * n + share * pairs)
            costs.append(row)
        cost, thresholds = allocate(costs, distance - parts + 1)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min((p for p in plans if p[0] < float("inf")), key=lambda p: p[0])
    probes = []
    for i, (group, t) in enumerate(zip(groups, thresholds)):
        if t >= 0:
            probes += [(i, sum(1 << bit for bit in group if bit not in out)) for out in combinations(group, t)]
    return probes


def _choices(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _links_in_groups(prints: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of linked fingerprints of the same group; rows are sorted by group."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    after = np.repeat(np.r_[starts[1:], len(group)], np.diff(np.r_[starts, len(group)])) - np.arange(len(group)) - 1
    found, at, step = [], np.flatnonzero(after > 0), 1
    while len(at):
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        found.append((close, close + step))
        step += 1
        at = at[after[at] >= step]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts[:0], starts[:0])


def near_duplicates(prints: DataFrame, key: str = "doc_id", into: str = "component_id", distance: int = DISTANCE) -> DataFrame:
    """Add to each row the smallest ``key`` reachable over links of ``fingerprint``.

    ``prints`` needs ``key`` and ``fingerprint`` (long) and should hold little else, since it is
    shuffled. Equal fingerprints are linked, that of wordless texts too. Rows with a null key get
    the component of their fingerprint but never name one. Repeated rows stay. An empty table
    gives an empty result.
    """
    rows = cut_lineage(prints.drop(into))
    classes = cut_lineage(rows.groupBy("fingerprint").agg(F.min(key).alias("node")))
    usable = classes.where(F.col("node").isNotNull() & F.col("fingerprint").isNotNull())
    sample = usable.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).select("fingerprint")
    sample = cut_lineage(sample).collect()
    if len(sample) < 2:
        return rows.join(classes.withColumnRenamed("node", into), "fingerprint", "left").select(*rows.columns, into)
    probes = plan_probes(np.array([r[0] for r in sample], dtype=np.int64).view(np.uint64), usable.count(), distance)
    signed = lambda v: v - (v >> 63 << 64)
    masks = F.array(*[F.struct(F.lit(i).alias("probe"), F.lit(signed(mask)).cast("long").alias("mask")) for i, (_, mask) in enumerate(probes)])
    keyed = usable.withColumn("p", F.explode(masks)).select("node", "fingerprint", F.xxhash64("p.probe", F.col("fingerprint").bitwiseAND(F.col("p.mask"))).alias("bucket"))

    def local_links(pack: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((pack["hi"], pack["lo"], pack["bucket"]))
        bucket, lo, hi = (pack[c].to_numpy()[order] for c in ("bucket", "lo", "hi"))
        group = np.cumsum(np.r_[False, (bucket[1:] != bucket[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])])
        a, b = _links_in_groups(pack["fingerprint"].to_numpy()[order].view(np.uint64), group, distance)
        node = pack["node"].to_numpy()[order]
        nodes, where = np.unique(node, return_inverse=True)
        root = local_roots(len(nodes), where[a], where[b])
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[root[moved]], "b": nodes[moved]})

    edges = block_pairs(cut_lineage(keyed), ["bucket"], "fingerprint").groupBy("pack").applyInPandas(local_links, "a long, b long")
    merged = components(edges)
    found = cut_lineage(classes.join(merged, "node", "left").select("fingerprint", F.coalesce("component", "node").alias(into)))
    return rows.join(found, "fingerprint", "left").select(*rows.columns, into)

"""Quality classifier: a sparse ensemble of rules over text statistics.

A small forest of shallow trees is grown on labelled documents. Every path from a root to a
node is a conjunctive rule over the statistics; a logistic regression with an L1 penalty
weighs the rules and drops most of them. What is left is compiled into one Spark column
expression, so scoring a corpus is a plain projection without Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.session import cut_lineage

#: Labelled documents the classifier is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Partitions of the training rows: fitting passes over them hundreds of times.
TRAINING_PARTITIONS = 4
TREES, DEPTH, SEED = 24, 3, 11
#: L1 penalty of the logistic regression.
PENALTY = 0.002
#: From this score on a document is good.
THRESHOLD = 0.7

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def statistics(text: Column) -> Column:
    """Numbers that describe how a text is written, most of them per word or character, as a struct.

    A null text counts as empty; an empty text has zero in all of them."""
    t = F.coalesce(text, F.lit(""))
    per = lambda count, of: F.when(of > 0, count / of).otherwise(0.0)
    kept = lambda pattern: F.length(F.regexp_replace(t, pattern, "")).cast("double")
    count = lambda pattern: F.regexp_count(t, F.lit(pattern)).cast("double")

    def measure(size: Column) -> Column:
        n, chars = size["words"], size["chars"]
        values = {
            "log_words": F.log1p(n),
            "word_length": per(chars, n),
            "upper": per(kept(r"[^\p{Lu}]+"), chars),
            "symbols": per(kept(r"[\p{L}\p{N}\s.,]+"), chars),
            "digits": per(kept(r"[^\p{Nd}]+"), chars),
            "full_stops": per(count(r"[.,]"), n),
            "bare_symbols": per(count(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)"), n),
            "repeats": per(count(r"(?<!\S)(\S+)(?= \1(?!\S))"), n),
            "distinct": per(F.size(F.array_distinct(F.split(t, r"\s+"))).cast("double"), F.sqrt(n)),
        }
        return F.struct(*[v.alias(name) for name, v in values.items()])

    return _once(F.struct(count(r"\S+").alias("words"), F.length(t).cast("double").alias("chars")), measure)


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, is greater, threshold) that all hold, and their weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, value) -> Column:
        out = F.lit(True)
        for name, greater, threshold in self.conditions:
            out = out & ((value(name) > threshold) if greater else (value(name) <= threshold))
        return out

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{n} {'>' if g else '<='} {t:.4g}" for n, g, t in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept; ``score`` is the compiled classifier."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text is good."""
        def weigh(s: Column) -> Column:
            total = F.lit(self.intercept)
            for rule in self.rules:
                total = total + F.when(rule.holds(s.getField), rule.weight).otherwise(0.0)
            return 1.0 / (1.0 + F.exp(-total))

        return _once(statistics(text), weigh)


def tree_rules(tree: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path of a printed tree, with the tightest threshold for each statistic and side."""
    rules, path = set(), []
    for line in tree.split("\n"):
        if m := _BRANCH.match(line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, names[int(m[2])], m[3] == ">", float(m[4]))]
            bounds: dict[tuple[str, bool], float] = {}
            for _, name, greater, t in path:
                old = bounds.get((name, greater), t)
                bounds[name, greater] = max(old, t) if greater else min(old, t)
            rules.add(tuple(sorted((n, g, t) for (n, g), t in bounds.items())))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
              max_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit the ensemble on ``docs`` joined to ``labels`` by ``key``.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the key. Rows with a null
    label or key are left out. Without rows of both labels there is nothing to tell apart: the result has
    no rules, and its score is the share of good labels (0.5 without any).
    """
    known = labels.select(key, F.col(label).cast("double").alias("_label")).where(F.col("_label").isNotNull() & F.col(key).isNotNull())
    order = F.xxhash64(F.lit(SEED), key)
    # Keep about twice the rows needed before sorting, so that no task gets the first rows of every partition.
    distinct = known.agg(F.approx_count_distinct(key)).first()[0]
    if distinct > 4 * max_rows:
        known = known.where(F.pmod(order, F.lit(1_000_000_007)) < int(2 * max_rows / distinct * 1_000_000_007))
    known = cut_lineage(known.dropDuplicates([key]).orderBy(order, key).limit(max_rows))
    # The labelled keys are few by their bound, so only their texts leave the scan.
    rows = docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(known), key)
    rows = rows.select("_label", statistics(F.col("_text")).alias("_stats")).select("_label", "_stats.*")
    rows = cut_lineage(rows.repartition(TRAINING_PARTITIONS))
    names = rows.columns[1:]
    counts = {r[0]: r[1] for r in rows.groupBy("_label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return RuleEnsemble((), 0.0 if not total else 6.0 * (2 * next(iter(counts)) - 1))
    vector = lambda columns: array_to_vector(F.array(*columns))
    forest = RandomForestClassifier(labelCol="_label", featuresCol="x", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="onethird", minInstancesPerNode=5)
    grown = forest.fit(rows.select("_label", vector([F.col(n) for n in names]).alias("x")))
    paths = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in grown.trees)))
    rules = [Rule(p) for p in paths]
    if not rules:
        share = min(max(counts.get(1.0, 0) / total, 0.001), 0.999)
        return RuleEnsemble((), math.log(share / (1 - share)))
    fired = cut_lineage(rows.select("_label", vector([r.holds(F.col).cast("double") for r in rules]).alias("x")))
    lasso = LogisticRegression(labelCol="_label", featuresCol="x", regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=200)
    model = lasso.fit(fired)
    kept = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if abs(w) > 1e-6)
    return RuleEnsemble(kept, float(model.intercept))

"""Document quality from a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from the root is a conjunction of
comparisons.  A logistic regression with a lasso penalty keeps few of them, and
the result is compiled into one Spark column expression.  Statistics, trees and
weights are all computed by Spark over all labelled rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised, packed, unpacked

TREES = 20
DEPTH = 3
LASSO = 0.002
SEED = 5
SPACE = r"[\x20\x09-\x0D]+"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text as double columns; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words, lines = F.split(text, SPACE), F.split(text, "\n")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "chars": F.char_length(text).cast("double"),
        "word_length": chars / F.size(words),
        "repeated_words": 1 - F.size(F.array_distinct(words)) / F.size(words),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": chars / F.size(lines),
        "symbols": count(r"[#$%&*+=<>^_~\\]") / chars,
        "bars": count(r"\|") / chars,
        "stops": count(r"[.,;:!?]") / chars,
        "shouts": count("!!") / chars,
        "capitals": count("[A-Z]") / chars,
        "digits": count("[0-9]") / chars,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, threshold)``: above the threshold, or up to it."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.terms])


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, from columns named as the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(described: str, statistics: list[str]) -> set[Rule]:
    """Every path from the root of the trees that Spark describes, as a rule; a tighter bound replaces a looser one."""
    found, path = set(), []
    for line in described.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not step:
            continue
        depth = len(step[1])
        path = [p for p in path if p[0] < depth] + [(depth, statistics[int(step[2])], step[3] == ">", float(step[4]))]
        bounds: dict[tuple[str, bool], float] = {}
        for _, name, above, limit in path:
            old = bounds.get((name, above), limit)
            bounds[name, above] = max(old, limit) if above else min(old, limit)
        found.add(Rule(tuple(sorted((n, a, t) for (n, a), t in bounds.items()))))
    return found


def train_rules(labelled: DataFrame, statistics: list[str], label_col: str = "label", trees: int = TREES,
                depth: int = DEPTH, lasso: float = LASSO, seed: int = SEED) -> RuleEnsemble:
    """Fits the ensemble on rows with the statistics and a 0/1 label; rows without a label are left out.

    Without rows, or with one label only, the score is that label's smoothed share.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(*statistics, F.col(label_col).cast("double").alias("y"))
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    share = (ones + 0.5) / (n + 1.0)
    if ones in (0, n):
        return RuleEnsemble((), (), _log_odds(share))
    rows = materialised(VectorAssembler(inputCols=statistics, outputCol="x").transform(rows), "quality-training")
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString, statistics), key=lambda r: r.terms)
    if not rules:
        return RuleEnsemble((), (), _log_odds(share))
    held = materialised(rows.select("y", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("r")), "quality-rules")
    fitted = LogisticRegression(featuresCol="r", labelCol="y", elasticNetParam=1.0, regParam=lasso, maxIter=60).fit(held)
    chosen = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleEnsemble(tuple(r for r, _ in chosen), tuple(w for _, w in chosen), float(fitted.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> DataFrame:
    """All rows of ``docs`` with ``score``, the probability of label 1 by rules learned from ``labels``.

    ``labels`` holds identifiers and their 0/1 label, the larger one where an
    identifier repeats; a label without a document, or a null, is not used.
    Documents are told apart by statistics of their whole text only, and a null
    text counts as empty.  The text column is left out of the result, so that
    texts are read once and never written again.  A column that is already named
    ``score`` is replaced.
    """
    stats = text_statistics(F.col("doc")[text_col])
    kept = F.struct(*[F.col("doc")[c].alias(c) for c in docs.columns if c != text_col])
    rows = materialised(packed(docs).select(kept.alias("doc"), F.struct(*[c.alias(n) for n, c in stats.items()]).alias("statistics")),
                        "quality-statistics")
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    labelled = rows.select(F.col("doc")[id_col].alias("id"), "statistics.*").join(known, "id")
    rules = train_rules(labelled, list(stats))
    return unpacked(rows.select("doc", "statistics.*").withColumn("score", rules.score()), "score")


def _log_odds(share: float) -> float:
    return log(share / (1 - share))

"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows that the model is fitted on; beyond it, a sample.
FIT_ROWS = 1_000_000

# A rule: (statistic, "<=" or ">", threshold), all of which must hold.
Rule = tuple[tuple[str, str, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Figures on the make-up of a text. All are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    per_char = lambda n: F.when(size > 0, n / size).otherwise(0.0)
    kind = lambda pattern: size - F.char_length(F.regexp_replace(text, pattern, ""))
    spaces = F.regexp_count(text, F.lit("\\s+")) + 1
    lines = F.split(text, "\n")
    return {
        "log_size": F.log1p(size),
        "upper": per_char(kind("\\p{Lu}+")),
        "digits": per_char(kind("\\p{N}+")),
        "symbols": per_char(kind("[^\\p{L}\\p{N}\\s.,]+")),
        "stops": per_char(kind("[.,]+")),
        "bars": per_char(size - F.char_length(F.replace(text, F.lit("|"), F.lit("")))),
        "word_size": F.when(size > 0, size / spaces).otherwise(0.0),
        "line_size": F.when(size > 0, F.log1p(size / F.size(lines))).otherwise(0.0),
        "new_lines": F.when(size > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0),
    }


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, and one double for each statistic) of every row."""
    return docs.select(F.col("doc_id").cast("bigint"), *[c.cast("double").alias(n) for n, c in statistics(F.col("text")).items()])


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The conditions on the way to each inner node and leaf of a printed tree."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [F.col(n) <= t if op == "<=" else F.col(n) > t for n, op, t in rule])


@dataclass
class QualityModel:
    """Weighted rules. ``score`` makes them one column expression over statistics."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        votes = [F.when(_holds(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, votes, F.lit(self.intercept))))


def fit(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model on statistics with a ``label`` of 0 or 1.

    A random forest proposes the rules: each path from a root is one. A logistic
    regression with an absolute penalty keeps the few that matter. Rows without a
    label are left out. Where fewer than two labels occur, every text gets the
    share of 1s as its score, or 1 if nothing is labelled. The fit uses at most
    about ``fit_rows`` rows, drawn by a seeded sample.
    """
    examples = examples.where(F.col("label").isNotNull())
    total, ones = examples.agg(F.count("*"), F.sum("label")).first()
    if not total or ones in (0, total):
        return QualityModel(30.0 if not total or ones else -30.0, {})
    if total > fit_rows:
        examples = examples.sample(fit_rows / total, seed=1)
    names = [c for c in examples.columns if c not in ("doc_id", "label")]
    label = F.col("label").cast("double").alias("label")
    known = examples.select(label, array_to_vector(F.array(*names)).alias("features"), *names).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1).fit(known)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    flags = F.array(*[_holds(r).cast("double") for r in rules])
    flagged = known.select("label", array_to_vector(flags).alias("features")).persist()
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(flagged)
    known.unpersist(), flagged.unpersist()
    return QualityModel(lasso.intercept, {r: w for r, w in zip(rules, lasso.coefficients.toArray().tolist()) if w})

"""A text quality classifier: a sparse set of rules found by trees and weighted by a lasso.

Shallow trees are grown on statistics of labelled texts. Every path from a root to a node is a rule,
a conjunction of comparisons; an L1-penalised logistic regression gives most rules no weight at all.
The rest compile into one Spark expression, which can be read, stored and applied anywhere.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.memory import remembered
from payguard.llm.storage import stored

# At most this many labelled rows are learnt from, chosen by a hash of the id.
MAX_TRAINING_ROWS = 20_000
TREES, TREE_DEPTH = 20, 3
LASSO_PENALTY = 0.001

STATISTICS = (
    "log_chars", "word_chars", "distinct_words", "repeated_next", "letters", "capitals", "digits",
    "symbols", "exclamations", "stops", "distinct_lines", "log_line_chars",
)

# Classes of bytes: 1 small letter or part of a longer character, 2 capital, 3 digit, 4 symbol,
# 5 exclamation mark, 6 sentence punctuation, 0 anything else.
_CLASSES = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(
    (bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b"#$%&*|@^~_=+<>/\\{}[]`", b"!", b".,;:?"), 1
):
    _CLASSES[list(_bytes)] = _kind


def text_statistics(text: str) -> tuple[float, ...]:
    """The statistics of one text, in the order of ``STATISTICS``; all zero for a blank text."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = [x for x in data.split(b"\n") if x]
    kinds = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7)
    n, letters = len(words), kinds[1:].sum()
    return (
        math.log1p(len(data)),
        letters / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        (kinds[1] + kinds[2]) / letters,
        kinds[2] / max(1, kinds[1] + kinds[2]),
        *(kinds[3:] / letters).tolist(),
        len(set(lines)) / len(lines),
        math.log1p(len(data) / len(lines)),
    )


def statistics(text: Column | str) -> Column:
    """``STATISTICS`` of a text column as a struct of doubles; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        remembered("statistics", dict)  # frees what other operators held
        values = np.array([text_statistics(t.as_py() or "") for t in texts], np.float64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(STATISTICS))], names=list(STATISTICS))

    return F.arrow_udf(run, ", ".join(f"{s} double" for s in STATISTICS))(text)


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (statistic, "<=" or ">", limit)."""

    terms: tuple[tuple[str, str, float], ...]

    def column(self, values: str) -> Column:
        out = F.lit(True)
        for name, sign, limit in self.terms:
            value = F.col(f"{values}.{name}")
            out = out & ((value <= limit) if sign == "<=" else (value > limit))
        return out


def tree_rules(description: str, names: tuple[str, ...]) -> list[Rule]:
    """Every path of a tree, from the printed form that Spark gives of it."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, names[int(found[2])], found[3], float(found[4]))]
            rules.append(Rule(tuple(sorted(p[1:] for p in path))))
    return rules


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; their sum with ``base`` is the log odds of a good text."""

    base: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, values: str) -> Column:
        """Chance (0 to 1) that a text is good, from its statistics in the struct column ``values``."""
        odds = F.lit(self.base)
        for rule, weight in self.rules:
            odds = odds + F.when(rule.column(values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1; other marks are ignored.

    With labels of one kind only, or none, the model scores every text alike: 1 for good labels
    only, 0 for bad ones, 0.5 without any.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = marked.select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64(F.lit("quality"), F.col("__id")), "label").limit(max_rows)
    # The choice holds at most max_rows ids, so it may be broadcast.
    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("__text")).join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))
    rows = stored(texts.select("label", statistics("__text").alias("s")), "labelled-statistics")
    seen = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not seen[0] or seen[1] in (0, seen[0]):
        return QualityModel(0.0 if not seen[0] else math.inf if seen[1] else -math.inf, ())

    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.select("label", "s.*"))
    grown = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=11, subsamplingRate=0.5).fit(features)
    rules = sorted({r for t in grown.trees for r in tree_rules(t.toDebugString, STATISTICS)}, key=lambda r: r.terms)
    if not rules:
        share = seen[1] / seen[0]
        return QualityModel(math.log(share / (1 - share)), ())
    held = array_to_vector(F.array(*[r.column("s").cast("double") for r in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO_PENALTY, maxIter=50)
    fitted = lasso.fit(rows.select("label", held.alias("features")))
    weights = fitted.coefficients.toArray()
    return QualityModel(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6))

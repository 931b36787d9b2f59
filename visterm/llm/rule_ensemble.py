"""A readable text classifier: a sparse ensemble of conjunctive rules over text statistics.

1. Every text is measured once: rates of symbols, capitals, repeated words and
   the like.
2. Shallow trees are grown on labelled texts.  Each path from a root to a node
   is a rule, such as ``symbols > 0.2 and words <= 80``.
3. A logistic regression with an L1 penalty weighs all rules together; most
   weights become 0, and their rules are dropped.
4. The rules left are compiled into one column expression, so scoring needs no
   model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from visterm.llm.frames import saved, written
from visterm.llm.words import Texts, mix, slices, split_words

#: Labelled texts the rules are learned from, about; more are thinned out by a hash of their ids.
TRAINING_TEXTS = 50_000
TREES = 24
DEPTH = 3
#: Weight of the L1 penalty: the higher, the fewer rules stay.
PENALTY = 0.001

STATISTICS = ("words", "word_length", "symbols", "marks", "capitals", "digits", "distinct", "stutters", "line_words")

_BYTE = np.arange(256)
_CAPITAL, _DIGIT = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57)
_MARK = np.isin(_BYTE, list(b".,;:!?'\"()-"))
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~_MARK & ~_DIGIT & ~np.isin(_BYTE | 32, np.arange(97, 123))
_CHAR = (_BYTE > 32) & ((_BYTE & 0xC0) != 0x80)


def _measure(texts: Texts) -> list[np.ndarray]:
    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[first[1:]] - sums[first[:-1]]

    words = split_words(texts, fold_case=True)
    n = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), n)
    own = words.hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    new = np.zeros(len(own), dtype=bool)
    new[np.unique(own, return_index=True)[1]] = True
    again = np.zeros(len(own), dtype=bool)
    again[1:] = own[1:] == own[:-1]
    begin, end, lines = texts.spans(texts.data != 10)
    worded = np.searchsorted(words.begin, end) > np.searchsorted(words.begin, begin)

    def rate(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    chars = per_text(_CHAR[texts.data], texts.offsets)
    classes = [per_text(c[texts.data], texts.offsets) for c in (_SYMBOL, _MARK, _CAPITAL, _DIGIT)]
    return [
        n.astype(float), rate(chars, n), rate(classes[0], n), rate(classes[1], n), rate(classes[2], chars), rate(classes[3], chars),
        rate(per_text(new, words.first), n), rate(per_text(again, words.first), n), rate(n, per_text(worded, lines)),
    ]


@F.arrow_udf(StructType([StructField(s, DoubleType()) for s in STATISTICS]))
def text_statistics(text: pa.Array) -> pa.Array:
    """``STATISTICS`` of whole texts, all 0 for a null or empty one.

    Symbols, sentence marks, distinct words and words that repeat the one
    before are counted per word, capitals and digits per visible character,
    and ``line_words`` are the words per line that has any.
    """
    parts = [_measure(texts) for texts in slices(text)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(STATISTICS))


#: Bounds of a rule: statistic to (low, high), which hold for values above low and up to high.
Rule = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` turns them into a probability."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The probability of label 1, from a struct column of ``STATISTICS``."""
        held = [F.when(condition(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules]
        return 1 / (1 + F.exp(-reduce(add, held, F.lit(self.intercept))))


def condition(rule: Rule, statistics: str) -> Column:
    """A rule as a condition on a struct column of ``STATISTICS``."""
    bounds = []
    for name, (low, high) in rule.items():
        value = F.col(f"{statistics}.{name}")
        bounds += [value > low] * (low > -np.inf) + [value <= high] * (high < np.inf)
    return reduce(and_, bounds)


def _paths(node, rule: Rule) -> Iterator[Rule]:
    """The rules of all nodes below ``node``, which ``rule`` leads to."""
    if node.numDescendants() == 0:
        return
    name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
    low, high = rule.get(name, (-np.inf, np.inf))
    for child, bounds in ((node.leftChild(), (low, min(high, at))), (node.rightChild(), (max(low, at), high))):
        longer = {**rule, name: bounds}
        yield longer
        yield from _paths(child, longer)


def fit_rules(examples: DataFrame) -> RuleEnsemble:
    """Learn rules from ``examples`` with a struct ``statistics`` and a ``label`` of 0 or 1.

    Without examples of both labels there is nothing to tell apart: the
    result has no rules and scores every text alike, by the label there is or
    as 0.5.
    """
    seen = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble([], {0: -5.0, 1: 5.0}.get(next(iter(seen), None), 0.0))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples.select("label", "statistics.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=5).fit(rows)
    found = [rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), {})]
    rules = list({tuple(sorted(rule.items())): rule for rule in found}.values())
    if not rules:
        share = seen[1] / sum(seen.values())
        return RuleEnsemble([], float(np.log(share / (1 - share))))
    holds = F.array(*[condition(rule, "statistics").cast("double") for rule in rules])
    table = saved(examples.select("label", array_to_vector(holds).alias("features")))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(table)
    weighed = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w]
    return RuleEnsemble(weighed, float(fitted.intercept))


def score_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every text by rules learned from ``labelled``: ``doc_id``, ``score`` and its ``statistics``.

    ``docs`` gives ``doc_id`` and ``text``; ``labelled`` gives ``doc_id`` and
    ``label``, 0 or 1, of some of them.  Rows without a label or of an unknown
    document are ignored.  Only the statistics of a text enter its score, so
    equal texts score alike, and null and empty texts score as texts of no
    words.  Rows are returned as they come, repeated ids and null ids too; an
    empty table stays empty.
    """
    measured = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_statistics("text").alias("statistics")))
    known = labelled.where(F.col("label").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    total = max(known.count(), 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < TRAINING_TEXTS)
    rules = fit_rules(saved(measured.join(sample, "doc_id").select("label", "statistics").coalesce(8)))
    return measured.select("doc_id", rules.score("statistics").alias("score"), "statistics")

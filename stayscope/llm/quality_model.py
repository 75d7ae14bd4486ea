"""Quality classifier: a sparse ensemble of rules (Friedman and Popescu, 2008).

Shallow trees over text statistics suggest rules: each path from the root to a node is a
conjunction of thresholds. A logistic regression with an L1 penalty gives most of them no
weight; what remains is a short sum that compiles into one column expression, so scoring
any number of documents needs neither Python nor a model file.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.llm.statistics import with_parts, word_statistics

#: Labelled rows that a model is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000
#: Numerator and denominator of each statistic the rules may use.
RATIOS = (
    ("n_stop_words", "n_words"), ("n_symbols", "n_words"), ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"), ("word_chars", "n_words"), ("n_marks", "n_words"),
    ("n_upper", "n_chars"), ("n_dup_lines", "n_lines"), ("n_lines", "n_words"),
)


class Test(NamedTuple):
    """A threshold on the statistic with number ``ratio``."""

    ratio: int
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    """Intercept and weighted rules, each a conjunction of tests."""

    intercept: float
    rules: tuple[tuple[tuple[Test, ...], float], ...]


def ratio_columns() -> list[Column]:
    """The statistics; zero where there is nothing to divide by."""
    return [F.when(F.col(per) > 0, F.col(count) / F.col(per)).otherwise(0.0).alias(f"ratio_{i}")
            for i, (count, per) in enumerate(RATIOS)]


def _holds(tests: tuple[Test, ...]) -> Column:
    return reduce(Column.__and__, [
        F.col(f"ratio_{t.ratio}") > t.threshold if t.above else F.col(f"ratio_{t.ratio}") <= t.threshold
        for t in tests])


def _paths(node, tests: tuple[Test, ...] = ()) -> list[tuple[Test, ...]]:
    """Conjunctions of all nodes below a tree's root, inner nodes included."""
    found = [tests] if tests else []
    if node.getClass().getSimpleName() == "LeafNode":
        return found
    ratio, threshold = node.split().featureIndex(), node.split().threshold()
    return (found + _paths(node.leftChild(), (*tests, Test(ratio, False, threshold)))
            + _paths(node.rightChild(), (*tests, Test(ratio, True, threshold))))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001,
              seed: int = 7) -> RuleModel:
    """Fit on rows with ``ratio_0`` ... and ``label`` (0 or 1).

    Without rows the model scores one half; with one label only, it scores near that label.
    """
    columns = ["label", *[f"ratio_{i}" for i in range(len(RATIOS))]]
    # The few rows move, not the tasks that find them; sorted, they give the same trees every time.
    rows = stored(labelled.select(columns).repartition(4).sortWithinPartitions(columns), "quality-fit")
    shares = rows.agg(F.count("*").alias("n"), F.avg("label").alias("good")).first()
    if not shares["n"]:
        return RuleModel(0.0, ())
    if shares["good"] in (0.0, 1.0):
        return RuleModel(4.0 if shares["good"] else -4.0, ())
    data = rows.select("label", array_to_vector(F.array(*[f"ratio_{i}" for i in range(len(RATIOS))]))
                       .alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(data)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())})
    table = rows.select("label", array_to_vector(F.array(
        *[_holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(table)
    weighted = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleModel(float(lasso.intercept), tuple(weighted))


def compiled(model: RuleModel) -> Column:
    """The model as one expression over ``ratio_0`` ...: a probability of label 1."""
    margin = reduce(Column.__add__, [F.when(_holds(rule), weight).otherwise(0.0)
                                     for rule, weight in model.rules], F.lit(model.intercept))
    return 1.0 / (1.0 + F.exp(-margin))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                      id_col: str = "doc_id", text_col: str = "text") -> RuleModel:
    """Fit on at most about ``fit_rows`` of the documents that ``labels`` (doc_id, quality) marks.

    Held-out ids are never used. A null quality or id marks nothing, and of several marks for
    one id the lowest counts.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label")).where(~held_out(F.col("doc_id")))
    share = min(1.0, fit_rows / max(1, marks.count()))
    sample = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "doc_id")  # about fit_rows rows
    labelled = chosen.select(F.struct("doc_id", "label").alias("mark"), "text")
    stats = word_statistics(with_parts(labelled, "mark", "text"))
    return fit_rules(stats.select(F.col("doc_id.label").alias("label"), *ratio_columns()))


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``, from its text alone.

    Null and empty texts are scored too. Repeated rows come back repeated; other columns are
    ignored.
    """
    stats = word_statistics(with_parts(docs, id_col, text_col))
    return stats.select("doc_id", *ratio_columns()).select(
        "doc_id", compiled(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_predicted_good(docs: DataFrame, model: RuleModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the classifier takes for good."""
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    return score_quality(whole, model, threshold, id_col="doc").where("predicted = 1").select("doc_id.*")

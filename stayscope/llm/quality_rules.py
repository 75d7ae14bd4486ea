"""Rule-based quality filter: a table of thresholds compiled into one projection.

Rules bound how often something occurs per hundred of something else, in whole numbers, so
that no rounding decides about a document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.statistics import STOP_WORD_LANGUAGES, with_parts, word_statistics


class Rule(NamedTuple):
    """``low * per <= 100 * count <= high * per``; None leaves a side open."""

    count: str
    per: str
    low: int | None
    high: int | None


#: Every document must meet these.
BASE_RULES = (
    Rule("n_repeat_words", "n_words", None, 50),
)
MIN_WORDS = 50

#: The further verdict: word length, symbols, stop words and repeated lines.
RULES = (
    Rule("word_chars", "n_words", 250, 1200),
    Rule("n_symbols", "n_words", None, 20),
    Rule("n_stop_words", "n_words", 5, None),
    Rule("n_dup_lines", "n_lines", None, 60),
)


def compiled(rules: tuple[Rule, ...]) -> Column:
    """True where all ``rules`` hold; a rule per nothing (no words, no lines) holds."""
    checks = [F.lit(True)]
    for rule in rules:
        if rule.low is not None:
            checks.append(100 * F.col(rule.count) >= rule.low * F.col(rule.per))
        if rule.high is not None:
            checks.append(100 * F.col(rule.count) <= rule.high * F.col(rule.per))
    return reduce(Column.__and__, checks)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """Statistics of every row with ``base_failed`` and ``kept``.

    ``lang_col`` names a column with language codes. Rules about stop words do not apply to
    languages without a list; a null code, or no such column, says nothing, and they apply.
    Null and empty texts have no words and fail. Repeated rows come back repeated, null ids
    stay null, and other columns of ``docs`` are ignored, so their names cannot clash.
    """
    code = F.lower(F.substring(F.trim(F.col(lang_col).cast("string")), 1, 2)) if lang_col else F.lit(None).cast("string")
    named = docs.select(F.struct(F.col(id_col).alias("id"), F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(True)).alias(
        "has_stop_words")).alias("row"), F.col(text_col).alias("text"))
    stats = word_statistics(with_parts(named, "row", "text"))
    failed = (F.col("n_words") < min_words) | ~compiled(BASE_RULES)
    others = tuple(rule for rule in rules if rule.count != "n_stop_words")
    verdict = compiled(others) & (~F.col("doc_id.has_stop_words") | compiled(tuple(set(rules) - set(others))))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict).withColumn(
        "doc_id", F.col("doc_id.id"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``text`` the rules keep.

    A column ``lang``, if there is one, tells which texts have stop words.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"), lang.alias("lang"))
    return judge_quality(whole, rules, min_words, id_col="doc", lang_col="lang").where("kept").select("doc_id.*")

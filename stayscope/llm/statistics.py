"""Text statistics as plain column expressions, in two steps that keep each text's words once.

``with_parts`` splits a text into words and lines; ``word_statistics`` counts over them. Spark
evaluates the arrays once per row because later columns use them more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.common import SPACE, SPACE_CHARS

SYMBOLS = "#*$%|<>&"

#: Frequent function words of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be this by are at from
    der die und in den von zu das mit sich des auf für im ist dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans sur au par pas avec
    de la que el en y los se del las por un con una no para su es al lo
""".split())


def with_parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, words, lines): runs without white space, and lines that hold a word."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE_CHARS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), words.alias("words"),
                       lines.alias("lines"))


def _windows_found_again(words: str = "words") -> Column:
    """Start positions of the 3-word windows that occur at least twice in the text."""
    last = F.size(words) - 3
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    return F.when(last >= 1, F.sort_array(hashed))


def word_statistics(parts: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_stop_words,
    n_distinct_words, n_marks, n_upper, n_chars) from ``with_parts``; all long.

    ``n_repeat_words`` counts the words inside 3-word windows that occur twice or more: sorted
    by hash, equal windows are neighbours.
    """
    sorted_once = parts.withColumn("windows", _windows_found_again())
    n = F.size("windows")
    pairs = F.zip_with(F.slice("windows", 1, n - 1), F.slice("windows", 2, n - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = sorted_once.withColumn("starts", F.array_distinct(F.flatten(F.array_compact(pairs))))
    covered = F.array_distinct(F.concat("starts", F.transform("starts", lambda i: i + 1),
                                        F.transform("starts", lambda i: i + 2)))

    def count_chars(chars: str) -> Column:
        return F.regexp_count("text", F.lit(f"[{chars}]"))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(SYMBOLS),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_marks": count_chars("!?"),
        "n_upper": count_chars("A-Z"),
        "n_chars": F.length("text"),
    }
    row = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])
    # A generator, here of one row, is a border that filters do not cross: without it, Spark would
    # copy these expressions into every condition on their results and evaluate them again there.
    return starts.select("doc_id", F.inline(F.array(row)))

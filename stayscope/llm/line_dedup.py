"""Removal of lines that many documents share.

Each document's lines are exploded as 96-bit hashes with their positions and counted over the
corpus. Texts themselves move once, when the positions of the lines to drop come back to their
documents, and are put together again from the other positions, in time proportional to their
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.common import SPACE_CHARS, join_on_hot_keys, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer white space, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACE_CHARS)), UPPER, LOWER)


def _digest(key: Column) -> Column:
    """96 bits, so that two different lines of even 10^12 will hardly ever meet."""
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                      text_col: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` and ``n_dropped`` if ``counts``.

    A line is dropped when its key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents; the document with the largest id keeps all its copies.
    The other lines stay in order, joined by line feeds. A null or empty text is one empty
    line and becomes the empty text. Rows with a null id keep all their lines and do not
    count as documents; rows that repeat an id count as one document and are treated alike.
    All other columns are kept, except that ``counts`` replaces any named like its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The text is hashed before its lines become rows; beside them, it would be hashed for each.
    keyed = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.transform(F.split(text, "\n", -1), line_key).alias("keys")).select(
        "id", "text_hash", F.posexplode("keys").alias("at", "key"))
    held = stored(keyed.where(F.length("key") >= min_chars).select(
        "id", "text_hash", "at", _digest(F.col("key")).alias("k")).select("id", "text_hash", "at", "k.h", "k.g"), "line-keys")
    common = stored(held.groupBy("h", "g").agg(
        F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"),
        F.count("*").alias("rows")).where(F.col("n_docs") >= min_docs), "common-lines")
    # Rows that repeat an id can have different texts, so positions belong to an id and its text.
    drops = (join_on_hot_keys(held, common, ["h", "g"], "rows").where("id <> keeper")
             .groupBy("id", "text_hash").agg(F.collect_set("at").alias("drop"))
             .select(F.col("id").alias("_drop_id"), F.col("text_hash").alias("_drop_hash"), "drop"))
    row = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    joined = row.join(drops, (F.col(f"doc.`{id_col}`") == F.col("_drop_id"))
                      & (F.xxhash64("text") == F.col("_drop_hash")), "left")
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    kept = F.when(F.col("drop").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n"))
    added = {"n_lines": F.size("lines").cast("long"),
             "n_dropped": F.coalesce(F.size("drop"), F.lit(0)).cast("long")} if counts else {}
    others = {c: F.col(f"doc.`{c}`") for c in docs.columns if c not in added}
    return joined.withColumn("lines", lines).select(
        *[(kept if c == text_col else value).alias(c) for c, value in others.items()],
        *[value.alias(c) for c, value in added.items()])

"""Helpers shared by the corpus operators: stored intermediates and joins on hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.session import fresh_folder

#: A key is hot when it holds more than one in HOT_SHARE of all rows, so at most HOT_SHARE are.
HOT_SHARE = 1000

#: White space in the sense of the corpus operators: space and the five ASCII controls.
SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: what follows rereads files that every executor can reach, so a
    lost executor costs the tasks it ran and not the steps before them.
    """
    path = fresh_folder(df.sparkSession, purpose) + "/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_on_hot_keys(rows: DataFrame, table: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key.

    ``weight`` names the column of ``table`` that says how many of ``rows`` hold the key. Keys
    with more than 1/HOT_SHARE of the total weight cannot number more than HOT_SHARE; they are
    broadcast, and their rows never move. All other keys are joined by shuffle. Both inputs
    are read more than once, so they should be stored tables.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) * HOT_SHARE > F.lit(total)
    hot, table = F.broadcast(table.where(is_hot)), table.where(~is_hot)
    cold_rows = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(cold_rows.join(table, keys))

"""Packing of token pieces into training sequences of one length.

Shortest-pack-first over the length histogram (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021): the histogram has at most ``max_tokens`` entries
whatever the size of the corpus, so the plan is made on it alone, longest pieces first. The
plan is a short table of packing patterns and how often each is used; pieces find their
place in it by their rank among the pieces of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.llm.encoding import ID_TYPE, encoder, text_slices
from stayscope.session import ship_package

PIECE_SCHEMA = ("doc_id long, start long, length int, doc_tokens long, ids binary, "
                "part int, part_rank long")


class Slot(NamedTuple):
    """A run of equal pieces in the plan: ``each`` per sequence in sequences from ``sequence`` on."""

    length: int
    first_rank: int
    end_rank: int
    sequence: int
    offset: int
    each: int


def plan_packs(histogram: dict[int, int], max_tokens: int) -> list[Slot]:
    """Where the pieces of each length go, given how many there are.

    Each pack pattern is (sequences using it, slots so far); ``by_gap`` keeps the patterns by
    the room they have left. A piece goes to the emptiest packs that exist; new packs are
    opened only when nothing fits, and then no more than the pieces need.
    """
    by_gap: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    by_gap[0] = []
    rank: dict[int, int] = defaultdict(int)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            gap = max((g for g, packs in by_gap.items() if packs), default=0)
            if gap < length:
                by_gap[max_tokens].append((-(-left // (max_tokens // length)), ()))
                continue
            count, slots = by_gap[gap].pop()
            each = max(1, min(gap // length, left // count))
            used = min(count, left // each)
            if used < count:
                by_gap[gap].append((count - used, slots))
            slot = (length, rank[length], each, max_tokens - gap)
            by_gap[gap - each * length].append((used, (slots, slot)))
            rank[length] += used * each
            left -= used * each
    return _numbered(pack for packs in by_gap.values() for pack in packs)


def _numbered(packs: Iterator[tuple[int, tuple]]) -> list[Slot]:
    """Number the sequences of all patterns and list their slots.

    A pattern that was split shares its earlier slots with its other part, whose sequences
    take the following ranks of each slot.
    """
    taken: dict[tuple, int] = defaultdict(int)
    out, sequence = [], 0
    for count, chain in packs:
        if not chain:
            continue
        while chain:
            key, (chain, (length, first, each, offset)) = chain, chain
            at = first + taken[key[1]]
            out.append(Slot(length, at, at + count * each, sequence, offset, each))
            taken[key[1]] += count * each
        sequence += count
    return out


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, end_id: int,
            max_tokens: int) -> Iterator[pa.RecordBatch]:
    encode_all, part = encoder(definition).encode_all, TaskContext.get().partitionId()
    end, width = end_id.to_bytes(4, "little"), ID_TYPE.itemsize
    seen: dict[int, int] = defaultdict(int)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("part", pa.int32()),
                        ("part_rank", pa.int64())])
    for batch in batches:
        for chunk in text_slices(batch):
            rows = []
            for doc_id, ids in zip(chunk.column("doc_id"), encode_all(chunk.column("text")), strict=True):
                ids += end
                total = len(ids) // width
                for start in range(0, total, max_tokens):
                    piece = ids[start * width:(start + max_tokens) * width]
                    length = len(piece) // width
                    rows.append((doc_id.as_py(), start, length, total, piece, part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema)


def token_pieces(docs: DataFrame, definition: str, end_id: int = 1, max_tokens: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut every ``max_tokens`` ids; stored as a table.

    A null or empty text is the end id alone. ``ids`` holds little-endian unsigned 32-bit
    integers; ``part`` and ``part_rank`` number the pieces of equal length within a task.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(partial(_pieces, definition=definition, end_id=end_id,
                                          max_tokens=max_tokens), PIECE_SCHEMA), "token-pieces")


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Give each of the ``pieces`` its ``sequence_id`` and ``offset`` there.

    ``pieces`` is a stored table with ``length``, ``part`` and ``part_rank``; its other columns
    are carried along. Offsets of a sequence run from 0 without gaps; room is left at the
    end only. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["total"] for r in
                 counts.groupBy("length").agg(F.sum("n").alias("total")).collect()}  # max_tokens rows
    slots = spark.createDataFrame(
        plan_packs(histogram, max_tokens),
        "slot_length int, first_rank long, end_rank long, first_sequence long, first_offset int, each int")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("part_rank"))
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                         & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    turn = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("part", "part_rank")],
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"))

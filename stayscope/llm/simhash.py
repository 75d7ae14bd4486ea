"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in few of them.
Close fingerprints are found by the pigeonhole principle: cut into ``max_distance + 2``
blocks, two fingerprints within ``max_distance`` bits agree on at least two whole blocks, so
only fingerprints that share such a pair of blocks with another one are looked at further.

A bucket of equal blocks can be huge (thousands of edited copies of one text), and comparing
all its pairs would grow with its square. Instead every fingerprint left is listed under
itself and its 64 one-bit neighbours: two fingerprints within two bits of each other meet
under a common neighbour, and no more than 65 can meet there. Links are exact, none is lost,
and the Hamming distance of each is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.common import join_on_hot_keys, stored
from stayscope.operators.graph import connected_components
from stayscope.session import ship_package

BITS = 64
HASH_SEED = 42
#: Hashes unpacked to single bits at once (8 MB), so a very long text needs no more memory.
HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote per bit over the hashes of all word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle has one shingle, the whole sequence; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in zip(*columns, strict=False)),
                         dtype="<u8", count=len(columns[-1]))
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at:at + HASHES_AT_ONCE]
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(set_bits.view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")],
                          dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "bits"])


def _pigeonhole_candidates(prints: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints that agree with another one on two of ``max_distance + 2`` blocks."""
    n_blocks = max_distance + 2
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(n_blocks), 2)):
        mask = masks[i] | masks[j]
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("pair"),
                             F.col("bits").bitwiseAND(F.lit(signed)).alias("block")))
    blocks = stored(prints.select("bits", F.explode(F.array(*keys)).alias("k"))
                    .select("bits", "k.pair", "k.block"), "simhash-blocks")
    shared = stored(blocks.groupBy("pair", "block").agg(F.count("*").alias("members"))
                    .where("members > 1"), "simhash-shared-blocks")
    return join_on_hot_keys(blocks, shared, ["pair", "block"], "members").select("bits").distinct()


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` within ``max_distance`` (0, 1 or 2) bits.

    Fingerprints that meet under one neighbour are all linked to the smallest of them, which
    keeps every component whole without listing all pairs.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return prints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    near = _pigeonhole_candidates(prints, max_distance)
    flips = [F.lit(0).cast("long")] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)]
    listed = near.select("bits", F.explode(F.array(*flips)).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("under"))
    if max_distance == 1:
        links = listed.join(near.select(F.col("bits").alias("under")), "under").select(
            F.col("bits").alias("a"), F.col("under").alias("b"))
    else:
        met = listed.groupBy("under").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
        links = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") != F.col("b")) & (distance <= max_distance)).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, bits, component_id, kept_bits) of every row.

    ``kept_bits`` is the fingerprint under which the group's smallest id stands, the smallest
    if there are several.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(narrow.mapInArrow(partial(_fingerprints, shingle_words=shingle_words),
                                    "doc_id long, bits long"), "simhash-fingerprints")
    prints = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"),
                                             F.count("*").alias("copies")), "simhash-distinct")
    parts = connected_components(close_fingerprints(prints.select("bits"), max_distance)).select(
        F.col("node").alias("bits"), F.col("component").alias("root"))
    linked = prints.join(parts, "bits", "left").select(
        "bits", "first_id", "copies", F.coalesce("root", "bits").alias("root"))
    smallest = linked.groupBy("root").agg(F.min(F.when(
        F.col("first_id").isNotNull(), F.struct("first_id", "bits"))).alias("first"))
    named = stored(linked.join(smallest, "root").select(
        "bits", "copies", F.col("first.first_id").alias("component_id"), F.col("first.bits").alias("kept_bits")),
        "simhash-components")
    return join_on_hot_keys(rows, named, ["bits"], "copies")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id reachable over links
    of at most ``max_distance`` differing bits, the row's own included. Null and empty texts
    have fingerprint zero and are linked like any other. Repeated rows come back repeated.
    Rows with a null id get their group's smallest id, or null if the group has none. Other
    columns of ``docs`` are ignored, so their names cannot clash.
    """
    return _grouped(docs, shingle_words, max_distance, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``.

    Each row is judged by its own text. So of several rows with one id, those go that repeat
    another row, and a unique text stays. Rows with a null id are kept: nothing says which
    document they repeat.
    """
    groups = stored(_grouped(docs, shingle_words, max_distance, "doc_id", "text").where("doc_id is not null"),
                    "simhash-groups")
    is_kept = (F.col("doc_id") == F.col("component_id")) & (F.col("bits") == F.col("kept_bits"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.count_if(is_kept).alias("kept"))
    gone = ids.where("kept = 0").select(F.col("doc_id").alias("_id"))
    on_id = F.col("_doc.doc_id") == F.col("_id")
    rest = docs.select(F.struct("*").alias("_doc")).join(gone, on_id, "left_anti")
    several = stored(ids.where("rows > 1 and kept > 0").select(F.col("doc_id").alias("_id")), "simhash-repeated-ids")
    if several.isEmpty():
        return rest.select("_doc.*")

    # An id on several rows does not say which of them stays; their texts do.
    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    kept = groups.where(is_kept).select(F.col("doc_id").alias("_id"), F.col("bits").alias("_bits")).distinct()
    repeated = rest.join(several, on_id, "left_semi").select(
        "_doc", F.col("_doc.doc_id").alias("_id"), bits("_doc.text").alias("_bits"))
    same = Window.partitionBy("_id", "_bits").orderBy(F.lit(0))
    once = repeated.join(kept, ["_id", "_bits"], "left_semi").withColumn("_n", F.row_number().over(same)).where("_n = 1")
    return rest.join(several, on_id, "left_anti").unionByName(once.select("_doc")).select("_doc.*")

"""The trie of conversation prefixes: which turns many conversations begin with.

A node stands for a sequence of first turns; what its subtree holds and saves comes from the Euler
tour technique (Tarjan and Vishkin, 1985). The tour enters and leaves every node once. Each of
these arcs knows only the next one, list ranking finds all positions, and a running sum over the
positions then gives any subtree's total as a difference of two values, however deep or wide
the trie is.

A node is named by its smallest member and its depth. Nodes with the same smallest member form a
downward path, and as the tour goes down a path before anything else, it moves along whole
stretches of it. Only the stretches are ranked, by pointer jumping: a stretch begins where the
tour enters a path, or where it leaves a node from which other paths branch off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.session import ship_package

#: Branches of one node are linked within this many groups, then group to group.
BRANCH_GROUPS = 1000
#: Arcs summed up in one window.
BLOCK_ARCS = 50_000
#: Ids that are joined to one text before a digest takes them in.
IDS_AT_ONCE = 10_000

ROOT = b""


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each turn's whole prefix. Turns come in order, so one running digest is enough."""
    last_id, prefix, depth = object(), ROOT, 0
    for batch in batches:
        rows = []
        for conv_id, turn in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist(), strict=True):
            if conv_id != last_id:
                last_id, prefix, depth = conv_id, ROOT, 0
            above, prefix, depth = prefix, hashlib.blake2b(prefix + turn, digest_size=20).digest(), depth + 1
            rows.append((depth, prefix, above))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
             pa.array(columns[2], pa.binary()), batch.column("size")],
            names=["conv_id", "depth", "prefix", "above", "size"])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, prefix, above, size) for the root and every turn of every conversation.

    ``size`` is the number of code points in the prefix's last text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    narrow = turns.select("conv_id", "turn", F.length(text).cast("long").alias("size"), F.unhex(F.sha2(
        F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("digest"))
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    below = ordered.mapInArrow(_prefixes, "conv_id long, depth long, prefix binary, above binary, size long")
    tops = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("prefix"),
        F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("size"))
    return tops.unionByName(below)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, saved): one row per distinct prefix."""
    grouped = stored(prefixes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        F.count("*").alias("n_convs"), F.first("size").alias("size")), "trie-prefixes")
    parents = grouped.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return grouped.join(parents, "above", "left").select(
        "prefix", "conv_id", "depth", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))


def _sibling_links(branches: DataFrame) -> DataFrame:
    """``branches`` (conv_id, parent_conv_id, depth) with ``sibling``, the next branch of the same
    node, and ``is_first``.

    A node can have any number of branches, so they are linked in groups, and the last of each
    group to the first of the next.
    """
    node = ["parent_conv_id", "depth"]
    grouped = branches.withColumn("group", F.pmod(F.xxhash64("conv_id"), F.lit(BRANCH_GROUPS)).cast("int"))
    within = Window.partitionBy(*node, "group").orderBy("conv_id")
    linked = grouped.withColumns({"sibling": F.lead("conv_id").over(within), "place": F.row_number().over(within)})
    between = Window.partitionBy(*node).orderBy("group")
    heads = grouped.groupBy(*node, "group").agg(F.min("conv_id").alias("head")).select(
        *node, "group", F.lead("head").over(between).alias("next_head"),
        (F.row_number().over(between) == 1).alias("first_group"))
    return linked.join(heads, [*node, "group"]).select(
        "conv_id", *node, F.coalesce("sibling", "next_head").alias("sibling"),
        (F.col("first_group") & (F.col("place") == 1)).alias("is_first"))


def _stretches(nodes: DataFrame) -> DataFrame:
    """(conv_id, at, length, next_conv_id, next_at): the tour as a linked list of stretches.

    ``at`` is -1 for the stretch that enters the path of ``conv_id``, else the depth of the
    branching node that the stretch begins to leave.
    """
    branches = stored(_sibling_links(nodes.where("depth > 0 and conv_id <> parent_conv_id").select(
        "conv_id", "parent_conv_id", "depth")), "trie-branches")
    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom")).select(
        "conv_id", F.lit(-1).cast("long").alias("at"), "top", "bottom", F.lit(None).cast("long").alias("branch"))
    forks = branches.where("is_first").select(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("at"),
        F.lit(None).cast("long").alias("top"), F.lit(None).cast("long").alias("bottom"),
        F.col("conv_id").alias("branch"))
    # From the bottom of a path upwards: the entering stretch first, then each fork; every
    # stretch ends below the next fork, where the tour goes on into the fork's first branch.
    upwards = Window.partitionBy("conv_id").orderBy(F.when(F.col("at") >= 0, -F.col("at")).otherwise(F.lit(-2**62)))
    listed = paths.unionByName(forks).select(
        "conv_id", "at", F.max("top").over(Window.partitionBy("conv_id")).alias("top"), "bottom",
        F.lead("at").over(upwards).alias("fork"), F.lead("branch").over(upwards).alias("into"))
    lowest = F.coalesce(F.col("fork") + 1, F.col("top"))
    leaving = F.when(F.col("at") < 0, 2 * F.col("bottom") - F.col("top") + 2).otherwise(F.col("at") + 1) - lowest
    # A path that is done leads to the next branch of the node above, or out of that node.
    after = branches.select(
        "conv_id", F.coalesce("sibling", "parent_conv_id").alias("after"),
        F.when(F.col("sibling").isNull(), F.col("depth") - 1).otherwise(-1).alias("after_at"))
    inside = F.col("into").isNotNull()
    return listed.join(after, "conv_id", "left").select(
        "conv_id", "at", leaving.alias("length"), F.when(inside, F.col("into")).otherwise(F.col("after")).alias("next_id"),
        F.when(inside, F.lit(-1)).otherwise(F.col("after_at")).cast("long").alias("next_at"))


def _ranked(stretches: DataFrame) -> DataFrame:
    """(conv_id, at, to_end): arcs from the start of each stretch to the end of the tour.

    Pointer jumping: in every round each stretch takes over the sum and the successor of its
    successor, so the number of rounds is the logarithm of the number of stretches.
    """
    current = stored(stretches.withColumnRenamed("length", "to_end"), "trie-tour")
    for _ in range(current.count().bit_length()):
        ahead = current.select(
            F.col("conv_id").alias("next_id"), F.col("at").alias("next_at"), F.col("to_end").alias("more"),
            F.col("next_id").alias("then_id"), F.col("next_at").alias("then_at"))
        moved = current.join(ahead, ["next_id", "next_at"]).select(
            "conv_id", "at", (F.col("to_end") + F.col("more")).alias("to_end"),
            F.col("then_id").alias("next_id"), F.col("then_at").alias("next_at"))
        current = stored(moved.unionByName(current.where("next_id is null")), "trie-tour")
    return current.select("conv_id", "at", "to_end")


def _positions(nodes: DataFrame, ranked: DataFrame) -> DataFrame:
    """``nodes`` with the tour positions ``enter`` and ``leave``, counted from 0."""
    total = 2 * nodes.count()
    down = ranked.where("at < 0").select("conv_id", (F.lit(total) - F.col("to_end")).alias("begin"))
    forks = ranked.where("at >= 0").select("conv_id", F.col("at").alias("depth"),
                                           (F.lit(total) - F.col("to_end") + F.col("at")).alias("fork_sum"))
    path = Window.partitionBy("conv_id")
    # On the way up, position plus depth is constant from one fork to the next.
    below = path.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = nodes.join(forks, ["conv_id", "depth"], "left").join(down, "conv_id").withColumns({
        "top": F.min("depth").over(path), "bottom": F.max("depth").over(path),
        "up_sum": F.last("fork_sum", ignorenulls=True).over(below)})
    turned = F.col("begin") + 2 * F.col("bottom") - F.col("top") + 1
    return placed.withColumns({"enter": F.col("begin") + F.col("depth") - F.col("top"),
                               "leave": F.coalesce("up_sum", turned) - F.col("depth")}).drop(
        "begin", "fork_sum", "top", "bottom", "up_sum")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens) from running sums along the tour.

    Positions are summed up in blocks; a block starts from the totals of those before it.
    """
    arcs = stored(nodes.select("conv_id", "depth", F.explode(F.array(
        F.struct(F.col("enter").alias("position"), (F.col("leave") == F.col("enter") + 1).cast("long").alias("leaf"),
                 F.col("saved").alias("saved"), F.lit(1).alias("sign")),
        F.struct(F.col("leave").alias("position"), F.lit(0).cast("long").alias("leaf"),
                 F.lit(0).cast("long").alias("saved"), F.lit(-1).alias("sign")))).alias("arc")).select(
        "conv_id", "depth", "arc.*", F.floor(F.col("arc.position") / BLOCK_ARCS).alias("block")), "trie-arcs")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = arcs.groupBy("block").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("savings")).select(
        "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("leaves", "savings")])
    before = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    summed = arcs.withColumns({"leaf": F.coalesce(F.sum("leaf").over(before), F.lit(0)),
                               "saved": F.coalesce(F.sum("saved").over(before), F.lit(0))}).join(offsets, "block")
    return summed.groupBy("conv_id", "depth").agg(
        F.sum(-F.col("sign") * (F.col("leaf") + F.col("leaves"))).alias("n_leaves"),
        F.sum(-F.col("sign") * (F.col("saved") + F.col("savings"))).alias("saved_tokens"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids with the same prefix as one text each."""
    key, ids = None, []

    def run() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"prefix": [key], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for prefix, conv_id in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if ids and (prefix != key or len(ids) == IDS_AT_ONCE):
                yield run()
                ids = []
            key = prefix
            ids.append(conv_id)
    if ids:
        yield run()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's joined texts, taken in one after another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if prefix != key:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = prefix, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_pydict({"prefix": [k for k, _ in done], "ends_sha256": [d for _, d in done]})
    if digest:
        yield pa.RecordBatch.from_pydict({"prefix": [key], "ends_sha256": [digest.hexdigest()]})


def _ends(prefixes: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): digest of the ids of all conversations that end with the prefix."""
    last = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    runs = last.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id").mapInArrow(
        _joined_ids, "prefix binary, first long, ids string")
    return runs.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(
        _digests, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all share.

    ``turns`` has conv_id, turn, role and text; conversations without turns can be named by
    ``conversations``. Columns: conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the subtree, itself
    included), saved_tokens (code points that need not be stored or computed again where the
    subtree's texts are shared) and ends_sha256 (of the sorted ids of conversations that end here).

    Turns are ordered by ``turn``, null first; equal ones by a digest of role and text, so the order
    of rows never matters. Null roles and texts are empty. Rows with a null conv_id are left out,
    repeated rows are repeated turns, other columns are ignored. No rows give an empty result.
    """
    spark = turns.sparkSession
    ship_package(spark)
    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").where(
        "conv_id is not null")
    named = given if conversations is None else conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    prefixes = stored(conversation_prefixes(given, named.where("conv_id is not null")), "trie-turns")
    nodes = stored(_nodes(prefixes), "trie-nodes")
    placed = stored(_positions(nodes, _ranked(_stretches(nodes))), "trie-positions")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    return (placed.join(_subtree_sums(placed), ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left")
            .join(_ends(prefixes), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))

"""The trie of conversations that begin alike, by digests of blocks of turns.

A node is a distinct sequence of first turns, and its members are the
conversations that start with it. Every turn gets a digest of all turns up to
it, so equal digests mean equal beginnings. Conversations are first grouped by
the digests at the ends of blocks of ``BLOCK_TURNS`` turns. One conversation
stands for each distinct block from then on. Where a block has no sibling, all
its turns have the members of the block; only where siblings diverge are the
turns inside them grouped one by one.

Each node is owned by its smallest member. A conversation owns the nodes from
some depth on down to its end, and every node of a subtree has an owner that
runs through the top of the subtree. So totals of subtrees are sums, along each
conversation, of what it owns below a turn, added up by node: one pass for a
trie of any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 8
#: Nodes with more than one in so many nodes as children are joined apart.
HEAVY_SHARE = 1_000
#: Conversation ids that differ only in so many low bits are joined to one text.
LIST_BITS = 16

_NODE = pa.struct([("x", pa.int64()), ("y", pa.int64())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every turn with the node that it leads to.

    ``turns`` has conv_id, turn, role and text. Turns stand by ``turn``, nulls
    first; equal numbers stand in an order that only their role and text
    decide. A null role or text counts as empty, and rows without a conv_id
    count for nothing. ``conversations`` may add ids of conversations without
    any turn. Other columns are ignored.

    Each conversation also has a row of depth 0 for the root. Columns:
    conv_id, depth, chars (code points of the turn's text), node, parent,
    start (the node before the turn's block), last (whether the conversation
    ends here).
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where(F.col("conv_id").isNotNull()).distinct().withColumns({"_real": F.lit(False), "turn": F.lit(None).cast("long")})
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(True).alias("_real"), F.col("turn").cast("long").alias("turn"),
        F.length(text).cast("long").alias("chars"), F.xxhash64(role, text).alias("_a"), F.xxhash64(text, role).alias("_b"),
    )
    rows = said.unionByName(roots, allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("_real", F.col("turn").asc_nulls_first(), "_a", "_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))

    def prefix(own: str) -> Column:
        # The place is hashed with the turn, so the order of turns counts.
        placed = F.when(F.col("_real"), F.xxhash64("depth", own)).otherwise(F.lit(0).cast("long"))
        return F.bit_xor(placed).over(so_far)

    rows = rows.withColumn("node", F.struct(prefix("_a").alias("x"), prefix("_b").alias("y")))
    return rows.select(
        "conv_id", "depth", F.coalesce("chars", F.lit(0)).cast("long").alias("chars"), "node",
        F.lag("node").over(order).alias("parent"),
        F.last(F.when(F.col("depth") % BLOCK_TURNS == 0, F.col("node")), ignorenulls=True).over(before).alias("start"),
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _trie_nodes(paths: DataFrame) -> DataFrame:
    """node, parent, depth, chars, n_convs and conv_id (the smallest member)."""
    paths = paths.withColumn("_block", F.ceil(F.col("depth") / BLOCK_TURNS))
    block_ends = paths.where((F.col("depth") % BLOCK_TURNS == 0) | F.col("last"))
    blocks = block_ends.groupBy("start", "node", "_block").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    single = blocks.groupBy("start").agg(F.count(F.lit(1)).alias("_n"), F.max("node").alias("node"))
    single = single.where("_n = 1").select("node", F.lit(True).alias("_single"))
    # A conversation has one block of each number, so this finds each block's turns once.
    stand_ins = blocks.join(single, "node", "left").select("conv_id", "_block", "n_convs", "_single")
    held = paths.join(stand_ins, ["conv_id", "_block"])
    columns = ["node", "parent", "depth", "chars", "n_convs", "conv_id"]
    whole = held.where("_single").select(*columns)
    refined = held.where("_single IS NULL").groupBy("node", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return whole.unionByName(refined.select(*columns))


def _subtree_totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """n_leaves and saved_chars of the subtree of every node."""
    owned = nodes.select(
        "conv_id", "depth", F.lit(None).cast("struct<x: bigint, y: bigint>").alias("node"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    zero = F.lit(0).cast("long")
    steps = owned.unionByName(paths.select("conv_id", "depth", "node", zero.alias("leaves"), zero.alias("saved")))
    # Rows of one depth are peers, so a turn also gets what is owned at its own depth.
    from_here = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.select("node", F.sum("leaves").over(from_here).alias("leaves"), F.sum("saved").over(from_here).alias("saved"))
    steps = steps.where(F.col("node").isNotNull() & (F.col("leaves") + F.col("saved") > 0))
    return steps.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"))


def _with_parent_conv(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add parent_conv_id, the smallest member of the parent."""
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Fewer than HEAVY_SHARE nodes can have that many children.
    heavy = F.broadcast(children.where(F.col("n_children") * HEAVY_SHARE > nodes.count()).select("parent").join(owners, "parent"))
    light = nodes.join(heavy, "parent", "left_anti").join(owners, "parent", "left")
    return light.unionByName(nodes.join(heavy, "parent"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversation_paths``, the root included.

    Columns: node, conv_id (smallest member; with the depth it names the node),
    depth, parent_conv_id (the parent's conv_id, null for the root), n_convs
    (members), n_children, n_leaves (childless nodes of its subtree, which
    includes the node) and saved_chars (characters of turns that need not be
    stored again below it: for each node of the subtree, those of its last turn
    for every member but one). Conversations that are equal share all nodes.
    Without any conversation there is no node.
    """
    nodes = _trie_nodes(paths).checkpoint()
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    totals = _subtree_totals(paths, counted)
    return _with_parent_conv(counted, children).join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the lists of each node, which follow each other."""
    node, digest = None, None

    def out(found: list) -> pa.RecordBatch:
        nodes, texts = [n for n, _ in found], [d for _, d in found]
        return pa.RecordBatch.from_arrays([pa.array(nodes, _NODE), pa.array(texts, pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        done = []
        for here, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if here == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = here, hashlib.sha256(ids.encode())
        yield out(done)
    if node is not None:
        yield out([(node, digest.hexdigest())])


def end_digests(paths: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids of all conversations that
    end at the node, ascending and joined by commas. Nodes at which none ends
    are left out. Ids travel in lists of bounded length, and a digest is taken
    list by list, so no task holds all ids of a node."""
    part = F.shiftright("conv_id", LIST_BITS).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    lists = paths.where("last").groupBy("node", part).agg(ids)
    ordered = lists.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(_digests, "node struct<x: bigint, y: bigint>, ends_sha256 string")

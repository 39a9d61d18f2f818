"""Prefix trie of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of those turns.  A
node is known by a hash of all turns down to it, so no task needs more than its own
rows.  Subtree totals come from a rollup by depth bands: a node adds its values to
its ancestors within a band of fixed height only.  The tops of the bands form a far
flatter trie, whose totals are found in the same way and then handed to the band
above.  So a node makes few rows, and even very long conversations take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import stored

#: Levels of the trie in one band.
BAND = 16
#: Columns that hold the two halves of a node's hash, and its parent's.
NODE, PARENT = ["a", "b"], ["parent_a", "parent_b"]


def ordered_turns(
    conversations: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Turns as conv_id, place (from 1), role and text, null roles and texts being empty.

    A null turn number comes first.  Turns that share a number are ordered by role
    and text.  Rows without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turns = conversations.filter(F.col(id_col).isNotNull())
    turns = turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("turn"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "role", "text")


def prefix_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Store the way of each conversation through the trie: a row for each node on it.

    ``turns`` has the columns of :func:`ordered_turns`.  ``ids`` may name more
    conversations in a column conv_id, those without turns.  Returns conv_id, depth (0 for
    the root), the node, its parent, chars (length of its last text) and is_end.
    """
    content = ["place", "role", "text"]
    codes = turns.select(
        "conv_id",
        F.col("place").alias("depth"),
        F.xxhash64(*content).alias("code_a"),
        F.xxhash64(F.lit("second half"), *content).alias("code_b"),
        F.char_length("text").cast("long").alias("chars"),
    )
    named = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id").dropna())
    zero = F.lit(0).cast("long")
    roots = named.distinct().select("conv_id", *(zero.alias(c) for c in ("depth", "code_a", "code_b", "chars")))
    way = Window.partitionBy("conv_id").orderBy("depth")
    # A turn's hash includes its place, so the order of turns matters though XOR ignores it.
    down = {c: F.bit_xor(f"code_{c}").over(way) for c in NODE}
    paths = codes.unionByName(roots).withColumns(down | {"is_end": F.lead("depth").over(way).isNull()})
    parents = [F.col(c).bitwiseXOR(F.col(f"code_{c}")).alias(f"parent_{c}") for c in NODE]
    return stored(paths.select("conv_id", "depth", *NODE, *parents, "chars", "is_end"), "prefix-paths")


def subtree_totals(paths: DataFrame, values: DataFrame, band: int = BAND) -> DataFrame:
    """Sum each column of ``values`` over the subtree of each node, the node included.

    ``paths`` has conv_id, depth and the node; ``values`` the node and whole numbers.
    """
    sums = [F.sum(c).alias(c) for c in values.columns if c not in NODE]
    trail = F.collect_list(F.struct(*NODE)).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, 0))
    within = (F.col("depth") % band).cast("int")
    # All conversations of a node came the same way.
    ways = paths.select(*NODE, "depth", trail.alias("trail")).groupBy(NODE).agg(F.first("depth").alias("depth"), F.first("trail").alias("trail"))
    ways = stored(ways, "trie-ways")

    def handed_up(rows: DataFrame, to) -> DataFrame:
        spread = rows.withColumn("above", F.explode(to)).drop(*NODE, "depth", "trail")
        return spread.select("*", "above.*").groupBy(NODE).agg(*sums)

    own = ways.join(values, NODE)
    inside = handed_up(own, F.slice("trail", -within - 1, within + 1))
    tops = (F.col("depth") > 0) & (within == 0)
    if ways.filter(tops).isEmpty():
        return inside
    inside = stored(inside, "band-totals")
    starts = paths.filter(within == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), *NODE)
    whole = subtree_totals(starts, inside.join(ways.filter(within == 0).select(NODE), NODE), band)
    below = handed_up(ways.filter(tops).join(whole, NODE), F.slice("trail", 1, band))
    return inside.unionByName(below).groupBy(NODE).agg(*sums)


def prefix_trie(paths: DataFrame, band: int = BAND) -> DataFrame:
    """All nodes of the trie that stored ``paths`` make.

    Returns the node, conv_id (the smallest that passes it), depth, parent_conv_id (that
    of the parent, null for the root), n_convs, n_children, n_leaves (nodes without
    children in the subtree) and saved_chars: what storing each node's last text once
    instead of n_convs times saves in the subtree.  No conversation gives no node.
    """
    nodes = paths.groupBy(*NODE, *PARENT, "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, "trie-nodes")
    renamed = [F.col(p).alias(c) for p, c in zip(PARENT, NODE, strict=True)]
    children = nodes.filter("depth > 0").select(*renamed).groupBy(NODE).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").fillna(0, "n_children"), "trie-nodes")
    own = counted.select(
        *NODE,
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
    )
    parents = nodes.select(*(F.col(c).alias(p) for p, c in zip(PARENT, NODE, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    found = counted.join(subtree_totals(paths, own, band), NODE).join(parents, PARENT, "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return found.select(*NODE, "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_chars")


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at a node, ascending and joined by commas.

    Returns the node and ends_sha256 for nodes where any ends.  The ids of a node pass
    one task in order, a batch at a time, however many there are.
    """
    ends = paths.filter("is_end").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*NODE, "ends_sha256"]
        node, running = None, None
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 1))
            ids = list(map(str, batch.column(2).to_pylist()))
            new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for start, end in pairwise([0, *new.tolist(), len(ids)]):
                joined = ",".join(ids[start:end]).encode()
                if node == (a[start], b[start]):
                    running.update(b"," + joined)
                    continue
                if running:
                    done.append((*node, running.hexdigest()))
                node, running = (a[start], b[start]), hashlib.sha256(joined)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, running.hexdigest())], names)

    return ends.mapInArrow(digest, "a long, b long, ends_sha256 string")

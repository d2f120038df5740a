"""The trie of the prefixes that conversations share, and what sharing them saves.

Each distinct sequence of first turns is a node, known by a digest of 128 bits
that chains the digests of its turns.  Nodes are dealt to shards as whole
subtries.  A shard gives every node a slot of a minimal perfect hash table,
checks the digests in the slots, and scatters the counts into flat arrays.
Going from the deepest nodes up, each depth adds its sums to the slots of its
parents.

A subtrie that too many turns run through is split: its first node moves to a
small trie above the shards, to which the shards hand what they found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.groups import whole_tasks
from tenantlens.llm.tables import lookup, saved
from tenantlens.llm.words import mix

#: Turns of conversations that may run through one subtrie of a shard.
SUBTRIE_TURNS = 1 << 20

_NODE = ["a", "b"]
_PARENT = ["pa", "pb"]
_FIGURES = ["children", "leaves", "saved"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every turn the digests of the turns up to it, and of those before it, depth and turns that follow."""
    for table, bounds in whole_tasks(batches):
        counts = np.diff(bounds)
        depth = np.arange(len(table)) - np.repeat(bounds[:-1], counts) + 1
        order = np.argsort(depth, kind="stable")
        columns = {}
        for own, parent, seed in (("a", "pa", np.uint64(1)), ("b", "pb", np.uint64(2))):
            turn = table[own].to_numpy().view(np.uint64)
            digest, before = np.zeros(len(table), dtype=np.uint64), np.zeros(len(table), dtype=np.uint64)
            for rows in np.split(order, np.cumsum(np.bincount(depth)[1:])[:-1]):
                before[rows] = np.where(depth[rows] > 1, digest[rows - 1], 0)
                digest[rows] = mix(before[rows] * _STEP + mix(turn[rows] + seed) + seed)
            columns |= {own: digest.view(np.int64), parent: before.view(np.int64)}
        left = np.repeat(counts, counts) - depth
        yield from pa.table({"conv_id": table["task"], "depth": depth, **{c: columns[c] for c in (*_NODE, *_PARENT)},
                             "bytes": table["bytes"], "left": left}).to_batches()


def perfect_hash(a: np.ndarray, b: np.ndarray):
    """A function from digests to slots 0 to n - 1 of these n distinct ones; -1 for any other digest.

    Each level gives slots to the keys that are alone on their bit, and leaves the rest to the next one.
    """
    def bit(x, y, level, bits):
        return (mix(x ^ mix(y + np.uint64(level + 1))) % np.uint64(bits)).astype(np.int64)

    levels, left, taken = [], np.arange(len(a)), 0
    while len(left):
        if len(levels) > 200:
            raise ValueError("a digest occurs twice")
        place = bit(a[left], b[left], len(levels), 2 * len(left))
        alone = np.bincount(place, minlength=2 * len(left)) == 1
        levels.append((alone, taken + np.cumsum(alone) - 1))
        taken += int(alone.sum())
        left = left[~alone[place]]

    def slots(x, y):
        found, open_ = np.full(len(x), -1), np.arange(len(x))
        for level, (alone, rank) in enumerate(levels):
            place = bit(x[open_], y[open_], level, len(alone))
            found[open_[alone[place]]] = rank[place[alone[place]]]
            open_ = open_[~alone[place]]
        return found

    stored = np.zeros((2, len(a) + 1), dtype=np.uint64)
    stored[:, slots(a, b)] = a, b

    def verified(x, y):
        found = slots(x, y)
        return np.where((found >= 0) & (stored[0][found] == x) & (stored[1][found] == y), found, -1)
    return verified


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up children, leaves and saved bytes over the subtries of each table of nodes.
    The three columns hold what is known from elsewhere; the parent's conversation is null if it is not in the table."""
    for table, _ in whole_tasks(batches):
        a, b, pa_, pb = (table[c].to_numpy().view(np.uint64) for c in (*_NODE, *_PARENT))
        slots = perfect_hash(a, b)
        slot, order = slots(a, b), np.empty(len(a), dtype=np.int64)
        order[slot] = np.arange(len(a))
        depth, conv, children, leaves, saving = (table[c].to_numpy()[order] for c in ("depth", "conv_id", *_FIGURES))
        parent = np.where(depth > 0, slots(pa_[order], pb[order]), -1)
        inside = parent >= 0
        children = children + np.bincount(parent[inside], minlength=len(a))
        leaves = leaves + (children == 0)
        saving = saving + (table["n_convs"].to_numpy()[order] - 1) * table["bytes"].to_numpy()[order]
        deep = np.flatnonzero(inside)[np.argsort(-depth[inside], kind="stable")]
        for rows in np.split(deep, np.flatnonzero(np.diff(depth[deep])) + 1):
            np.add.at(leaves, parent[rows], leaves[rows])
            np.add.at(saving, parent[rows], saving[rows])
        out = table.select([*_NODE, *_PARENT, "depth", "conv_id", "n_convs"]).take(pa.array(order))
        out = out.append_column("parent_conv_id", pa.array(conv[parent], mask=~inside))
        for name, values in zip(_FIGURES, (children, leaves, saving)):
            out = out.append_column(name, pa.array(values.astype(np.int64)))
        yield from out.to_batches()


_SUMMED = "a long, b long, pa long, pb long, depth long, conv_id long, n_convs long, parent_conv_id long, children long, leaves long, saved long"


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows are sorted by node, and only the hash of one node is held."""
    current, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "conv_id"))):
            if (a, b) == current:
                digest.update(b",%d" % conv)
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (a, b), hashlib.sha256(b"%d" % conv)
        yield _hashes(done)
    if current:
        yield _hashes([(*current, digest.hexdigest())])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(ends, pa.string())], ["a", "b", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtrie_turns: int = SUBTRIE_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations.

    `turns` has conv_id, turn, role and text.  Conversations go by turn (null
    first; equal ones in an order that their content decides), null roles and
    texts are empty, and a repeated row is a turn of its own.  `conversations`
    may list further ids, of conversations without turns.  Rows without an id
    are left out, and without any conversation the result is empty.

    Returns conv_id (the smallest that starts so), depth (turns; 0 for the
    root), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (nodes without children from here down, itself included), saved_tokens
    (bytes of text from here down that conversations share with another) and
    ends_sha256 (of the comma-joined ascending ids of the conversations that end
    here).  The turns of a conversation, without texts, meet in one task, and so
    do the ids that a hash covers, which pass through it one at a time.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("task"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.repartition("task").sortWithinPartitions("task", F.asc_nulls_first("turn"), "a", "b").select("task", "a", "b", "bytes")
    steps = saved(rows.mapInArrow(_prefixes, "conv_id long, depth long, a long, b long, pa long, pb long, bytes long, left long"))

    wide = steps.groupBy(*_NODE).agg(F.sum(F.col("left") + 1).alias("turns")).where(F.col("turns") > subtrie_turns).select(*_NODE)
    wide = lookup(wide)
    above = steps.join(wide, _NODE, "left_semi")
    split = above.groupBy("conv_id").agg(F.max("depth").alias("above"))
    below = steps.join(split, "conv_id", "left").where("depth > coalesce(above, 0)")
    tops = below.where("depth = coalesce(above, 0) + 1").select("conv_id", F.xxhash64(*_NODE).alias("task"))
    figures = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
               *[F.first(c).alias(c) for c in ("depth", *_PARENT, "bytes")]]
    nothing = {c: F.lit(0).cast("long") for c in _FIGURES}
    nodes = below.join(tops, "conv_id").groupBy("task", *_NODE).agg(*figures).withColumns(nothing)
    shards = saved(nodes.repartition("task").sortWithinPartitions("task").mapInArrow(_sum_up, _SUMMED))

    # The trie above the shards has the root and the nodes that were split off.
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = saved(ids.distinct())
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in _NODE], "conv_id", "n_convs", *[zero.alias(c) for c in ("depth", *_PARENT, "bytes")])
    handed = shards.where("parent_conv_id is null").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    upper = above.groupBy(*_NODE).agg(*figures).unionByName(root).join(handed, _NODE, "left").fillna(0, _FIGURES)
    upper = saved(upper.withColumn("task", zero).repartition(1).mapInArrow(_sum_up, _SUMMED))

    known = upper.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent"))
    firsts = shards.where("parent_conv_id is null").drop("parent_conv_id").join(lookup(known), _PARENT).withColumnRenamed("parent", "parent_conv_id")
    trie = shards.where("parent_conv_id is not null").unionByName(firsts).unionByName(upper)

    last = steps.where("left = 0").select(*_NODE, "conv_id")
    last = last.union(ids.join(last.select("conv_id"), "conv_id", "left_anti").select(zero, zero, "conv_id"))
    ends = last.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_hash_ids, "a long, b long, ends string")
    return trie.join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

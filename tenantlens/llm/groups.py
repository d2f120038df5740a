"""Connected groups of linked rows, and sorted runs of equal keys inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links: the smallest node that it is connected to.

    Each round hangs the larger neighbours of every node, and then its smaller
    ones, on the smallest it knows.  Paths shrink by a constant factor until
    every component is a star; the number of links never grows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before = saved(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.where("u != v").distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()


def in_blocks(rows: DataFrame, key: str, blocks, spread: str) -> DataFrame:
    """Spread groups that are too large for one task, so that every two rows of a group still meet.

    `blocks` is the number of blocks of a row's group.  Rows are dealt to the
    blocks by a hash of `spread`, and each pair of blocks becomes a `task` of
    its own.  The result is partitioned and sorted by task.
    """
    own = F.pmod(F.xxhash64(F.lit("block"), spread), F.col("__blocks"))
    return (
        rows.withColumn("__blocks", blocks.cast("long")).withColumn("__own", own)
        .withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__blocks") - 1)))
        .withColumn("task", F.xxhash64(key, F.least("__own", "__other"), F.greatest("__own", "__other")))
        .drop("__blocks", "__own", "__other", key)
        .repartition("task").sortWithinPartitions("task")
    )


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal `task`, with the bounds of the runs."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        task = held["task"].to_numpy()
        cuts = np.flatnonzero(task[1:] != task[:-1]) + 1
        if len(cuts):
            yield held.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            held = held.slice(cuts[-1])
    if held is not None and len(held):
        yield held, np.array([0, len(held)])

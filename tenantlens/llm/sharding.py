"""Split a corpus into shards of nearly equal bytes with sampled splitters.

Records are ordered by a hash of their text, then of their id, so a shard is a
random part of the corpus and equal texts lie together.  Keys sampled in
proportion to their size give quantile boundaries; ranges that turn out
overfull are sampled again and subdivided.  The exact sizes of the ranges then
tell in which range each shard boundary falls, and only those ranges are
looked at row by row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tenantlens.llm.tables import lookup, read_table, saved

#: The least ranges for each shard, the most bytes of a mean range, and sampled keys for each range.
RANGES_PER_SHARD = 8
RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 24
#: Equal texts stay in one shard while together they are at most this part of it.
WHOLE_GROUP = 0.1
_LOWEST = -(1 << 63)


def _range_finder(splitters: list[tuple[int, int]]):
    """A function of two key columns: how many of the sorted splitters are at or below the key."""
    first = np.array([a for a, _ in splitters], dtype=np.int64)
    second = np.array([b for _, b in splitters], dtype=np.int64)

    @F.pandas_udf(LongType())
    def find(a: pd.Series, b: pd.Series) -> pd.Series:
        key, tie = a.to_numpy(), b.to_numpy()
        low, high = np.searchsorted(first, key, "left"), np.searchsorted(first, key, "right")
        out = low.astype(np.int64)
        for start in np.unique(low[low < high]):
            rows = np.flatnonzero((low == start) & (low < high))
            end = high[rows[0]]
            out[rows] = start + np.searchsorted(second[start:end], tie[rows], "right")
        return pd.Series(out)

    return find


def _sampled_keys(rows: DataFrame, size: float, wanted: int, seed: int) -> list[tuple[int, int, float]]:
    """About `wanted` keys, drawn in proportion to size out of `size` bytes, each with the bytes it stands for."""
    share = F.least(F.lit(1.0), F.col("size") * F.lit(wanted / max(size, 1.0)))
    drawn = rows.withColumn("share", share).where(F.rand(seed) < F.col("share"))
    return sorted((r.a, r.b, r.size / r.share) for r in drawn.select("a", "b", "size", "share").toLocalIterator())


def _quantiles(sample: list[tuple[int, int, float]], parts: int) -> set[tuple[int, int]]:
    """Boundaries that cut the sample in `parts` of equal weight.  A text that
    was drawn once starts a range; one drawn often is cut inside."""
    if not sample:
        return set()
    weights = np.cumsum([w for *_, w in sample])
    at = np.searchsorted(weights, weights[-1] * np.arange(1, parts) / parts)
    texts = [a for a, *_ in sample]
    often = {a for a, b in zip(texts, texts[1:]) if a == b}
    return {(sample[i][0], sample[i][1] if sample[i][0] in often else _LOWEST) for i in at}


def _measured(rows: DataFrame, splitters: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Rows and bytes of each of the ranges, and whether it has more than one key."""
    found = rows.groupBy(_range_finder(splitters)("a", "b").alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        ((F.min("a") < F.max("a")) | (F.min("b") < F.max("b"))).alias("many"))
    by_range = {r.range: (r.n, r.size, r.many) for r in found.collect()}
    return [by_range.get(i, (0, 0, False)) for i in range(len(splitters) + 1)]


def balanced_ranges(rows: DataFrame, parts: int, seed: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Splitters of about `parts` ranges of (a, b, size) rows, and what the ranges
    hold.  A range of over twice the mean is subdivided until it is smaller or
    one single key."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sorted(_quantiles(_sampled_keys(rows, total, parts * SAMPLES_PER_RANGE, seed), parts))
    while True:
        ranges = _measured(rows, splitters)
        over = [i for i, (_, size, many) in enumerate(ranges) if many and size > 2 * total / parts]
        if not over:
            return splitters, ranges
        seed, known = seed + 1, len(splitters)
        inside = rows.withColumn("range", _range_finder(splitters)("a", "b")).where(F.col("range").isin(over))
        size = sum(ranges[i][1] for i in over)
        pieces = 2 * int(np.ceil(size * parts / total))
        sample = _sampled_keys(inside, size, pieces * SAMPLES_PER_RANGE, seed)
        splitters = sorted({*splitters, *_quantiles(sample, pieces)})
        if len(splitters) == known:
            return splitters, ranges


def _shard_starts(rows: DataFrame, splitters, ranges, shards: int) -> list[tuple[int, int]]:
    """The first key of every shard but the first.  A boundary that would part
    few equal texts moves to the nearer end of their group."""
    sizes = np.array([s for _, s, _ in ranges], dtype=np.float64)
    ends, total = np.cumsum(sizes), float(sizes.sum())
    targets = total * np.arange(1, shards) / shards
    holds = np.minimum(np.searchsorted(ends, targets), len(ranges) - 1)
    spark = rows.sparkSession
    wanted = spark.createDataFrame(
        [(int(r), float(t), float(ends[r] - sizes[r])) for r, t in zip(holds, targets)], "in_range long, goal double, before double")
    near = rows.withColumn("range", _range_finder(splitters)("a", "b")).where(F.col("range").isin(sorted({int(r) for r in holds})))
    group, order = Window.partitionBy("range", "a"), Window.partitionBy("range").orderBy("a", "b")
    near = (
        near.groupBy("range", "a", "b").agg(F.sum("size").alias("size"))
        .withColumn("end", F.sum("size").over(order))
        .withColumn("group_size", F.sum("size").over(group))
        .withColumn("group_end", F.max("end").over(group))
        .join(F.broadcast(wanted), F.col("range") == F.col("in_range"))
    )
    goal = F.col("goal") - F.col("before")
    begins = F.when(F.col("group_size") <= WHOLE_GROUP * total / shards, F.col("group_end") - F.col("group_size") / 2)
    start = F.coalesce(begins, F.col("end") - F.col("size") / 2)
    first = near.where(start >= goal).groupBy("goal").agg(F.min(F.struct("a", "b")).alias("key"))
    found = {r.goal: (r.key.a, r.key.b) for r in first.collect()}
    after = lambda r: splitters[r] if r < len(splitters) else None
    return sorted(k for r, t in zip(holds, targets) if (k := found.get(float(t), after(r))))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0, copy: str | None = None) -> DataFrame:
    """Add size, shard (0 to shards - 1) and slot (0, 1, ... in the shard) to documents.

    `docs` has doc_id and text; the added columns replace columns of the same
    name.  A record counts the UTF-8 bytes of its text plus 8; a null text has
    none.  Shards differ from an equal share by at most half a record or half
    a small group of equal texts at either end.  Rows with the same id and
    text stay together, unless a column `copy` numbers them: then each copy has
    a place of its own, and equal texts are spread over the shards.  Rows of a shard come out in the order of their slots
    within each range.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    number = [copy] if copy else []
    keys = {"__a": F.xxhash64("text", *number), "__b": F.xxhash64("doc_id", "text", *number)}
    rows = saved(docs.select(*[v.alias(k[2:]) for k, v in keys.items()], size.alias("size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters, ranges = balanced_ranges(rows, max(shards * RANGES_PER_SHARD, total // RANGE_BYTES), seed)
    starts = _shard_starts(rows, splitters, ranges, shards)
    splitters = sorted({*splitters, *starts})
    first, places, counts = sorted(starts), [], [0] * shards
    for i, (n, *_) in enumerate(_measured(rows, splitters)):
        shard = sum(s <= splitters[i - 1] for s in first) if i else 0
        places.append((i, shard, counts[shard]))
        counts[shard] += n
    places = docs.sparkSession.createDataFrame(places, "__r long, __shard int, __offset long")
    row = F.row_number().over(Window.partitionBy("__range").orderBy("__a", "__b"))
    out = docs.withColumns(keys | {"__size": size}).withColumn("__range", _range_finder(splitters)("__a", "__b"))
    out = out.withColumn("__row", row).join(lookup(places), F.col("__range") == F.col("__r"))
    return out.withColumns({
        "size": F.col("__size"), "shard": F.col("__shard"), "slot": F.col("__offset") + F.col("__row") - 1,
    }).drop("__a", "__b", "__size", "__range", "__row", "__r", "__shard", "__offset")


def sharded_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of nearly equal bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text").withColumn("text_crc32", F.crc32("text"))
    return shard_documents(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

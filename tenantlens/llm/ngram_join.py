"""Groups of similar texts by a grouped prefix join of their word n-grams.

A text is the set of its word shingles, in one order for all texts: shingles
that many texts share come last, the others by hash.  Two sets of enough
similarity share one of their first shingles (their prefixes).

Sets of equal size with an identical prefix form one group, which is joined as
one.  Groups meet under the shingles of their prefixes, when their sizes allow
the similarity; shingles under which the same groups meet count once.  Then the
groups expand to their members.  A member carries a bitmap in which every
shingle of its set flips one bit: the bits in which two bitmaps differ are at
most the shingles in which the sets do, so no pair over the threshold is lost,
and few others are left.  What is left forms families, within which links are
verified on the full sets.

Rows under a shingle, and sets of a family, are searched breadth first: a row
already reached is not compared again, so many copies cost about their number
and give a star of links, not all pairs.  Equal sets are one set throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.groups import components, in_blocks, whole_tasks
from tenantlens.llm.tables import bound_batches, lookup, read_table, saved
from tenantlens.llm.words import mix, shingle_set, word_hashes

#: Shingles that come last in the order.  How many there are changes the cost of the join, not its result.
COMMON_SHINGLES = 1 << 17
#: Rows under a shingle, and bytes of the sets of a family, that one block of a task holds.
BLOCK_ROWS = 4096
BLOCK_BYTES = 16 << 20
#: Bytes of the smallest bitmap; larger sets have bitmaps of 2, 4, 8, ... times the size.
BITMAP_BYTES = 32


def _describe(length: int):
    """A batch function: size and hash of each text's set; the first row of a batch also has the shingles of several sets."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, distinct = [], [], {}
            for words in word_hashes(batch.column("text")):
                found = shingle_set(words, length)
                sizes.append(len(found))
                nodes.append(int(mix(found + np.uint64(length)).sum(dtype=np.uint64).astype(np.int64)) if len(found) else None)
                distinct[nodes[-1]] = found
            shingles, counts = np.unique(np.concatenate(list(distinct.values()) or [np.zeros(0, np.uint64)]), return_counts=True)
            shared = [[{"shingle": s, "sets": n} for s, n in zip(shingles[counts > 1].view(np.int64).tolist(), counts[counts > 1].tolist())]]
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array((shared + [None] * len(sizes))[:len(sizes)], kind)], ["doc_id", "text_hash", "n_shingles", "node", "shared"])
    return describe


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for the parity of the shingles that fall on it, with at least as many bits as shingles."""
    bits = 8 * BITMAP_BYTES << max(0, math.ceil(math.log2(max(len(shingles), 1) / (8 * BITMAP_BYTES))))
    flips = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _prefixes(length: int, percent: int, common: np.ndarray, rank: np.ndarray):
    """A batch function: bitmap and prefix of each text's set; `common` are the sorted shingles with a rank in the order."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, firsts = [], []
            for words in word_hashes(batch.column("text")):
                found = shingle_set(words, length)
                maps.append(bitmap(found))
                last = np.zeros(len(found), dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    last = np.where(common[at] == found, rank[at], 0)
                size = len(found) + percent * len(found) // -100 + 1
                firsts.append(found[np.argsort(last, kind="stable")[:size]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), pa.array(maps, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                                             ["node", "n", "bitmap", "prefix"])
    return prefixes


def reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Star links of the groups that `near(i, rest)`, a mask over `rest`, connects."""
    rest, links = np.arange(count), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            links += [(root, i) for i in rest[hit]]
            queue += list(rest[hit])
            rest = rest[~hit]
    return links


def near_bitmaps(maps: list[bytes], sizes: np.ndarray, percent: int):
    """Whether the bitmaps and sizes of two sets allow `percent` of similarity."""
    least = min(map(len, maps))
    # Folding a bitmap in halves gives the one with half the bits.
    folded = np.array([np.bitwise_xor.reduce(np.frombuffer(m, dtype=np.uint64).reshape(-1, least // 8), axis=0) for m in maps])

    def near(i, rest):
        differ = np.bitwise_count(folded[rest] ^ folded[i]).sum(axis=1, dtype=np.int64)
        differ = np.maximum(differ, np.abs(sizes[rest] - sizes[i]))
        # With d differing shingles of a + b, the similarity is (a + b - d) / (a + b + d).
        return (100 + percent) * differ <= (100 - percent) * (sizes[rest] + sizes[i])
    return near


def near_sets(sets: list[np.ndarray], percent: int):
    """Whether two sets have `percent` of similarity, by an index of the sets that are left."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(token, np.cumsum(sizes)[:-1])
    index = {}

    def keep(rest):
        left = np.zeros(len(sets), dtype=bool)
        left[rest] = True
        chosen = left[owner]
        order = np.argsort(token[chosen], kind="stable")
        index.update(rest=len(rest), owner=owner[chosen][order], ends=np.cumsum(np.bincount(token[chosen], minlength=int(token.max()) + 1)))

    def near(i, rest):
        if not index or 2 * len(rest) < index["rest"]:
            keep(rest)
        ends = index["ends"][own[i]]
        counts = ends - np.where(own[i] > 0, index["ends"][own[i] - 1], 0)
        place = np.arange(counts.sum()) + np.repeat(ends - np.cumsum(counts), counts)
        shared = np.bincount(index["owner"][place], minlength=len(sets))[rest]
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
    return near


def _star_links(near_in: Callable[[pa.Table], Callable]):
    """A batch function: links between the nodes of each task."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tasks(batches):
            nodes, pairs = table["node"].to_numpy(), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    pairs += [(nodes[a + i], nodes[a + j]) for i, j in reach(b - a, near_in(table.slice(a, b - a)))]
            one, other = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["a", "b"])
    return links


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(w, length).tobytes() for w in word_hashes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("family"), pa.array(found, pa.binary())], ["node", "family", "shingles"])
    return sets


def _meetings(nodes: DataFrame, percent: int) -> DataFrame:
    """(key, node, rows): the nodes that meet in a group, or under a shingle of the prefixes of several groups."""
    groups = nodes.select("group", "n", "prefix").dropDuplicates(["group"])
    # Sizes that allow the similarity are in the same class or in neighbouring ones.
    size_class = F.floor(F.log("n") / (math.log(100 / percent) * (1 + 1e-9)))
    under = groups.select("group", size_class.alias("class"), F.explode("prefix").alias("shingle"))
    several = under.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle")
    under = under.join(several, "shingle").select(
        "group", F.explode(F.array(F.xxhash64("shingle", "class"), F.xxhash64("shingle", F.col("class") + 1))).alias("key"))
    under = saved(under.distinct())
    same = under.groupBy("key").agg(F.count(F.lit(1)).alias("groups"), F.bit_xor(F.xxhash64("group")).alias("which")).where("groups > 1")
    keys = same.groupBy("groups", "which").agg(F.min("key").alias("key")).select("key")
    met = under.join(keys, "key").join(nodes.select("group", "node"), "group").select("key", "node")
    met = saved(met.union(nodes.select(F.col("group").alias("key"), "node")))
    rows = met.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return met.join(rows, "key")


def similar_texts(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts of every row of `docs` (doc_id, text).

    Texts are linked when the Jaccard similarity of their sets of `length`-word
    shingles is at least `percent` (over 0); a text of fewer words is one
    shingle.  No link is lost, save by a collision of 64-bit hashes.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Texts without words, and null texts, are linked with nothing.  Rows without
    an id take part; a group of only such rows has a null component_id.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = saved(rows.mapInArrow(
        _describe(length), "doc_id long, text_hash long, n_shingles long, node long, shared array<struct<shingle: long, sets: long>>"))
    common = found.select(F.inline("shared")).groupBy("shingle").agg(F.sum("sets").alias("sets"))
    common = common.orderBy(F.desc("sets"), "shingle").limit(COMMON_SHINGLES).toPandas()
    shingles = common["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)

    nodes = saved(found.where("node is not null").groupBy("node").agg(F.min("text_hash").alias("h"), F.first("n_shingles").alias("n")))
    texts = docs.join(lookup(nodes), F.xxhash64("text") == F.col("h")).select("node", "n", "text")
    sets = texts.mapInArrow(_prefixes(length, percent, shingles[order], len(order) - order), "node long, n long, bitmap binary, prefix array<long>")
    sets = saved(sets.dropDuplicates(["node"]).withColumn("group", F.xxhash64("n", "prefix")))

    def allowed(table):
        return near_bitmaps(table["bitmap"].to_pylist(), table["n"].to_numpy(), percent)

    met = _meetings(sets, percent).join(sets.select("node", "n", "bitmap"), "node")
    tasks = in_blocks(met, "key", F.ceil(F.col("rows") / BLOCK_ROWS), "node").select("task", "node", "n", "bitmap")
    families = saved(components(tasks.mapInArrow(_star_links(allowed), "a long, b long")).withColumnRenamed("component", "family"))

    def similar(table):
        return near_sets([np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()], percent)

    members = saved(families.join(nodes, "node"))
    sizes = members.groupBy("family").agg(F.sum(F.col("n") * 8).alias("bytes"))
    texts = docs.join(lookup(members.select("node", "family", "h")), F.xxhash64("text") == F.col("h")).select("node", "family", "text")
    full = texts.mapInArrow(_sets(length), "node long, family long, shingles binary").dropDuplicates(["node"]).join(lookup(sizes), "family")
    tasks = in_blocks(full, "family", F.ceil(F.col("bytes") / BLOCK_BYTES), "node").select("task", "node", "shingles")
    linked = saved(components(tasks.mapInArrow(_star_links(similar), "a long, b long")))

    found = found.drop("shared", "text_hash").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = saved(found.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("smallest")))
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return found.join(smallest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_texts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document on runs of four words at 85% similarity."""
    return similar_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=4, percent=85)

"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Its signature has 32 symbols of
16 bits, each the lower bits of a minimum hash, so two signatures differ in a
symbol about as often as the sets differ.  The join finds every pair of
signatures that differ in at most 15 symbols: of 8 chunks of 4 symbols, one
then has at most one error (pigeonhole), and so the pair shares one of the
4 * 8 keys that leave out one symbol of a chunk.  Such pairs form families.
Inside the families, links are confirmed on the full shingle sets.

Equal sets are one node throughout.  Rows that share a key or a family are
searched breadth first: a row already reached is never compared again, so a
group of copies costs about its size and yields a star of links, not pairs.
Groups over a fixed size are spread over tasks in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.groups import components, in_blocks, whole_tasks
from tenantlens.llm.tables import bound_batches, lookup, read_table, saved
from tenantlens.llm.words import mix, shingle_set, word_hashes

SYMBOLS = 32
CHUNK = 4
MAX_ERRORS = 2 * (SYMBOLS // CHUNK) - 1
#: Rows of a key, and bytes of the shingle sets of a family, that one block of a task holds.
BLOCK_ROWS = 4096
BLOCK_BYTES = 16 << 20

_SEEDS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lower 16 bits of the smallest hash of the set under each of the seeds."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096]
        hashed = (part[None, :] ^ _SEEDS[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
        lowest = np.minimum(lowest, (hashed ^ (hashed >> np.uint64(32))).min(axis=1))
    return mix(lowest).astype(np.uint16)


def _sketch(length: int):
    """A batch function: the size, a hash and the signature of each text's shingle set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for words in word_hashes(batch.column("text")):
                found = shingle_set(words, length)
                sizes.append(len(found))
                nodes.append(int(mix(found + np.uint64(length)).sum(dtype=np.uint64).astype(np.int64)) if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_hash", "n_shingles", "node", "signature"])
    return sketch


def _symbols(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node under the keys of its chunks, one symbol of a chunk left out at a time."""
    for batch in batches:
        symbols, keys = _symbols(batch.column("signature")).astype(np.uint64), []
        for chunk in range(0, SYMBOLS, CHUNK):
            for left_out in range(CHUNK):
                key = np.full(len(symbols), chunk * CHUNK + left_out + 1, dtype=np.uint64)
                for i in set(range(CHUNK)) - {left_out}:
                    key = (key << np.uint64(16)) ^ symbols[:, chunk + i] ^ (key >> np.uint64(48))
                keys.append(mix(key))
        nodes = np.tile(batch.column("node").to_numpy(), len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes)], ["key", "node"])


def _reach(count: int, near) -> list[tuple[int, int]]:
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


def _links(tables, linked) -> Iterator[pa.RecordBatch]:
    for table, bounds in tables:
        nodes = table["node"].to_numpy()
        pairs = [(nodes[a + i], nodes[a + j]) for a, b, found in linked(table, bounds) for i, j in found]
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the signatures of a task that differ in at most MAX_ERRORS symbols."""
    def linked(table, bounds):
        symbols = _symbols(table["signature"])
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = symbols[a:b]
            yield a, b, _reach(b - a, lambda i, rest: (own[rest] != own[i]).sum(axis=1) <= MAX_ERRORS)
    yield from _links(whole_tasks(batches), linked)


def _similar_sets(percent: int):
    """A batch function: links between the sets of a task whose Jaccard similarity is at least `percent`."""
    def near_in(sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        marked = np.zeros(int(flat.max()) + 1, dtype=bool)
        state = {"rest": np.arange(len(sets)), "flat": flat, "starts": ends - sizes}

        def near(i, rest):
            if 2 * len(rest) < len(state["rest"]):
                state.update(rest=rest, flat=np.concatenate([flat[ends[j] - sizes[j]:ends[j]] for j in rest]),
                             starts=np.cumsum(sizes[rest]) - sizes[rest])
            own = flat[ends[i] - sizes[i]:ends[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[state["flat"]], state["starts"], dtype=np.int64)[np.searchsorted(state["rest"], rest)]
            marked[own] = False
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
        return near

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table, bounds):
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].slice(a, b - a).to_pylist()]
                    yield a, b, _reach(b - a, near_in(sets))
        yield from _links(whole_tasks(batches), linked)
    return similar


def _shingle_bytes(length: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w, length).tobytes() for w in word_hashes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("family"), pa.array(sets, pa.binary())], ["node", "family", "shingles"])
    return shingles


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The duplicate group of every row of `docs` (doc_id, text).

    Documents are linked when the Jaccard similarity of their sets of
    `length`-word shingles is at least `percent` (80 or more); a text of fewer
    words is one shingle.  Returns doc_id, text_hash (xxhash64 of the text),
    n_shingles, component (equal within a group, null without words), component_id and kept: the smallest
    doc_id that links reach, and whether it is the row's own.  Texts without
    words, and null texts, are linked with nothing.  Rows without an id take
    part; a group of only such rows has a null component_id.  A pair of exactly
    80% is missed by the signatures once in about 10,000.
    """
    bound_batches(docs.sparkSession)
    sketches = saved(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketch(length), "doc_id long, text_hash long, n_shingles long, node long, signature binary"))
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct("text_hash", "signature")).alias("one"), F.first("n_shingles").alias("n"))
    nodes = saved(nodes.select("node", "n", "one.*"))

    keys = nodes.select("node", "signature").mapInArrow(_chunk_keys, "key long, node long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    met = keys.join(shared, "key").join(nodes.select("node", "signature"), "node")
    links = in_blocks(met, "key", F.ceil(F.col("rows") / BLOCK_ROWS), "node").select("task", "node", "signature")
    families = saved(components(links.mapInArrow(_near_signatures, "a long, b long")).withColumnRenamed("component", "family"))

    members = families.join(nodes.select("node", "text_hash"), "node").withColumnRenamed("text_hash", "h")
    texts = docs.join(lookup(members), F.xxhash64("text") == F.col("h")).select("node", "family", "text")
    sets = texts.mapInArrow(_shingle_bytes(length), "node long, family long, shingles binary").dropDuplicates(["node"])
    sizes = families.join(nodes.select("node", "n"), "node").groupBy("family").agg(F.sum(F.col("n") * 8).alias("bytes"))
    sets = sets.join(lookup(sizes), "family")
    tasks = in_blocks(sets, "family", F.ceil(F.col("bytes") / BLOCK_BYTES), "node").select("task", "node", "shingles")
    groups = saved(components(tasks.mapInArrow(_similar_sets(percent), "a long, b long")))

    found = sketches.drop("signature").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = saved(found.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("smallest")))
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", "component", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each duplicate group: that of the smallest doc_id (null
    last).  Rows without words are all kept.  Takes and returns any columns
    beside doc_id and text."""
    keys = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("__id"), F.col("text_hash").alias("__hash")]
    rows = saved(near_duplicates(docs, length, percent).where("component is not null").select("component", *keys))
    first = rows.groupBy("component").agg(F.min(F.struct("__id", "__hash")).alias("first"))
    rows = saved(rows.join(first, "component").groupBy("__id", "__hash").agg(
        F.max(F.struct("__id", "__hash") == F.col("first")).alias("kept"), F.count(F.lit(1)).alias("n")))
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "__hash": F.xxhash64("text")})
    kept = keyed.join(lookup(rows.where("not kept").select("__id", "__hash")), ["__id", "__hash"], "left_anti")
    repeated = lookup(rows.where("kept and n > 1").select("__id", "__hash"))
    if not repeated.isEmpty():
        once = kept.join(repeated, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"])
        kept = kept.join(repeated, ["__id", "__hash"], "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The duplicate group of every document on pairs of words at 80% similarity."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, length=2).select("doc_id", "n_shingles", "component_id", "kept")

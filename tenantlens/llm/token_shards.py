"""Write a corpus as token ids in training order.

Each text becomes sequences of a fixed number of token ids.  A keyed Feistel
permutation gives every sequence its place in a global random order without
storing one: it permutes the numbers below a power of four, and walks on along
its cycle while it is outside the range in use.  Ranges of places become shard
files of fixed stride, so the n-th sequence of a shard is found by seeking, and
training reads on from any place after a stop.

The numbers that are permuted hold the task and the sequence's place in it, as
Spark's own increasing ids do.  They have gaps, so no task waits for the counts
of others and the corpus is tokenised once; a sequence's slot is its rank among
the places that are taken.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.tables import lookup, read_table
from tenantlens.session import checkpoint_root

#: How the byte-level tokenisers split a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A record is this header, the ids, and a mark that ends it.
HEADER = np.dtype([("doc_id", "<i8"), ("part", "<i4"), ("n_tokens", "<i4")])
MARK = b"\xff\xff"
_ROUNDS = 6
#: Most sequences of a task, as a power of two, and most places: those of 30 million tasks.
TASK_BITS = 33
PLACES = 30_000_000 << TASK_BITS


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokeniser of a tiktoken vocabulary file, whose ids must fit into 16 bits."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    found = {base64.b64decode(a): int(b) for a, b in pairs}
    if max(found.values()) >= 0xFFFF:
        raise ValueError("the vocabulary does not fit into 16-bit token ids")
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})


def permuted(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each number below `count` under the permutation that `key` picks."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), np.random.default_rng(key).integers(0, 1 << 63, _ROUNDS, dtype=np.uint64)
    out = places.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def record_bytes(length: int) -> int:
    """The stride of a shard file whose sequences have `length` ids."""
    return HEADER.itemsize + 2 * length + len(MARK)


def write_token_shards(docs: DataFrame, ranks: bytes, folder: str, length: int = 512, shard_bytes: int = 32 << 20, key: int = 0) -> None:
    """Write the sequences of documents (doc_id, text) to shard files in a new `folder`.

    `ranks` is the content of a tiktoken vocabulary file.  A text has at most one
    token for each of its UTF-8 bytes, which bounds the sequences; shards are so
    many that at this bound each takes about `shard_bytes`, whatever the length of
    the texts.  Files are shard=N/part-*; despite their ending they
    hold binary records: header, `length` little-endian 16-bit ids and a mark.
    The last sequence of a text is filled up with zeros.  Null and empty texts
    have no sequence; a null doc_id is stored as -1.
    """
    bound = docs.agg(F.sum(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / length))).first()[0] or 0
    shards = max(1, -(-bound * record_bytes(length) // shard_bytes))
    stride = -(-PLACES // shards)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary.value)._core_bpe.encode_ordinary
        at = TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            for first in range(0, len(batch), 256):
                numbers, records = [], []
                for doc, text in zip(*(batch.column(c).slice(first, 256).to_pylist() for c in ("doc_id", "text"))):
                    ids = array("H", encode(text)) if text else ()
                    for part, start in enumerate(range(0, len(ids), length)):
                        own = ids[start:start + length]
                        header = np.array((-1 if doc is None else doc, part, len(own)), dtype=HEADER).tobytes()
                        records.append(header + own.tobytes().ljust(2 * length, b"\0"))
                        numbers.append(at)
                        at += 1
                place = permuted(np.array(numbers, dtype=np.int64), PLACES, key)
                yield pa.RecordBatch.from_arrays([pa.array(place // stride), pa.array(place), pa.array(records, pa.binary())], ["shard", "place", "record"])

    placed = docs.select("doc_id", "text").mapInArrow(sequences, "shard long, place long, record binary")
    placed = placed.repartition(shards, "shard").sortWithinPartitions("shard", "place", "record")
    lines = placed.select("shard", F.col("record").cast("string").alias("value"))
    lines.write.partitionBy("shard").options(lineSep=MARK.decode("latin-1"), encoding="ISO-8859-1", compression="none").text(folder)


def read_token_shards(spark: SparkSession, folder: str, length: int = 512) -> DataFrame:
    """The records of written shards: slot, shard, byte_offset, doc_id, part, n_tokens and ids (binary)."""
    stride = record_bytes(length)
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, shard long").load(folder)
    sizes = sorted((r.shard, r.length // stride) for r in files.select("shard", "length").collect())
    starts = list(zip((s for s, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    starts = lookup(spark.createDataFrame(starts, "shard long, first long"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, content in zip(*(batch.column(c) for c in ("shard", "first", "content"))):
                rows = np.frombuffer(content.as_buffer(), dtype=np.uint8).reshape(-1, stride)
                for at in range(0, len(rows), 4096):
                    some = rows[at:at + 4096]
                    header = np.ascontiguousarray(some[:, :HEADER.itemsize]).view(HEADER)[:, 0]
                    place = np.arange(at, at + len(some))
                    ids = [r[HEADER.itemsize:HEADER.itemsize + 2 * n].tobytes() for r, n in zip(some, header["n_tokens"])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first.as_py() + place), pa.array(np.full(len(some), shard.as_py())), pa.array(place * stride),
                         pa.array(header["doc_id"].astype(np.int64)), pa.array(header["part"].astype(np.int64)),
                         pa.array(header["n_tokens"].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["slot", "shard", "byte_offset", "doc_id", "part", "n_tokens", "ids"])

    return files.join(starts, "shard").select("shard", "first", "content").mapInArrow(
        records, "slot long, shard long, byte_offset long, doc_id long, part long, n_tokens long, ids binary")


def token_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards under the shared checkpoint folder, and list their sequences as read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    folder = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4()}"
    write_token_shards(read_table(spark, sf_dir, "documents"), ranks, folder)
    return read_token_shards(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")

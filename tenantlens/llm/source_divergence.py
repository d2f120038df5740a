"""Audit of the sources of each language: how far apart their words lie, and which words stand out.

Every term has a smoothed share, in billionths, of all terms of a source and of
all terms of the language.  Two sources are as far apart as their shares differ
over all terms.  A term stands out in a source by how much its share there
exceeds its share in the language.

That excess rises with the term's count in the source and falls with its count
in the language, and ties go to the earlier term.  So a term that k others beat
on all three is not among the first k, whatever the totals are.  Each partition
keeps only the terms that fewer than k of its others beat (its k-skyband), and
the exact shares rank what the partitions kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.tables import bound_batches, lookup, read_table, saved
from tenantlens.llm.words import byte_hashes, hash_words, mix, text_slices

#: Shares are whole billionths, and every term counts as if seen this many times more.
SCALE = 1_000_000_000
SMOOTHING = 5
#: Shares that one task holds at a time when it compares sources.
CELLS = 1 << 20

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1] = _LETTERS[0x80:] = True
_LETTER = byte_hashes(_LETTERS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _lower_strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    """The strings at these places of UTF-8 data, with A-Z in lower case."""
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(_LOWER[data[place]].tobytes()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many texts, the texts of each (lang, source) of a batch hold each
    term; and a row without a term for every (lang, source)."""
    for batch in batches:
        codes = [batch.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source")]
        _, first, group = np.unique(codes[0] * (len(batch) + 1) + codes[1], return_index=True, return_inverse=True)
        parts, texts, at = [], [], 0
        for text, data, offsets in text_slices(batch.column("text")):
            hashes, starts, bounds = hash_words(data, offsets, _LETTER)
            last = _LETTERS[data]
            last[:-1] &= ~_LETTERS[data[1:]]
            edges = offsets[1:][offsets[1:] > offsets[:-1]] - 1
            last[edges] = _LETTERS[data[edges]]
            doc = text + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            parts.append((hashes, doc, starts + at, np.flatnonzero(last) + 1 - starts))
            texts.append(data)
            at += len(data)
        hashes, doc, starts, sizes = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4
        key = mix(hashes.astype(np.uint64) + group[doc].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key, kind="stable")
        key, doc = key[order], doc[order]
        begins = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
        new_doc = np.concatenate([np.ones(min(len(key), 1), bool), (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])]).astype(np.int64)
        one = order[begins]
        terms = _lower_strings(np.concatenate(texts) if texts else np.zeros(0, np.uint8), starts[one], sizes[one])
        rows = pa.array(np.concatenate([first, doc[begins]]).astype(np.int64))
        counts = np.diff(begins, append=len(key))
        docs = np.add.reduceat(new_doc, begins) if len(begins) else counts
        none = np.zeros(len(first), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(rows), batch.column("source").take(rows), pa.concat_arrays([pa.nulls(len(first), pa.string()), terms]),
             pa.array(np.concatenate([none, counts])), pa.array(np.concatenate([none, docs]))], ["lang", "source", "term", "n", "docs"])


def skyband(high: np.ndarray, low: np.ndarray, early: np.ndarray, k: int) -> np.ndarray:
    """Places of the points that fewer than `k` others beat by being no lower in `high` and no
    higher in `low` and `early`.  Of equal points the first ones beat the others."""
    order, kept = np.lexsort((early, low, -high)), np.zeros(0, dtype=np.int64)
    for i in range(0, len(order), 256):
        new = order[i:i + 256]
        before = np.concatenate([kept, new])
        beats = (low[before] <= low[new, None]) & (early[before] <= early[new, None])
        beats[:, len(kept):] &= np.tri(len(new), k=-1, dtype=bool)
        kept = np.concatenate([kept, new[beats.sum(axis=1) < k]])
    return kept


def _skybands(k: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [batch.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source")]
            group = codes[0] * (len(batch) + 1) + codes[1]
            high, low = batch.column("n").to_numpy(), batch.column("lang_n").to_numpy()
            early = pc.rank(batch.column("term"), sort_keys="ascending", tiebreaker="first").to_numpy().astype(np.int64)
            for one in np.unique(group):
                own = np.flatnonzero(group == one)
                yield batch.take(pa.array(own[skyband(high[own], low[own], early[own], k)]))
    return keep


def _apart(groups: pa.Table, terms: pa.Table) -> pa.Table:
    """The summed differences of the shares of every two sources over some terms of a language."""
    sources = groups["source"].combine_chunks()
    code = terms["term"].combine_chunks().dictionary_encode()
    shares = np.tile(groups["unseen"].to_numpy(), (len(code.dictionary), 1))
    shares[code.indices.to_numpy(), pc.index_in(terms["source"], value_set=sources).to_numpy()] = terms["share"].to_numpy()
    sums = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(sources))], dtype=np.int64)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": groups["lang"].take(pa.array(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": sums[one, other]})


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * vocabulary)), exactly; 0 without a vocabulary."""
    return F.when(F.col("vocabulary") > 0, F.expr(
        f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * {SCALE}) div nullif({total} + {SMOOTHING} * vocabulary, 0)")).otherwise(0).cast("long")


def source_divergence(docs: DataFrame, min_docs: int = 30, k: int = 50) -> DataFrame:
    """How the sources of every language differ.

    `docs` has lang, source and text; nulls count as empty strings.  Terms are
    runs of letters (all characters beyond ASCII are letters), A-Z in lower
    case.  Those in at least `min_docs` texts of a language are its vocabulary.
    Returns lang, source, part, item, value and rank (from 1, by value, ties by
    item in UTF-8 order).  In part 'pair' the items are all other sources of the
    language, and value is the summed difference of the shares.  In part 'term'
    they are the `k` terms whose share in the source exceeds that in the
    language most.  A source without terms is listed too.  Repeated rows count
    each time, and an empty table gives an empty result.

    The shares of a language's sources for some terms meet in one task, which
    takes fewer terms the more sources there are.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = saved(by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"),
    ).where(F.col("term").isNull() | (F.col("docs") >= min_docs)).select("lang", "term", "lang_n", F.inline("sources")))

    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.count_distinct("source").alias("sources"),
                                      F.sum("n").alias("lang_total"))
    groups = lookup(totals.join(langs, "lang").withColumn("parts", F.ceil(F.greatest(F.lit(1), F.col("vocabulary") * F.col("sources")) / CELLS)))

    seen = terms.where("term is not null")
    part = F.pmod(F.xxhash64("term"), F.col("parts")).alias("part")
    shares = seen.join(groups, ["lang", "source"]).select("lang", part, "term", "source", _share("n", "total").alias("share"))
    spread = groups.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           *[F.col(c).alias(c) for c in ("lang", "source")], _share("0", "total").alias("unseen"))
    apart = spread.groupBy("lang", "part").cogroup(shares.groupBy("lang", "part")).applyInArrow(
        _apart, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    kept = seen.where("n > 0").sortWithinPartitions("lang", "source").mapInArrow(_skybands(k), seen.schema)
    excess = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"), F.lit("term").alias("part"))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(first).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.select(*columns, rank).unionByName(excess.where("value > 0").select(*columns, rank).where(F.col("rank") <= k))


def source_divergence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words, per language."""
    return source_divergence(read_table(spark, sf_dir, "documents"))

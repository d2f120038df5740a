"""Document fingerprints by consistent weighted sampling.

A text is its words weighted by their counts.  For each of 32 samples every
word draws two gamma variables and an offset from its hash; together with the
word's weight they give it a value, and the smallest value is the sample.  Two
texts agree in a sample with a probability equal to their generalised Jaccard
similarity (the sum of the smaller weights over the sum of the larger), so the
share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.tables import lookup, read_table, saved

SAMPLES = 32
#: Hex digits that a fingerprint keeps of each sample.
DIGITS = 4
#: Text of neighbouring documents that one task compares, unless that makes more than MAX_RANGES ranges.
RANGE_BYTES = 4 << 20
MAX_RANGES = 1 << 17
#: Keys that are drawn for each range to find where it starts.
KEYS_PER_RANGE = 16
#: Starts of ranges that are searched at once.
_STARTS = 256
_LOWEST = -(1 << 63)


def sample_value(term: Column, weight_log: Column, number: int) -> Column:
    """The value of a term (a hash) in one sample: c * exp(-r * (t - b + 1)), with r and c gamma
    distributed of shape 2, b uniform, and t = floor(log(weight) / r + b)."""
    x, y = F.xxhash64(term, F.lit(2 * number)), F.xxhash64(term, F.lit(2 * number + 1))
    part = lambda h, shift, bits: (F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << bits) - 1)) + 0.5) / float(1 << bits)
    r, b = -F.log(part(x, 0, 21) * part(x, 21, 21)), part(x, 42, 22)
    c = -F.log(part(y, 0, 32) * part(y, 32, 32))
    return c * F.exp(-r * (F.floor(weight_log / r + b) - b + 1))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The `fingerprint` of the text of each row, by its `keys`, which tell all rows apart.
    If the rows are partitioned by one of the keys, nothing is shuffled."""
    # White space around a text adds no word; a text without words has the empty one.
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = texts.select(*keys, F.explode(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.select(*keys, "term", F.log("n").alias("weight"))
    samples = weighted.groupBy(*keys).agg(*[F.min(sample_value(F.col("term"), F.col("weight"), i)).alias(f"s{i}") for i in range(SAMPLES)])
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(f"s{i}")), 16, "0"), 1, DIGITS) for i in range(SAMPLES)]
    return samples.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two fingerprints."""
    same = [(F.substring(a, 1 + i * DIGITS, DIGITS) == F.substring(b, 1 + i * DIGITS, DIGITS)).cast("int") for i in range(SAMPLES)]
    return sum(same[1:], same[0]) / float(SAMPLES)


def range_starts(keys: DataFrame, total: int, parts: int) -> Column:
    """The first keys of all but the lowest of about `parts` ranges of equal size, in sorted
    blocks, of rows (key, size) that have `total` bytes.  It is one literal, however many they are.

    Keys are drawn in proportion to their size, large ones several times, by a hash, so a task
    that is run again draws the same ones.  Every so many draws start a range.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("key", F.lit("range")), 11) + 0.5) / float(1 << 53)
    draws = F.floor(F.col("size") * (parts * KEYS_PER_RANGE / max(total, 1)) + chance)
    drawn = keys.select("key", draws.alias("draws")).where("draws > 0")
    drawn = drawn.withColumn("n", F.sum("draws").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)))
    starts = drawn.where(F.floor(F.col("n") / KEYS_PER_RANGE) > F.floor((F.col("n") - F.col("draws")) / KEYS_PER_RANGE))
    blocks = starts.groupBy(F.floor(F.col("n") / (KEYS_PER_RANGE * _STARTS))).agg(F.sort_array(F.collect_list("key")).alias("block"))
    found = blocks.agg(F.sort_array(F.collect_list("block")).alias("starts"))
    return F.from_json(F.lit(found.select(F.to_json("starts")).first()[0]), found.schema["starts"].dataType)


def range_of(key: Column, starts: Column) -> Column:
    """The range of a key: how many starts are at or below it, counted in its block only."""
    block = F.size(F.filter(starts, lambda b: F.get(b, F.lit(0)) <= key))
    inside = F.size(F.filter(F.get(starts, block - 1), lambda s: s <= key))
    return F.when(block > 0, (block - 1) * (_STARTS + 1) + inside).otherwise(0)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """The fingerprints of documents (doc_id, text), of an edited text of each, and their likeness.

    Documents follow each other by descending doc_id (null last; equal ids by a
    hash of the text), and the first follows the last.  An edit replaces the
    last half of a text by as many characters from the start of the next.  A
    null text is empty; empty texts are alike and unlike all others.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.coalesce("doc_id", F.lit(_LOWEST)).alias("place"), F.xxhash64(text).alias("tie"))
    docs = docs.select("doc_id", text.alias("text"), key.alias("key"))
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    if size is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                     "edited_fingerprint string, near_edited double, near_next double")
    parts = min(size // RANGE_BYTES + 1, MAX_RANGES)
    starts = range_starts(docs.select("key", (F.octet_length("text") + 8).alias("size")), size, parts)
    docs = docs.withColumn("range", range_of(F.col("key"), starts))

    # The last document of a range is followed by the first of the next range that has any.
    heads = saved(docs.groupBy("range").agg(F.max("key").alias("key")))
    around = Window.orderBy(F.desc("range"))
    heads = saved(heads.select(F.col("range").alias("of"), F.coalesce(F.lead("key").over(around), F.first("key").over(around)).alias("key")))
    heads = docs.select("key", F.col("text").alias("head")).join(lookup(heads), "key").select("of", "head").dropDuplicates(["of"])

    order = Window.partitionBy("range").orderBy(F.desc("key"))
    rows = docs.repartition(parts, "range").withColumns({"row": F.row_number().over(order), "next": F.lead("text").over(order)})
    rows = rows.join(heads, F.col("range") == F.col("of"), "left")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next", "head"), F.lit(1), half))
    rows = rows.withColumn("edited", edited)

    # Words are grouped under numbers only: a digest of the text in the key would be copied for each word.
    # The digests are joined back from the same partitions, so no text is shuffled for them.
    keys = ["range", "row", "doc_id"]
    versions = F.array(
        F.struct(F.lit(0).alias("version"), F.col("text")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")),
        F.struct(F.lit(2).alias("version"), F.when(F.col("next").isNull(), F.col("head")).alias("text")))
    texts = rows.select(*keys, F.explode(F.filter(versions, lambda v: (v.version < 2) | v.text.isNotNull())).alias("v"))
    found = fingerprints(texts.select(*keys, "v.version", "v.text"), [*keys, "version"])
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    found = found.groupBy(*keys).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint"), of(2).alias("head"))
    found = found.withColumn("next", F.coalesce("head", F.lead("fingerprint").over(Window.partitionBy("range").orderBy("row"))))
    digests = rows.select(*keys, n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")).alias("d")
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"d.{k}")) if k == "doc_id" else F.col(f"f.{k}") == F.col(f"d.{k}") for k in keys]
    found = found.alias("f").join(digests, same).drop(F.col("f.doc_id"))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next").alias("near_next"))


def document_fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document, next to those of a half-replaced text and of the next document."""
    return fingerprint_edits(read_table(spark, sf_dir, "documents"))

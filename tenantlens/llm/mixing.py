"""Mix sources to target weights by capped water-filling.

Every source gets a share of a word budget by its weight, but never more than
`max_epochs` times its own size: sources above that are clamped, and what they
leave is reshared by weight among the rest until no source is above its cap.
A source whose target is 1.3 times its size gives every document once and
documents worth 0.3 of its words a second time, chosen by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.tables import lookup, read_table, saved

#: Documents of a source are ordered by a 63-bit hash; its upper bits name one of 4096 buckets.
_BUCKET_SHIFT = 51


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` to sources of (source, source_size, weight).

    The level is the budget a unit of weight gets.  Each round clamps the
    sources whose cap lies below the level and reshares what is left, which
    raises the level; the rounds end when no further source is clamped.  A
    source without a positive weight gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double")
    level, clamped = 0.0, -1
    while True:
        full = (weight > 0) & (cap <= weight * F.lit(level))
        row = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("free"),
        ).first()
        if row.clamped == clamped or not row.free:
            break
        clamped, level = row.clamped, (budget - row.used) / row.free
    target = F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(F.lit(0.0))
    return sources.withColumn("target", target if clamped >= 0 and row.free else F.when(weight > 0, cap).otherwise(F.lit(0.0)))


def mix_sources(docs: DataFrame, weights, budget_share: float, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Documents with the number of times that the mix takes each.

    `docs` has doc_id, source and text.  `weights` takes a DataFrame of
    (source, source_size) and returns it with `weight`.  `budget_share` is the
    size of the mix as a share of all words.  Added columns (they replace
    columns of the same name): size, source_size, target, copies, taken.

    A null source is a source of its own, a null text has no words.  The words
    taken from a source differ from its target by at most half a document.
    Rows with the same id and text are taken alike.  No column of `docs` is
    shuffled but the size and hash of each row.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).bitwiseAND(F.lit((1 << 63) - 1))
    size = word_count(F.col("text"))
    rows = saved(docs.select("source", size.alias("size"), key.alias("key")))
    bucket = F.shiftright("key", _BUCKET_SHIFT).alias("bucket")
    buckets = saved(rows.groupBy("source", bucket).agg(F.sum("size").alias("bucket_size")))
    sources = saved(weights(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = fill_targets(sources, budget_share * total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    sources = saved(sources.withColumn("whole", whole).withColumn("rest", F.col("target") - whole * F.col("source_size")))

    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    plan = sources.select(F.col("source").alias("of"), "rest")
    edge = (
        buckets.withColumn("before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bucket_size")))
        .select("of", F.col("bucket").alias("edge"), "before", "rest")
    )
    edge = saved(edge)
    inner = Window.partitionBy("source").orderBy("key")
    middle = F.col("before") + F.sum("size").over(inner) - F.col("size") / 2
    cut = (
        rows.join(lookup(edge), F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", _BUCKET_SHIFT) == F.col("edge")))
        .withColumn("within", middle <= F.col("rest"))
        .groupBy("source", "edge")
        .agg(F.max(F.when(F.col("within"), F.col("key"))).alias("last"))
        .select(F.col("source").alias("of"), F.coalesce("last", F.shiftleft("edge", _BUCKET_SHIFT) - 1).alias("last"))
    )
    chosen = sources.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.struct("source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")).alias("__mix"),
        F.col("source").alias("__mix_source"),
    )
    copies = F.col("__mix.whole") + (F.col("__key") <= F.col("__mix.last")).cast("long")
    out = docs.withColumn("__key", key).join(lookup(saved(chosen)), F.col("source").eqNullSafe(F.col("__mix_source")))
    return out.withColumns({
        "size": size, "source_size": F.col("__mix.source_size"), "target": F.col("__mix.target"), "copies": copies,
    }).withColumn("taken", F.col("size") * F.col("copies")).drop("__mix", "__mix_source", "__key")


def cycled_weights(cycle=(5.0, 2.0, 1.0)):
    """Weights that repeat `cycle` over the sources in code-point order, null last."""
    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))
    return weigh


def mixed_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with no source beyond two epochs."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycled_weights(), budget_share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")

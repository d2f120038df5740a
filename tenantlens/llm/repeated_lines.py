"""Delete later copies of runs of lines that repeat within or across documents.

Every line of every document starts a suffix of its document.  Prefix doubling
ranks the suffixes by their first 1, 2, 4, ... lines: the rank for twice the
length joins the rank of a suffix with that of the one that many lines on.
Suffixes of equal rank are an interval of the suffix array whose common prefix
is at least that long; suffixes that are alone drop out, so the rounds end with
the longest repeated run.  Going back from the longest length to the shortest
gives for each suffix the longest prefix that an earlier suffix shares; a
marker stands for the first suffix of each interval, which shares less itself.
Runs of enough words are deleted there; the first copy stays.

Ranks are hashes: intervals need equal prefixes to have equal ranks, not any
particular order, and so no step sorts all suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.mixing import word_count
from tenantlens.llm.tables import lookup, read_table, saved


def _repeated(suffixes: DataFrame) -> DataFrame:
    """The (doc, line, rank) rows whose rank another row has too."""
    ranks = suffixes.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")
    return saved(suffixes.join(ranks, "rank", "left_semi").select("doc", "line", "rank"))


def doubled_ranks(lines: DataFrame) -> list[DataFrame]:
    """The repeated suffixes of (doc, line, rank) by their first 1, 2, 4, ... lines."""
    levels = [_repeated(lines)]
    while not levels[-1].isEmpty():
        ranks, step = levels[-1], 1 << (len(levels) - 1)
        after = ranks.select("doc", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
        pairs = ranks.join(after, ["doc", "line"]).withColumn("rank", F.xxhash64("rank", "next"))
        levels.append(_repeated(pairs.select("doc", "line", "rank")))
    return levels[:-1]


def earlier_copies(levels: list[DataFrame], order: DataFrame) -> DataFrame:
    """(doc, line, length): the most lines from there on that an earlier suffix has as well.
    `order` has (doc, place), by which documents come first."""
    if not levels:
        return order.select("doc", F.lit(0).alias("line"), F.lit(0).alias("length")).limit(0)
    found = levels[0].select("doc", "line").join(order, "doc").select(
        "doc", "line", "place", F.lit(0).alias("length"), F.lit(0).cast("long").alias("rank"), F.lit(False).alias("marker"))
    suffix = F.struct("place", "doc", "line", "length")
    for step in reversed(range(len(levels))):
        more = levels[step].select("doc", F.col("line").alias("at"), F.col("rank").alias("next"))
        tried = found.withColumn("at", F.col("line") + F.col("length")).join(more, ["doc", "at"], "left").drop("at")
        tried = saved(tried.withColumn("longer", F.when(F.col("next").isNotNull(), F.xxhash64("length", "rank", "next"))))
        first = tried.where("longer is not null").groupBy("longer").agg(F.min(suffix).alias("first"), F.count(F.lit(1)).alias("n"))
        stays = F.struct("length", "rank", "marker")
        moves = [F.struct((F.col("length") + (1 << step)).alias("length"), F.col("longer").alias("rank"), m.alias("marker"))
                 for m in (F.col("marker"), F.lit(True))]
        # The first suffix of an interval has no earlier copy of the longer prefix, but later ones go on comparing with it.
        places = F.when(F.col("first") < suffix, F.array(moves[0])).when(F.col("first") == suffix, F.array(stays, moves[1])).otherwise(F.array(stays))
        # Most suffixes have no longer prefix to compare; they stay as they are, without a join.
        longer = tried.where("longer is not null").join(first.where("n > 1").drop("n"), "longer", "left")
        found = longer.select("doc", "line", "place", F.inline(places)).union(
            tried.where("longer is null").select("doc", "line", "place", "length", "rank", "marker"))
    return found.where("length > 0 and not marker").select("doc", "line", "length")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete runs of whole lines with at least `min_words` words that have an earlier copy.

    `docs` has doc_id and text.  Earlier means a smaller doc_id (null last),
    or further up in the same text.  Added columns, which replace columns of
    the same name: n_lines and removed_lines.  `text` keeps the other lines as
    they are; it is empty when all are deleted, and a null text stays null.
    Rows with the same id and text count as one document.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.where("text is not null").select(key.alias("doc"), "doc_id", "text")
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    levels = doubled_ranks(lines.select("doc", "line", F.xxhash64("words").alias("rank")).distinct())
    order = texts.groupBy("doc").agg(F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("place"))
    copies = saved(earlier_copies(levels, order))

    # A run that ends no later than one that starts before it is part of that one.
    reached = F.max(F.col("line") + F.col("length")).over(
        Window.partitionBy("doc").orderBy("line").rowsBetween(Window.unboundedPreceding, -1))
    runs = copies.withColumn("reached", reached).where("reached is null or line + length > reached")
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("line", "length")).alias("runs"))
    out = docs.withColumn("__doc", key).join(lookup(runs.withColumnRenamed("doc", "__of").withColumnRenamed("runs", "__runs")),
                                             F.col("__doc") == F.col("__of"), "left")
    split = F.split("text", "\n")
    long_runs = F.filter("__runs", lambda r: word_count(F.array_join(F.slice(split, r.line + 1, r.length), "\n")) >= min_words)
    out = out.withColumn("__runs", F.when(F.col("__runs").isNotNull(), long_runs))
    kept = F.filter(split, lambda _, n: ~F.exists("__runs", lambda r: (n >= r.line) & (n < r.line + r.length)))
    changed = F.size("__runs") > 0
    kept_text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return out.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(split)),
        "removed_lines": F.when(changed, F.size(split) - F.size(kept)).otherwise(0),
        "text": kept_text,
    }).drop("__doc", "__of", "__runs")


def documents_without_repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has line by line."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "removed_lines", "text")

"""Accounts of a client whose names are equal or nearly equal.

A name is the set of its runs of three characters.  Two sets of enough
similarity share one of their first runs, when all sets have the rarest runs
first.  So names meet under these few runs only, and not with every other name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.joins import materialize
from tenantlens.operators.staging import with_staged_views
from tenantlens.plans.inputs import staged

PERCENT = 80
RUN = 3


def name_parts(name: Column) -> Column:
    """The distinct runs of three characters of a name; a shorter name is its own only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - RUN + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(RUN))))


def similar_account_names(accounts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of names of a client with a Jaccard similarity of their parts of at
    least ``percent``, that two or more accounts have together.

    Names are compared in lower case and without spaces at the ends.  A name that
    several accounts have pairs with itself.
    """
    rows = accounts.select("client_id", "account_id", F.lower(F.trim("account_name")).alias("name")).where("name <> ''").distinct()
    names = materialize(rows.groupBy("client_id", "name").agg(F.count(F.lit(1)).alias("accounts")).withColumn("parts", name_parts(F.col("name"))))

    listed = names.select("client_id", "name", F.size("parts").alias("n"), F.explode("parts").alias("part"))
    frequency = listed.groupBy("client_id", "part").agg(F.count(F.lit(1)).alias("names"))
    shared = listed.join(frequency, ["client_id", "part"]).groupBy("client_id", "name", "n").agg(
        F.array_sort(F.collect_list(F.struct("names", "part"))).alias("ordered"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    under = shared.select("client_id", "name", "n", F.col("ordered.part").alias("parts"),
                          F.explode(F.slice("ordered", F.lit(1), first.cast("int"))).alias("part"))
    under = materialize(under.where("part.names > 1").select("client_id", "name", "n", "parts", "part.part"))
    a, b = (under.select("client_id", "part", *[F.col(c).alias(f"{c}_{x}") for c in ("name", "n", "parts")]) for x in "ab")
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    # Names are compared where they meet, so only similar pairs are shuffled and not all that share a part.
    met = a.join(b, ["client_id", "part"]).where((F.col("name_a") < F.col("name_b")) & sizes)
    met = met.withColumn("both", F.size(F.array_intersect("parts_a", "parts_b"))).withColumn("either", F.col("n_a") + F.col("n_b") - F.col("both"))
    pairs = met.where(F.col("both") * 100 >= F.col("either") * percent).select(
        "client_id", "name_a", "name_b", (F.col("both") / F.col("either")).alias("similarity")).distinct()
    for x in "ab":
        pairs = pairs.join(names.select("client_id", *[F.col(c).alias(f"{c}_{x}") for c in ("name", "accounts")]), ["client_id", f"name_{x}"])
    # An account listed under both names counts once.
    twice = rows.join(rows.groupBy("client_id", "account_id").agg(F.count(F.lit(1)).alias("k")).where("k > 1"), ["client_id", "account_id"])
    twice = materialize(twice.select("client_id", "account_id", "name"))
    a, b = (twice.withColumnRenamed("name", f"name_{x}") for x in "ab")
    repeated = a.join(b, ["client_id", "account_id"]).where("name_a < name_b").groupBy("client_id", "name_a", "name_b").agg(
        F.count(F.lit(1)).alias("repeated"))
    total = F.col("accounts_a") + F.col("accounts_b") - F.coalesce("repeated", F.lit(0))
    pairs = pairs.join(repeated, ["client_id", "name_a", "name_b"], "left").select("client_id", "name_a", "name_b", "similarity", total.alias("accounts"))
    alone = names.select("client_id", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"), "accounts")
    return pairs.unionByName(alone).where("accounts > 1")


def similar_account_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_account_names(staged(spark, source_dir, "raw_accounts"))


SIMILAR_ACCOUNT_NAMES_SQL = with_staged_views("""
select client_id, name_a, name_b, similarity,
       (select count(distinct account_id) from named n where n.client_id = p.client_id and n.name in (p.name_a, p.name_b)) as accounts
from (select a.client_id, a.name as name_a, b.name as name_b,
             len(list_intersect(a.parts, b.parts)) / cast(len(list_distinct(list_concat(a.parts, b.parts))) as double) as similarity
      from parts a join parts b on a.client_id = b.client_id and a.name <= b.name) p
where similarity >= 0.8 and accounts > 1""", """
named as (
    select distinct client_id, account_id, lower(trim(account_name, ' ')) as name
    from stage_accounts where trim(account_name, ' ') <> ''
),
parts as (
    select client_id, name, list_distinct([substring(name, i, 3) for i in range(1, greatest(length(name) - 1, 2))]) as parts
    from (select distinct client_id, name from named)
)""")

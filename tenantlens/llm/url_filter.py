"""Judge URLs by pattern rules that are found through their rarest token.

A rule is a regular expression with literal tokens (runs of a-z and 0-9) that
every URL it fits must hold.  The index keeps each rule under the one of its
tokens that the fewest URLs have.  The tokens of a URL fetch the candidate
rules, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.tables import lookup, read_table, saved

_TOKEN = r"[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """`pattern` runs on the lower-case host followed by the path.  The rule
    of the highest (rank, length of its name) that fits a URL decides.  The index
    finds a rule by its tokens, so a rule without any is refused."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0

    def __post_init__(self) -> None:
        if not self.tokens or any(re.search(_TOKEN, t) or not t for t in self.tokens):
            raise ValueError(f"the rule {self.name!r} needs literal tokens of a-z and 0-9")


def site_rule(site: str, verdict: str) -> Rule:
    """Fits `site` (host and start of the path, like example.org/news/) and all its subdomains."""
    host, path = site.split("/", 1)
    tokens = tuple(t for t in re.split(_TOKEN, host.lower()) if t)
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}", tokens, rank=1)


def word_rule(word: str, verdict: str) -> Rule:
    """Fits a URL that has `word` as a token of its host."""
    return Rule(word, verdict, rf"^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", (word,))


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a `url`.

    `rule` names the deciding rule, or is null where the default holds.  Null
    urls and urls without :// have an empty host and path and get the default.
    The columns replace columns of the same name.  Each distinct URL is judged
    once; the rules are a list given by the caller, and so fit in memory.
    """
    spark = pages.sparkSession
    named = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for i, r in enumerate(rules)],
        "id int, name string, rule_verdict string, pattern string, tokens array<string>, rank int",
    )
    urls = pages.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("seen"))
    target = F.concat(url_host(F.col("url")), url_path(F.col("url")))
    words = urls.select("url", target.alias("target"), F.explode(F.array_distinct(F.split(F.lower(target), _TOKEN))).alias("token"))
    words = saved(words.join(lookup(named.select(F.explode("tokens").alias("token")).distinct()), "token"))

    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    by_token = named.select("*", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = by_token.groupBy("id", "name", "rule_verdict", "pattern", "rank").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("rarest"))
    index = saved(rarest.withColumn("token", F.col("rarest.token")).drop("rarest"))

    best = F.max(F.struct("rank", F.length("name").alias("length"), "name", "rule_verdict"))
    judged = words.join(lookup(index), "token").where(F.expr("target rlike pattern")).groupBy("url").agg(best.alias("__best"))
    out = pages.join(judged.withColumnRenamed("url", "__url"), F.col("url") == F.col("__url"), "left")
    return out.withColumns({
        "host": url_host(F.col("url")),
        "path": url_path(F.col("url")),
        "rule": F.col("__best.name"),
        "verdict": F.coalesce("__best.rule_verdict", F.lit(default)),
        "rule_rank": F.col("__best.rank"),
    }).drop("__best", "__url")


#: Sites that are decided by hand, and words in a host that mark unwanted sites.
SITE_RULES = [
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
]
UNWANTED_HOST_WORDS = ["adult", "casino", "gambling", "pills", "porn", "xxx"]


def judged_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL; `pattern` names the host word that decided where no site rule did."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rules = SITE_RULES + [word_rule(w, "block") for w in UNWANTED_HOST_WORDS]
    judged = judge_urls(pages, rules)
    by_site = F.col("rule_rank") == 1
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("rule")).alias("pattern"))

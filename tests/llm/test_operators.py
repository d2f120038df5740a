"""Every corpus operator on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantlens.llm import (
    decontamination, fingerprints, mixing, near_duplicates, page_text, quality, repeated_lines, sharding, token_shards, url_filter,
)

SCHEMA = "doc_id long, text string, source string, size long, shard string, leaks int, score string"


def made_up_docs(seed=3):
    """Made-up texts: distinct ones, edited and exact copies, empty, null and very long ones, repeated rows and ids."""
    rng = random.Random(seed)
    words = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l x".split()]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    for text in texts[:12]:
        for _ in range(3):
            copy = text.split()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, " \t\n", "One", "one", " ".join(rng.choices(words, k=40_000))]
    rows = [(i, t, rng.choice(["a", "b", None]), -1, "x", 0, "y") for i, t in enumerate(texts)]
    return rows + rows[:2] + [(None, texts[0], "a", 0, None, None, None), (5, "another text with a known id", "c", 0, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, none):
    rows = made_up_docs()
    sets = []
    for r in rows:
        w = (r[1] or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = Counter()
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        expected[r[0], len(sets[i]), min(ids) if ids else None] += 1
    got = near_duplicates.near_duplicates(docs, length=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_duplicates.drop_near_duplicates(docs, length=2)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    assert near_duplicates.near_duplicates(none).count() == near_duplicates.drop_near_duplicates(none).count() == 0


def test_mix_comes_near_its_targets(docs, none):
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(), 1.5).toPandas()
    assert len(mixed) == len(made_up_docs()) and (mixed["taken"] <= 2 * mixed["size"]).all()
    for _, rows in mixed.groupby("source", dropna=False):
        assert rows["source_size"].iloc[0] == rows["size"].sum() and rows["target"].iloc[0] <= 2 * rows["size"].sum()
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max()
    again = mixing.mix_sources(docs.repartition(5), mixing.cycled_weights(), 1.5).toPandas()
    assert Counter(zip(mixed["doc_id"].fillna(-1), mixed["taken"])) == Counter(zip(again["doc_id"].fillna(-1), again["taken"]))
    assert mixing.mix_sources(none, mixing.cycled_weights(), 1.5).count() == 0


def test_texts_without_words_get_no_extra_copy(spark):
    rows = spark.createDataFrame([(i, "a", "" if i % 2 else "some words here") for i in range(40)], "doc_id long, source string, text string")
    assert {r.copies for r in mixing.mix_sources(rows, mixing.cycled_weights(), 2.0).collect()} == {2}


def test_water_filling_reshares_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 50, 0.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources, 140.0, 2.0).collect()}
    assert targets == pytest.approx({"a": 20, "b": 80, "c": 40, "d": 0})


def test_shards_are_even_and_gapless(spark, docs, none):
    many = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'a very common text', repeat('x', int(id % 50))) text")
    for rows, even in ((many, True), (docs, False)):
        got = sharding.shard_documents(rows, 8).toPandas()
        assert len(got) == rows.count() and got["shard"].between(0, 7).all()
        for _, shard in got.groupby("shard"):
            assert sorted(shard["slot"]) == list(range(len(shard)))
        sizes = got.groupby("shard")["size"].sum()
        assert not even or (len(sizes) == 8 and sizes.max() - sizes.min() < 0.15 * sizes.mean())
    assert sharding.shard_documents(none, 8).count() == 0


def test_quality_learns_from_texts_alone(spark, docs, none):
    rng = random.Random(1)
    # Made-up texts: good ones in small letters, poor ones shouting.
    texts = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=20))) for i in range(400)]
    rows = spark.createDataFrame([(i, t.upper() if i % 3 == 0 else t) for i, t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, label int")
    got = quality.score_quality(rows, labels).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in got)
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert quality.score_quality(none, labels).count() == 0


def test_leaks_are_found_with_other_values(spark, docs, none):
    item = "Today Ann has 3 apples and Tom gives Ann 12 more apples. How many apples does Ann have now?"
    texts = [f"Before that. {item} And after.", item.upper(), item.replace("Ann", "Sue").replace("12", "40"),
             "Today Sue has 9 apples and Tom gives Jim 40 more apples. How many apples does Ann have now?", "Nothing of the sort is in this text, which is as long as it.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.changed_values > 0) for x in r.leaks] for r in decontamination.mark_leaks(rows, bench).collect()}
    assert got == {0: [(7, False)], 1: [(7, False)], 2: [(7, True)], 3: [], 4: [], 5: [], 6: []}
    assert decontamination.mark_leaks(docs, bench.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontamination.mark_leaks(none, bench).count() == 0


def leaked(spark, item, texts):
    """The texts (by place) that hold the item."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = decontamination.mark_leaks(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id for r in marked.where("size(leaks) > 0").collect()}


def test_names_may_start_sentences(spark):
    item = "Ann has 3 apples and Tom gives her 12 more. Ann eats 5 of them. How many apples does Ann have now?"
    other = "Sue has 3 apples and Tom gives her 12 more. Jim eats 5 of them. How many apples does Eve have now?"
    assert leaked(spark, item, [item.replace("Ann", "Sue"), f"Read this. {item.replace('Ann', 'Mary Lee')}", other]) == {0, 1}


def test_numbers_may_be_equal_by_chance(spark):
    item = "Today Ann buys 3 apples and 3 pears for Tom and then 12 plums for the cake that they bake."
    assert leaked(spark, item, [item.replace("3 apples", "4 apples").replace("3 pears", "7 pears"), item.replace("3", "5").replace("12", "5")]) == {0, 1}


def test_spelled_numbers_may_change_and_names_are_compared_throughout(spark):
    item = "On Monday the baker sells three apples and twenty two pears to the man from the village by the lake."
    assert leaked(spark, item, [item.replace("three", "four").replace("twenty two", "9")]) == {0}
    item = "Today Ann has 3 apples and Tom gives Ann 12 more apples. How many apples does Ann have now?"
    names = iter(["Sue", "Jim", "Jim"])
    mixed = " ".join(next(names) if w == "Ann" else w for w in item.split())
    assert leaked(spark, item, [mixed, item.replace("Ann", "Sue")]) == {1}


def test_the_search_needs_no_installed_package(spark):
    index = decontamination.Index([1], ["a text of some words that is long enough for a window"])
    assert {type(v).__module__.split(".")[0] for v in vars(index).values()} <= {"builtins", "numpy"}


def test_short_items_are_found_whole(spark):
    texts = ["They ask: what is the capital of France? Paris.", "What is the capital of a country?", "the capital of France", "France"]
    assert leaked(spark, "What is the capital of France?", texts) == {0}
    assert leaked(spark, "Name France", ["Name", "to name France first", "France, name"]) == {1}
    assert leaked(spark, "How many legs do 3 cats have?", ["How many legs do 5 cats have?", "How many legs have they?"]) == {0}


def test_later_copies_of_line_runs_go(spark, docs, none):
    run = [f"line {i} of a passage that several documents share word for word" for i in range(6)]
    texts = ["\n".join(["first", *run, "end"]), "\n".join(["second", *run[1:], "other"]), "\n".join(run), "first\nend", None, "",
             "\n".join([*run[:4], "between", *run[:4]])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in repeated_lines.drop_repeated_lines(rows, min_words=40).collect()}
    assert got == {0: (texts[0], 0), 1: ("second\nother", 5), 2: ("", 6), 3: (texts[3], 0), 4: (None, 0), 5: ("", 0), 6: ("between", 8)}
    assert repeated_lines.drop_repeated_lines(docs).count() == docs.count()
    assert repeated_lines.drop_repeated_lines(none).count() == 0


def test_a_repeated_run_goes_whatever_its_number_of_lines(spark):
    run = "\n".join(" ".join(f"w{i}x{j}" for j in range(20)) for i in range(3))
    rows = spark.createDataFrame([(0, f"one\n{run}\ntwo"), (1, f"three\n{run}\nfour")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(rows, min_words=50).collect()}
    assert got == {0: f"one\n{run}\ntwo", 1: "three\nfour"}


def test_earlier_copies_are_the_longest(spark):
    rng = random.Random(8)
    texts = [[rng.choice("abc") for _ in range(rng.randint(1, 14))] for _ in range(25)]
    expected = {}
    for d, text in enumerate(texts):
        for i in range(len(text)):
            earlier = [t[j:] for e, t in enumerate(texts[:d + 1]) for j in range(len(t)) if (e, j) < (d, i)]
            expected[d, i] = max((len(os.path.commonprefix([e, text[i:]])) for e in earlier), default=0)
    lines = spark.createDataFrame([(d, i, ord(c)) for d, t in enumerate(texts) for i, c in enumerate(t)], "doc long, line int, rank long")
    order = spark.createDataFrame([(d, d) for d in range(len(texts))], "doc long, place long")
    got = repeated_lines.earlier_copies(repeated_lines.doubled_ranks(lines), order).collect()
    assert sorted((r.doc, r.line, r.length) for r in got) == sorted((*k, n) for k, n in expected.items() if n)


def test_token_shards_give_the_texts_back(spark, docs, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    source = f"{scratch}/docs"
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(source)
    rows = spark.read.parquet(source)
    token_shards.write_token_shards(rows, ranks, f"{scratch}/shards", length=64, shard_bytes=20_000)
    found = token_shards.read_token_shards(spark, f"{scratch}/shards", length=64).toPandas()
    decode = token_shards.tokenizer(ranks).decode
    got = {k: decode(np.frombuffer(b"".join(g.sort_values("part")["ids"]), "<u2").tolist()) for k, g in found.groupby("doc_id")}
    assert got == {r.doc_id: r.text for r in rows.collect() if r.text}
    assert sorted(found["slot"]) == list(range(len(found))) and found["shard"].nunique() > 3


def test_shards_of_tiny_texts_stay_small(spark, none, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    # Null ids, repeated rows and a column whose name the records use too.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("doc_id"), F.lit("tiny txt").alias("text"), F.lit(1).alias("shard"))
    token_shards.write_token_shards(rows, ranks, f"{scratch}/tiny", shard_bytes=100 * token_shards.record_bytes(512))
    found = token_shards.read_token_shards(spark, f"{scratch}/tiny").toPandas()
    assert sorted(found["slot"]) == list(range(3000)) and (found["doc_id"] == -1).sum() == 1000
    assert found.groupby("shard").size().max() < 200
    token_shards.write_token_shards(none, ranks, f"{scratch}/none")
    assert spark.read.text(f"{scratch}/none").count() == 0


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(count):
    assert sorted(token_shards.permuted(np.arange(count), count, key=9)) == list(range(count))


def test_page_text_keeps_the_article(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='ad'>buy</div><article><h1>Title</h1>"
            "<p>One &amp; <b>two</b>\n three<br>four<p>five<form>send</form><div id=comments>nice!</div></article><footer>foot</footer>")
    # Made-up pages without an article: what all pages of the host have is template.
    plain = "<body><div>Site name</div><div><p>story {0} begins</p><p>and {0} ends</p></div><div>All rights</div></body>"
    rows = [(0, "http://a.org/1", page), (1, None, None), (2, "x", "")] + [(3 + i, f"http://b.org/{i}", plain.format(i)) for i in range(5)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Title One & two three four five", 1: "", 2: "", **{3 + i: f"story {i} begins and {i} ends" for i in range(5)}}
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages: one host has only copies, on the other they are most of the pages.
    plain = "<body><div>Site name</div><div><p>story {0} begins</p></div><div>All rights</div></body>"
    rows = [(i, f"http://a.org/{i}", plain.format(0)) for i in range(3)]
    rows += [(10 + i, f"http://b.org/{i}", plain.format(max(i, 16))) for i in range(20)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "Site name story 0 begins All rights" for i in range(3)}, **{10 + i: f"story {max(i, 16)} begins" for i in range(20)}}


def test_url_rules(spark):
    cases = {
        "http://a.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr": ("a.example.net", "/fr", "net/", "block"),
        "http://a.example.net?x": ("a.example.net", "", None, "allow"),
        "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://myexample.com/de/x": ("myexample.com", "/de/x", None, "allow"),
        "http://best-casino.org/en/": ("best-casino.org", "/en/", "casino", "block"),
        "no host": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rules = url_filter.SITE_RULES + [url_filter.word_rule("casino", "block")]
    rows = spark.createDataFrame([(u, "x") for u in [*cases, "no host"]], "url string, rule string")
    got = url_filter.judge_urls(rows, rules).collect()
    assert len(got) == len(cases) + 1 and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert url_filter.judge_urls(rows.limit(0), rules).count() == 0
    for tokens in [(), ("",), ("two words",)]:
        with pytest.raises(ValueError, match="literal tokens"):
            url_filter.Rule("any", "block", ".*", tokens)


@pytest.mark.parametrize("range_bytes", [1 << 22, 2000])
def test_fingerprints_of_edited_texts(spark, docs, none, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(fingerprints, "_STARTS", 4)
    rows = {r[:2] for r in made_up_docs() if r[0] not in (None, 5)}
    found = fingerprints.fingerprint_edits(docs.where("doc_id <> 5").dropDuplicates(["doc_id"])).toPandas().set_index("doc_id")
    order = [(i, t or "") for i, t in sorted(rows, key=lambda r: -r[0])]
    assert len(found) == len(order)
    by_text = {}
    for (doc, text), (after, follower) in zip(order, order[1:] + order[:1]):
        half, row = len(text) // 2, found.loc[doc]
        edited = text[:len(text) - half] + follower[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        same = lambda a, b: sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / fingerprints.SAMPLES
        assert row["near_edited"] == same(row["fingerprint"], row["edited_fingerprint"])
        assert row["near_next"] == same(row["fingerprint"], found.loc[after]["fingerprint"])
    # Repeated rows, repeated ids and null ids keep a row each.
    assert fingerprints.fingerprint_edits(docs).count() == len(made_up_docs())
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_ranges_of_keys_follow_their_size(spark):
    keys = spark.range(20_000).select(F.struct(F.col("id")).alias("key"), F.when(F.col("id") < 1000, 191).otherwise(10).alias("size"))
    starts = fingerprints.range_starts(keys, 381_000, 600)
    found = keys.select("size", "key.id", fingerprints.range_of(F.col("key"), starts).alias("range"))
    got = found.groupBy("range").agg(F.sum("size").alias("size"), F.min("id").alias("first"), F.max("id").alias("last")).orderBy("range").collect()
    assert 500 < len(got) < 700 and max(r["size"] for r in got) < 4 * 381_000 / 600
    assert all(a["last"] < b["first"] for a, b in zip(got, got[1:]))


def test_likeness_is_the_weighted_jaccard_similarity(spark):
    rng = random.Random(4)
    pairs = [tuple([f"{c}{i}" for c in rng.choices(letters, k=40)] for letters in ("abcdefghij", "cdefghijkl")) for i in range(300)]
    rows = spark.createDataFrame([(i, s, " ".join(p[s])) for i, p in enumerate(pairs) for s in (0, 1)], "pair long, side int, text string")
    prints = fingerprints.fingerprints(rows, ["pair", "side"]).groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    mean = prints.select(F.avg(fingerprints.likeness("0", "1"))).first()[0]
    exact = [sum((Counter(a) & Counter(b)).values()) / sum((Counter(a) | Counter(b)).values()) for a, b in pairs]
    assert mean == pytest.approx(sum(exact) / len(exact), abs=0.03)

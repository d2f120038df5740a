"""Similar texts, differences of sources and shared prefixes against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantlens.llm import ngram_join, prefix_trie, source_divergence
from tests.llm.test_operators import SCHEMA, made_up_docs

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def groups_of(rows, length, percent):
    """doc_id, set size and smallest linked doc_id of (doc_id, text) rows, from all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i:i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    found = Counter()
    for i, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        found[doc, len(sets[i]), min(ids) if ids else None] += 1
    return found


@pytest.mark.parametrize("length, percent, block", [(2, 80, 4096), (4, 85, 3), (1, 50, 5)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block * 500)
    rows = made_up_docs()
    got = ngram_join.similar_texts(spark.createDataFrame(rows, SCHEMA), length, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == groups_of([r[:2] for r in rows], length, percent)


def test_chains_and_shared_passages_of_similar_texts(spark):
    rng = random.Random(5)
    word = iter(range(10**6))
    passage = [f"p{i}" for i in range(40)]
    rows, text = [], [f"w{next(word)}" for _ in range(120)]
    for _ in range(40):  # each text is close to the one before it only
        at = rng.randrange(100)
        text = text[:at] + [f"w{next(word)}" for _ in range(rng.randint(3, 14))] + text[at + 8:]
        rows.append(" ".join(text))
    rows += [" ".join([f"w{next(word)}" for _ in range(rng.randint(5, 60))] + passage) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(rows)]
    got = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    expected = groups_of(rows, 3, 80)
    assert 2 < len({c for _, _, c in expected}) < 80
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    assert ngram_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_lose_no_similar_pair():
    rng = np.random.default_rng(2)
    for size in (1, 3, 200, 256, 257, 900):
        base = rng.integers(0, 2**63, size).astype(np.uint64)
        others = [np.unique(np.concatenate([base[rng.integers(0, size // 4 + 1):], rng.integers(0, 2**63, rng.integers(0, size // 4 + 1)).astype(np.uint64)]))
                  for _ in range(50)]
        sets = [np.unique(base), *others]
        near = ngram_join.near_bitmaps([ngram_join.bitmap(s) for s in sets], np.array([len(s) for s in sets]), 80)(0, np.arange(1, 51))
        for s, kept in zip(others, near):
            shared = len(np.intersect1d(s, base))
            assert kept or 100 * shared < 80 * (len(s) + len(sets[0]) - shared)


def divergence_of(rows, min_docs, k):
    count, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for language, s in count if language == lang]

        def shares(n):
            total = sum(n[t] for t in terms)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(terms)) for t in terms}
        all_shares = shares(sum((count[lang, s] for s in sources), Counter()))
        of = {s: shares(count[lang, s]) for s in sources}
        for s in sources:
            apart = [(-sum(abs(of[s][t] - of[o][t]) for t in terms), o.encode(), o) for o in sources if o != s]
            more = [(all_shares[t] - of[s][t], t.encode(), t) for t in terms if count[lang, s][t] and of[s][t] > all_shares[t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(more)[:k])):
                found += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(items)]
    return sorted(found)


@pytest.mark.parametrize("cells", [1 << 20, 16])
def test_source_divergence_is_exact(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng = random.Random(6)
    terms = ["the", "The", "übung", "Über", "naïve", "x", "日本", "zeta", "it's", "a1b", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ç", "", None]), " ".join(rng.choices(terms, k=rng.randint(0, 30)))) for _ in range(200)]
    rows += [("en", "empty", None), ("fr", "one", "seldom"), ("fr", "two", ""), ("en", "a", "zeta, " * 30_000), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = source_divergence.source_divergence(docs, min_docs=8, k=5)
    assert sorted(map(tuple, got.collect())) == divergence_of(rows, 8, 5)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_a_skyband_holds_the_first_of_every_monotone_ranking():
    rng = np.random.default_rng(3)
    high, low, early = rng.integers(0, 9, 700), rng.integers(0, 30, 700), rng.permutation(700)
    kept = source_divergence.skyband(high, low, early, 10)
    beats = (high >= high[:, None]) & (low <= low[:, None]) & (early < early[:, None])
    assert sorted(kept) == list(np.flatnonzero(beats.sum(axis=1) < 10))


def trie_of(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("subtrie_turns", [1 << 20, 40, 1])
def test_the_trie_of_conversations(spark, subtrie_turns):
    rng = random.Random(7)
    # Made-up chat turns from a few texts, so that many conversations start alike; one is long, and one has no turns.
    said = [("user", "hi"), ("user", "ü?"), ("assistant", "yes"), ("", ""), ("assistant", "hi")]
    conversations = {i: [rng.choice(said[:2 + i % 4]) for _ in range(rng.randint(1, 7))] for i in range(3, 150)}
    conversations |= {-5: [said[0]] * 300, 10**12: conversations[4], 1: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(1,), (3,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, subtrie_turns)
    assert Counter(map(tuple, got.collect())) == trie_of(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie.prefix_trie(turns.limit(0), ids).select(F.sum("n_convs")).first()[0] == 2


def test_a_perfect_hash_has_a_slot_for_each_key_and_for_no_other():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    keys[0, :2000] = 7
    slots = prefix_trie.perfect_hash(*keys)
    assert sorted(slots(*keys)) == list(range(5000))
    assert (slots(keys[0] + np.uint64(1), keys[1]) == -1).all()

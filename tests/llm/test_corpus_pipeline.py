"""Every stage of the corpus pipeline on a small made-up corpus, and all of them in a row."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

ITEM = "A train leaves the old station at noon with ninety people and stops twice before it reaches the harbour town."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, shouted ones of poor quality, near copies, holders of a benchmark item, and odd rows."""
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    poor = [" ".join(rng.choices(words, k=60)).upper() + "!!!" for _ in range(100)]
    near = [t + " again" for t in texts[:30]]
    leaks = [f"{t} {ITEM}" for t in (" ".join(rng.choices(words, k=30)) for _ in range(10))]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate([*texts, *poor, *near, *leaks, "", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(400) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_the_stages_one_by_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(df):
        assert df.columns[:len(docs.columns)] == docs.columns
        return Counter(r.doc_id for r in df.select("doc_id").collect())

    good = ids(stages["quality"](spark, docs, folder))
    assert not any(good[i] for i in range(300, 400)) and all(good[i] == 1 for i in range(300))
    assert ids(stages["near_duplicates"](spark, docs, folder)) == Counter(i for i in range(442) if not 400 <= i < 430)
    assert ids(stages["decontamination"](spark, docs, folder)) == Counter(i for i in range(442) if not 430 <= i < 440)
    mixed = ids(stages["mixing"](spark, docs, folder))
    assert set(mixed.values()) <= {1, 2} and 2 in mixed.values()
    assert ids(stages["sharding"](spark, docs, folder)) == Counter(range(442))


def test_the_whole_pipeline_spreads_copies(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.doc_id].append((r.shard, r.slot))
    assert not any(300 <= d < 440 for d in places)
    assert all(len(p) <= 2 for p in places.values())
    for shard in range(24):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    twice = [p for p in places.values() if len(p) == 2]
    assert len(twice) > 20
    assert sum(a == b and abs(i - j) == 1 for (a, i), (b, j) in twice) < len(twice) / 4


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

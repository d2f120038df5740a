"""A document quality classifier on supervised subword embeddings.

The hashed words and byte n-grams of a text, and how long ago each word was
last seen, have learned vectors; their mean goes through a softmax layer.  Training is plain stochastic gradient descent
in numpy over a bounded sample of labelled documents.  As everything behind
the mean is linear, a trained model keeps one number for each hashed feature,
and scoring a text is a lookup and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.tables import bound_batches, read_table
from tenantlens.llm.words import hash_words, mix, text_slices

BUCKETS = 1 << 17
NGRAMS = (2, 4)


def _word_ages(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word a feature that tells how long ago its text had the same word, in powers of 2; 0 if never."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    code = mix(words + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(code, kind="stable")
    age = np.zeros(len(words), dtype=np.int64)
    again = np.flatnonzero(code[order[1:]] == code[order[:-1]])
    age[order[again + 1]] = np.log2(order[again + 1] - order[again]).astype(np.int64) + 1
    return age.astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text: its words without case, the age of each word, and its byte n-grams with case."""
    for _, data, offsets in text_slices(texts):
        words, _, bounds = hash_words(data, offsets)
        ages = _word_ages(words, bounds)
        words = (words % np.uint64(BUCKETS)).astype(np.int32)
        grams = []
        for n in NGRAMS:
            code = np.zeros(max(len(data) - n + 1, 0), dtype=np.uint64)
            for i in range(n):
                code = (code << np.uint64(8)) | data[i:len(data) - n + 1 + i]
            grams.append((mix(code + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32))
        for i in range(len(offsets) - 1):
            a, b = offsets[i], offsets[i + 1]
            yield np.concatenate([words[bounds[i]:bounds[i + 1]], ages[bounds[i]:bounds[i + 1]],
                                  *(g[a:max(a, b - n + 1)] for g, n in zip(grams, NGRAMS))])


def train(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """The evidence for label 1 of each hashed feature, and last that of an empty text.

    The vectors and the two output rows are learned together, one document at
    a time, with a falling learning rate.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), dtype=np.float32), np.zeros(2, dtype=np.float32)
    docs = []
    for f in text_features(pa.array(texts, pa.large_string())):
        found, counts = np.unique(f, return_counts=True)
        docs.append((found, (counts / max(len(f), 1)).astype(np.float32)))
    step, steps = 0, epochs * len(docs)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            found, share = docs[i]
            mean = share @ vectors[found]
            logits = layer @ mean + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - step / steps)
            back = error @ layer
            layer -= np.outer(error, mean)
            bias -= 0.1 * error
            if len(found):
                vectors[found] -= np.outer(share / share.max(), back)
            step += 1
    toward = layer[1] - layer[0]
    return np.append(vectors @ toward, bias[1] - bias[0]).astype(np.float32)


def evidence(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The softmax probability of label 1 for each text."""
    total = np.array([model[f].mean() if len(f) else 0.0 for f in text_features(texts)], dtype=np.float64)
    return 1 / (1 + np.exp(-np.clip(total + model[-1], -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most `max_rows` labelled documents, picked by a
    hash of their id.  Rows without id or label are left out."""
    picked = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        .select(F.col("doc_id").alias("labelled"), "label")
    )
    rows = (
        docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"))
        .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    )
    return rows["text"].tolist(), rows["label"].tolist()


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, name: str = "score") -> DataFrame:
    """Add `name`, the probability that a document has label 1, to documents.

    `docs` has doc_id and text, `labels` has doc_id and label (0 or 1).  The
    model learns from at most `max_rows` labelled documents and only from
    their texts.  A null text counts as empty.  Where the sample lacks one of
    the labels, every score is the smoothed share of label 1 in it, which is
    1 without any labels.  A column of that name is replaced.
    """
    bound_batches(docs.sparkSession)
    texts, known = labelled_sample(docs, labels, max_rows)
    if len(set(known)) < 2:
        return docs.withColumn(name, F.lit((sum(known) + 1) / (len(known) + 1)))
    model = docs.sparkSession.sparkContext.broadcast(train(texts, known))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(evidence(model.value, texts))

    return docs.withColumn(name, score("text"))


def held_out(doc_id):
    """A quarter of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality labels of the documents that a model may learn from."""
    labels = read_table(spark, sf_dir, "labels")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


#: A document is taken for good from this score on.
GOOD_SCORE = 0.7


def document_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, from a model that has not seen the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, training_labels(spark, sf_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))

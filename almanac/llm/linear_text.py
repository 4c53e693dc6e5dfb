"""Logistic regression on hashed text features, learned shard by shard.

A text is a bag of feature buckets. Its value in a bucket is the number of
hits there over the text's number of features to the power ``damping``, so a
score is a sparse dot product with a table of weights. Weights are learned
with follow-the-regularised-leader updates, which keep rare and useless
buckets at exactly zero. Each shard of the labelled rows is learned in a task
of its own and the shards' weights are averaged, so no task sees more than
about ``SHARD_ROWS`` rows and ``SHARD_BYTES`` of text, and only weight tables of
a fixed size reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.samples import lowest_hashes
from almanac.llm.text_arrays import chunks, in_chunks, sums_by_text

#: Buckets of all features of a chunk of texts and the text of each, in order.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BUCKETS = 1 << 18
SHARD_ROWS = 5_000
SHARD_BYTES = 24 << 20


@dataclass(frozen=True)
class Learner:
    """Settings of the follow-the-regularised-leader updates."""

    rate: float = 0.5
    l1: float = 0.1
    l2: float = 1.0
    passes: int = 3
    damping: float = 1.0
    gain: float = 10.0

    def value(self, hits: np.ndarray, n_features: np.ndarray | int) -> np.ndarray:
        return self.gain * hits / np.maximum(n_features, 1) ** self.damping

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((1.0 + np.sqrt(n)) / self.rate + self.l2)

    def fit(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
        """Weights of all buckets, and the intercept as the last one."""
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        for _ in range(self.passes):
            for (at, x), label in zip(vectors, labels, strict=True):
                w = self.weights(z[at], n[at])
                gradient = (1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, float(w @ x))))) - label) * x
                z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / self.rate * w
                n[at] += gradient**2
        return self.weights(z, n)


def _hits(column: pa.Array, features: Features) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text: its distinct buckets and the hits in each."""
    found = []
    for part in chunks(column):
        buckets, text = features(part)
        cuts = np.searchsorted(text, np.arange(1, len(part)))
        found += [np.unique(own, return_counts=True) for own in np.split(buckets, cuts)]
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts as (text, label, shard, place).

    The sample takes the lowest hashes of the key, so it is the same however
    often it is read. Rows without a label or without a document count for
    nothing. The result is checkpointed: fitting reads it more than once.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    marked = marked.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
    chosen = lowest_hashes(marked, "_key", rows, "label")
    # At most `rows` pairs of numbers, so the broadcast has a fixed bound.
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    found = found.select("text", "label", F.xxhash64("_key").alias("place")).checkpoint()
    held = found.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    shards = max(1, math.ceil(held["rows"] / SHARD_ROWS), math.ceil(held["bytes"] / SHARD_BYTES))
    return found.withColumn("shard", F.pmod("place", F.lit(shards)))


def _per_shard(sample: DataFrame, work: Callable[[pa.Array, np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """``work`` on the texts and labels of each shard; one array per shard."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])
        texts = table["text"].combine_chunks()
        out = work(texts if isinstance(texts, pa.Array) else texts.chunk(0), table["label"].to_numpy())
        return pa.table({"out": pa.array([out.astype(np.float64).tobytes()], pa.binary())})

    rows = sample.groupBy("shard").applyInArrow(run, "out binary").collect()
    return [np.frombuffer(row["out"], dtype=np.float64) for row in rows]


def fit(sample: DataFrame, features: Features, learner: Learner, scale: np.ndarray | None = None) -> np.ndarray:
    """Average weights over the shards of a labelled sample, intercept last.

    ``scale`` multiplies each bucket's value; the result is for values that
    are not scaled. Without any labelled row all weights are zero, so that
    every score is one half.
    """
    factor = np.ones(BUCKETS) if scale is None else scale

    def work(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        vectors = [
            (np.append(at, BUCKETS), np.append(factor[at] * learner.value(hits, hits.sum()), 1.0))
            for at, hits in _hits(texts, features)
        ]
        return learner.fit(vectors, labels)

    found = _per_shard(sample, work)
    weights = np.mean(found, axis=0) if found else np.zeros(BUCKETS + 1)
    return weights * np.append(factor, 1.0)


def log_count_ratios(sample: DataFrame, features: Features) -> np.ndarray:
    """Naive Bayes log ratio of each bucket's share among the texts labelled
    one to its share among the others, over the whole sample, add-one smoothed."""

    def work(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        counts = np.zeros((2, BUCKETS))
        for (at, hits), label in zip(_hits(texts, features), labels, strict=True):
            counts[int(label > 0.5), at] += hits
        return counts.ravel()

    counts = 1.0 + sum(_per_shard(sample, work), np.zeros(2 * BUCKETS)).reshape(2, BUCKETS)
    clean, marked = counts / counts.sum(axis=1, keepdims=True)
    return np.log(marked / clean)


def score(sample_of: DataFrame, text: str, weights: np.ndarray, features: Features, learner: Learner) -> Column:
    """Column with the probability of label one for each text of the column
    ``text``; an empty or null text gets what the intercept alone gives."""
    table = sample_of.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def part_scores(part: pa.Array) -> pa.Array:
        buckets, of = features(part)
        hits = sums_by_text(table.value[buckets], of, len(part))
        dot = learner.value(hits, np.bincount(of, minlength=len(part))) + table.value[-1]
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(dot, -30, 30))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return in_chunks(texts, part_scores, pa.float64())

    return scores(F.col(text))

"""Quality classifier: a vector for every hashed word and character n-gram, averaged per document, with softmax output.

The vectors are learned together with the output layer by stochastic gradient descent in
numpy, on a bounded sample of labelled documents. Letter case and punctuation count, since
they tell much about quality. For two classes the difference of the outputs is linear in the
averaged features, so a learned model scores a document by one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm import text as tx

BUCKET_BITS = 17
GRAM_LENGTHS = (3, 4)
SAME_AGAIN = 0


@dataclass(frozen=True)
class QualityModel:
    """What each hashed feature adds to the log-odds of label 1, and the log-odds without any feature."""

    weights: np.ndarray
    bias: float


def _features(part: tx.Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the words, then of the n-grams of each length, with the range that belongs to each text.

    A word that repeats the one before it counts as the word "same again", whatever it is.
    """
    starts, ends, first = part.words()
    words = (tx.span_hashes(part.data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[again[~np.isin(again, first)]] = SAME_AGAIN
    yield words, first[:-1], first[1:]
    data = part.data.astype(np.uint32)
    for n in GRAM_LENGTHS:
        if len(data) >= n:
            grams = data[: len(data) - n + 1].copy()
            for i in range(1, n):
                grams |= data[i : len(data) - n + 1 + i] << np.uint32(8 * i)
            grams = (grams * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA77)
            start = np.minimum(part.bounds[:-1], len(grams))
            yield (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), start, np.maximum(start, np.minimum(part.bounds[1:] - n + 1, len(grams)))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets and how often they occur."""
    for batch in batches:
        labels, at = batch.column("label").to_pylist(), 0
        for part in tx.slices(batch.column("text"), lower=False):
            found = list(_features(part))
            for i in range(len(part)):
                buckets, times = np.unique(np.concatenate([b[s[i] : e[i]] for b, s, e in found]), return_counts=True)
                yield pa.RecordBatch.from_pylist(
                    [{"label": labels[at + i], "buckets": buckets.astype(np.int32), "times": times.astype(np.int32)}],
                    pa.schema([("label", pa.int32()), ("buckets", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]),
                )
            at += len(part)


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], dim: int = 8, epochs: int = 4, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Gradient descent over (label, buckets, times) examples in shuffled order, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    share = np.clip(np.mean([y for y, _, _ in examples]) if examples else 0.5, 1e-3, 1 - 1e-3)
    out, bias = np.zeros((dim, 2), np.float32), np.array([np.log(1 - share), np.log(share)], np.float32)
    steps = epochs * len(examples)
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)]) if steps else []):
        label, buckets, times = examples[i]
        if not len(buckets):
            continue
        part = (times / times.sum()).astype(np.float32)
        hidden = part @ vectors[buckets]
        logits = hidden @ out + bias
        chances = np.exp(logits - logits.max())
        error = -chances / chances.sum()
        error[label] += 1
        pace = rate * (1 - step / steps)
        back = out @ error
        out += pace * np.outer(hidden, error)
        vectors[buckets] += pace * np.outer(part, back)
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality", sample_docs: int = 4000) -> QualityModel:
    """A model from a sample of about ``sample_docs`` labelled documents (0 or 1; all of them where there are fewer).

    Rows without an id or label teach nothing. Without labelled rows every score is one half.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).filter("id IS NOT NULL AND label IN (0, 1)")
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The share to draw follows from the labels of these documents; the table may have many more.
    marked = marked.join(known.select("id"), "id", "left_semi")
    total = marked.count()
    draw = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = marked.filter(draw * total < sample_docs).dropDuplicates(["id"])
    # About sample_docs ids and labels, whatever the size of the tables.
    rows = known.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(_feature_counts, "label int, buckets array<int>, times array<int>").toArrow()
    examples = [
        (y.as_py(), b.values.to_numpy(zero_copy_only=False), t.values.to_numpy(zero_copy_only=False))
        for y, b, t in zip(rows["label"], rows["buckets"], rows["times"])
    ]
    return fit(examples)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a text has label 1; a null or empty text gets the chance without any feature."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = []
            for part in tx.slices(column, lower=False):
                total, number = np.zeros(len(part)), np.zeros(len(part), np.int64)
                for buckets, start, stop in _features(part):
                    sums = np.zeros(len(buckets) + 1)
                    np.cumsum(model.weights[buckets], out=sums[1:])
                    total += sums[stop] - sums[start]
                    number += stop - start
                found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + model.bias, -500, 500))))
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text)

"""Sparse logistic regression over hashed text features, trained online.

A featurizer turns a block of texts into (text index, feature) pairs without
repeats.  Training sees a bounded sample of labelled rows in one task, one text
at a time, with follow-the-regularised-leader updates: every coordinate keeps
its own learning rate, and the L1 term keeps rare features at zero.  Scoring
needs only the weight array, whose size is fixed, and runs in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_arrays import text_blocks

FEATURE_BITS = 20
Featurizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def distinct_features(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs in text order from one 64-bit hash per occurrence."""
    pairs = np.sort((texts.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (hashes >> np.uint64(64 - FEATURE_BITS)))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class LinearModel:
    """Weights by feature bucket; ``bias`` is the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array, featurize: Featurizer) -> np.ndarray:
        out = np.empty(len(column))
        for first, data, offsets in text_blocks(column):
            texts, features = featurize(data, offsets)
            n = len(offsets) - 1
            total = np.bincount(texts, self.weights[features], n)
            size = np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1))
            out[first : first + n] = 1 / (1 + np.exp(-np.clip(total / size + self.bias, -30, 30)))
        return out


def train_ftrl(
    examples: Iterable[tuple[np.ndarray, int]], scale: np.ndarray | None = None, rate: float = 5.0, l1: float = 0.0
) -> LinearModel:
    """Fit weights over (distinct features, label) examples in their order.

    Every feature of a text has the value 1 / sqrt(number of its features),
    times the feature's entry in ``scale`` if that is given.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) * rate / (1.0 + np.sqrt(n[at])), 0.0)

    for features, label in examples:
        at = np.append(features, size)
        x = np.full(len(at), 1 / np.sqrt(max(len(features), 1)))
        if scale is not None:
            x[:-1] *= scale[features]
        x[-1] = 1.0
        w = weight(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
        n[at] += g * g
    w = weight(slice(None))
    return LinearModel(w[:-1] if scale is None else w[:-1] * scale, float(w[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label, seed) of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Only the chosen ids are broadcast, so the texts never shuffle for the join.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (
        known.select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("seed"))
        .orderBy("seed", "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "seed")


def fit(sample: DataFrame, featurize: Featurizer, trainer: Callable[[list[tuple[np.ndarray, int]]], LinearModel]) -> LinearModel:
    """Train in one task on a bounded ``sample`` of (text, label, seed); the driver gets the weights only.

    Without any labelled row every text scores one half.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column("text")):
                texts, features = featurize(data, offsets)
                cuts = np.searchsorted(texts, np.arange(len(offsets)))
                parts = np.split(features.astype(np.int32), cuts[1:-1])
                examples += [(part.copy(), int(label)) for part, label in zip(parts, labels[first:], strict=False)]
        model = trainer(examples)
        weights = model.weights.astype(np.float32).tobytes()
        yield pa.RecordBatch.from_pydict({"weights": [weights], "bias": [model.bias]})

    ordered = sample.repartition(1).sortWithinPartitions("seed", F.xxhash64("text"), "label")
    row = ordered.mapInArrow(train, "weights binary, bias double").first()
    if row is None:
        return LinearModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    return LinearModel(np.frombuffer(row.weights, np.float32), row.bias)


def score_udf(spark: SparkSession, model: LinearModel, featurize: Featurizer) -> Callable[..., Column]:
    """A column function from text to the model's probability of label 1; nulls score as empty texts."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))  # 2**FEATURE_BITS weights at any input size

    def score(text: pa.Array) -> pa.Array:
        return pa.array(LinearModel(*shared.value).scores(text, featurize))

    score.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")

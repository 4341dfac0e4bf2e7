"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios, then a linear model.

A word that marks toxic text gives a few n-grams that clean text hardly has.
Their log-count ratios scale the features, so that the linear model starts from
that evidence and learns how much of it a text needs.  Only the text is read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.linear import (
    FEATURE_BITS,
    LinearModel,
    distinct_features,
    fit,
    labelled_sample,
    score_udf,
    train_ftrl,
)
from wayfare.llm.text_arrays import SubstringHashes, is_space
from wayfare.sources.tables import table_path

TOXIC_FROM = 0.7
TRAINING_ROWS = 10_000
PASSES = 3

GRAM_LENGTHS = (5,)


def gram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed character n-grams (in bytes, A-Z lowered, any separator as a space) of each text."""
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data)
    lowered = np.where(is_space()[data], 32, lowered).astype(np.uint8)
    hashes = SubstringHashes(lowered)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found_texts, found = [], []
    for length in GRAM_LENGTHS:
        starts = np.flatnonzero(texts[length - 1 :] == texts[: len(texts) - length + 1])
        found_texts.append(texts[starts])
        found.append(hashes.of(starts, starts + length))
    return distinct_features(np.concatenate(found_texts), np.concatenate(found))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """log of each feature's share of the toxic texts' features over its share of the clean ones'."""
    p, q = toxic + smoothing, clean + smoothing
    return np.log((p / p.sum()) / (q / q.sum()))


def train_scaled(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> LinearModel:
    """Count how many texts of each label have a feature, then fit weights on features times their ratios."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in examples:
        counts[label][features] += 1
    return train_ftrl(examples * passes, scale=log_count_ratios(counts[1], counts[0]))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Callable[..., Column]:
    """Train on at most ``training_rows`` labelled documents; returns a column function from text to toxicity.

    The score is the probability, 0 to 1, that the text is labelled 1.  Null and
    empty texts get the model's prior.  With no labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", training_rows)
    return score_udf(docs.sparkSession, fit(sample, gram_features, train_scaled), gram_features)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels; the rest is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = toxicity_scorer(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))

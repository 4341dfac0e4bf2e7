"""Quality classifier: hashed word n-gram logistic regression with online training.

Labels come from people or rules outside this module.  The model reads the text
alone; any other column, also one that shares a name with an output, is ignored.
"""
from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.linear import distinct_features, fit, labelled_sample, score_udf, train_ftrl
from wayfare.llm.text_arrays import SubstringHashes, mixed, runs
from wayfare.sources.tables import table_path

KEEP_FROM = 0.3
TRAINING_ROWS = 10_000
PASSES = 3

_REPEAT = np.uint64(0x5851F42D4C957F2D)


def token_kinds() -> np.ndarray:
    """Per byte: 0 between tokens, 1 letters and digits, 2 punctuation."""
    kinds = np.full(256, 2, np.uint8)  # punctuation
    kinds[: 0x21] = 0
    kinds[0x7F] = 0
    for first, last in (b"09", b"AZ", b"az"):
        kinds[first : last + 1] = 1
    kinds[0x80:] = 1
    return kinds


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words, punctuation runs and pairs of neighbours of each text.

    A token equal to the one before it gives the same pair whatever the token,
    so that stuttering text is one feature and not thousands.
    """
    starts, ends, texts = runs(token_kinds()[data], offsets)
    h = SubstringHashes(data).of(starts, ends)
    together = texts[1:] == texts[:-1]
    pairs = np.where(h[1:] == h[:-1], _REPEAT, mixed(h[:-1] * np.uint64(3) + h[1:]))[together]
    return distinct_features(np.concatenate([texts, texts[1:][together]]), np.concatenate([h, pairs]))


def quality_scorer(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, passes: int = PASSES
) -> Callable[..., Column]:
    """Train on at most ``training_rows`` labelled documents; returns a column function from text to quality.

    The score is the probability, 0 to 1, that the text is labelled 1.  Null and
    empty texts get the model's prior.  With no labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", training_rows)
    model = fit(sample, word_features, lambda examples: train_ftrl(examples * passes, rate=10.0, l1=0.02))
    return score_udf(docs.sparkSession, model, word_features)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels; the rest is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    score = quality_scorer(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

"""Prepare a training corpus: keep good documents, one of each near copy, no test items, no secrets, and mix.

Each stage takes what the one before it kept, and its result is written and
read again before the next, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm import decontamination, mixing, quality, secrets, simhash
from wayfare.session import materialize, release
from wayfare.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    score = quality.quality_scorer(docs, labels)
    return docs.where(score("text") >= quality.KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any has one.

    Rows that share an id but not a text are documents of their own.
    """
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text")
    )
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    nth = F.row_number().over(Window.partitionBy("__row").orderBy(F.xxhash64(*docs.columns)))
    return docs.withColumn("__row", row).join(kept, "__row").withColumn("__nth", nth).where("__nth = 1").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with some words substituted."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return docs.where(F.size(decontamination.benchmark_overlaps(benchmark, F.col("text"))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    ratios = secrets.train_log_ratios(secrets.token_samples(docs))
    marked = secrets.mark_secrets(docs.select(F.struct("*").alias("doc"), "text"), ratios)
    clean = marked.select("doc", secrets.redact(F.col("text"), F.col("secret_spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    return mixing.mix_by_source(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; a stage's folder goes once the next is written."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        kept = materialize(stage(spark, docs, tables_dir), "corpus-stage")
        release(docs)
        docs = kept
    return docs

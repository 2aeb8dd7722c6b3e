"""Prepare a training corpus: filter, deduplicate, decontaminate and encode documents.

STAGES lists the steps in order. Each is a function of (spark, docs, tables_root); its result
is written as Parquet and read again as the next stage's documents, so a failure costs one
stage at most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import byte_pairs, decontaminate, jaccard_join, line_dedup, quality
from shelfprice.sources.storage import new_run_dir

BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    labels = spark.read.parquet(f"{tables_root}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop lines that a document with a smaller doc_id holds too, and bring n_chars, if there, up to date."""
    shorter = line_dedup.keep_first_lines(docs)
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = jaccard_join.jaccard_components(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_root}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of every document, after a check that they decode to the very text."""
    coded = byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send Python at most BATCH_ROWS texts at a time: both sides hold a whole batch for each running task."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents under `tables_root`; returns the token ids."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    with _small_batches(spark):
        for number, (name, stage) in enumerate(STAGES):
            stage(spark, docs, tables_root).write.parquet(f"{folder}/{number}_{name}")
            docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs

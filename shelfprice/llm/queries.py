"""Jobs over the corpus tables, each a function of (spark, tables_root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import (byte_pairs, decontaminate, fill_middle, jaccard_join, license_scan, line_dedup, nearest,
                            page_text, quality, repeated_text, token_files, url_filter)
from shelfprice.sources.storage import new_run_dir

#: Sites that the crawl must leave out, and exceptions: host (with its subdomains), start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def byte_pair_round_trip(spark: SparkSession, tables_root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = byte_pairs.encode_texts(_table(spark, tables_root, "documents"),
                                    _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write every document to token files, then read place, length and checksum back from them."""
    folder = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(_table(spark, tables_root, "documents"),
                                             _tokenizer("byte_bpe_50k.json"), folder, end_id=2)
    return token_files.read_token_files(spark, folder, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or over others."""
    return jaccard_join.jaccard_components(_table(spark, tables_root, "documents"), size=4, percent=85)


def license_notices(spark: SparkSession, tables_root: str) -> DataFrame:
    """License notices in the documents, so that works can be kept or left out by their terms."""
    return license_scan.find_licenses(_table(spark, tables_root, "documents"))


def long_repeats_removed(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = repeated_text.drop_repeats(_table(spark, tables_root, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest may test it."""
    docs = _table(spark, tables_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit_quality(docs, _table(spark, tables_root, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, tables_root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return page_text.extract_text(_table(spark, tables_root, "pages"))


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Benchmark items that stand in the documents, word for word or with a few edits."""
    return decontaminate.find_items(_table(spark, tables_root, "documents"), _table(spark, tables_root, "benchmark"))


def repeated_lines_removed(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents hold."""
    docs = _table(spark, tables_root, "documents")
    return line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = nearest.usable(_table(spark, tables_root, "embeddings"))
    return nearest.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Whether each page's address may be used, by the crawl's rules or by what they say of similar addresses."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_root, "pages"), rules)


def middles_moved_back(spark: SparkSession, tables_root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text rebuilt from it."""
    pieces = fill_middle.rearranged_pieces(_table(spark, tables_root, "documents"))
    return fill_middle.round_trip_digests(pieces)

"""The document operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.llm import (
    exact_topk, license_scan, mixing, near_duplicates, quality_rules, repeated_passages, sharding, stages, suffix_blocks, url_filter, vector_codes,
)
from postmend.llm.common import documents, written
from postmend.sources.tables import read_table

SHARDS = 8


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard once one more is added."""
    return sharding.assign_shards(
        documents(spark, folder), sharding.even_tree(SHARDS), sharding.even_tree(SHARDS, grown_by=1)
    ).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and where it first reads them."""
    rows, pieces = mixing.mix_sources(documents(spark, folder))
    return mixing.words_taken(rows, pieces).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    statistics = written(
        quality_rules.text_statistics(documents(spark, folder).select("doc_id", "text")).drop("text"), "text-statistics")
    rules = quality_rules.learn_rules(statistics, read_table(spark, folder, "labels"))
    return quality_rules.judge(statistics, rules)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the token ids and of what they decode to, per document."""
    return stages.token_digests(documents(spark, folder), stages.vocabulary())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_topk.top_matches(read_table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words in all, words removed as repeated passages and a digest of the rest, per document."""
    cleaned = repeated_passages.remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and near-duplicate group, and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def remove_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes in all, bytes that earlier documents hold too and a digest of the rest, per document."""
    return suffix_blocks.remove_earlier_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices found in each document."""
    return license_scan.find_notices(documents(spark, folder))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every vector, its label's error and a digest of the codebooks."""
    compressed = vector_codes.compress(read_table(spark, folder, "embeddings"))
    numbers = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return vector_codes.with_label_errors(compressed.rows).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))

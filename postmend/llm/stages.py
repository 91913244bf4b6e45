"""The steps of the corpus pipeline: each takes documents and returns those it keeps.

Documents travel as one structure, so their columns may have any names, and all of them
come out again.  Every row counts by itself, repeated rows included, unless a step says
otherwise.  Null texts are empty, long texts are taken whole, and no rows give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.llm import byte_bpe, mixing, near_duplicates, quality_rules, repeated_passages
from postmend.llm.common import written
from postmend.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def vocabulary() -> bytes:
    """The rank file of the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def _document() -> Column:
    return F.struct("*").alias("document")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the base rules and the learned rules keep; texts of a few words or none go."""
    labels = read_table(spark, folder, "labels")
    judged = written(quality_rules.text_statistics(docs.select("doc_id", "text", _document())).drop("text"), "judged-documents")
    rules = quality_rules.learn_rules(judged, labels)
    return quality_rules.judge(judged, rules).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and all texts without words.

    Rows with equal ids count as one document and stay or go together.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.select(_document()).join(
        kept.hint("shuffle_hash"), F.col("document.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that occur more than once; those left without words go.

    Documents that lose nothing keep their text as it is.  ``n_chars`` follows the text.
    """
    others = [name for name in docs.columns if name != "text"]
    changed = repeated_passages.remove_repeats(docs.select("text", F.struct(*others).alias("others")))
    cut = F.col("n_removed") > 0
    values = {name: F.col("others")[name] for name in others} | {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in others:
        values["n_chars"] = F.when(cut, F.length("kept_text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return changed.where("n_removed < n_words").select(*(values[name].alias(name) for name in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix reads them, written in the order in which it does.

    A source's last reading can end inside a document, which then counts when at least
    half of its words are read.  ``docs`` must be read from files.
    """
    # A row is known by its place in its file, so reading it again gives the same number in any order.
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    numbered = docs.select(place.alias("number"), _document())
    rows, pieces = mixing.mix_sources(numbered.select("number", "document.doc_id", "document.source", "document.text"), row_id="number")
    readings = pieces.groupBy("row_id", "pass_no").agg(F.sum("n_words").alias("read"), F.min("position").alias("slot")).join(
        rows.select("row_id", "size"), "row_id").where("2 * read >= size").select("row_id", "slot")
    return numbered.join(readings.hint("shuffle_hash"), F.col("number") == F.col("row_id")).orderBy("slot", "number").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, packed as little-endian unsigned 32-bit integers."""
    ids = byte_bpe.encode_column(spark, F.col("text"), vocabulary())
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: token count, and SHA-256 of the packed ids and of the decoded bytes."""
    encoded = docs.select("doc_id", byte_bpe.encode_column(docs.sparkSession, F.col("text"), rank_file).alias("ids"))
    return encoded.withColumn("decoded", byte_bpe.decode_column(docs.sparkSession, F.col("ids"), rank_file)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

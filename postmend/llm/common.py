"""Definitions shared by the document operators: words, reading and writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.session import new_run_folder
from postmend.sources.tables import read_table

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SEPARATORS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 for null."""
    return F.size(word_array(text)).cast("long")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps then read finished files: nothing above is computed twice, and
    a lost executor costs no more than its running tasks.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

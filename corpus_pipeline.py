"""Document cleaning from raw corpus to token ids, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmend.llm import stages
from postmend.llm.common import documents, written

# Each stage takes the session, the documents the previous one kept and the folder
# of the tables, and works on all of them.
STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_to_targets),
    ("token ids", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in order over the documents in ``sf_dir``; the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""Writing the job's files: request files, update scripts and audit reports.

Each file is a folder of text parts written by one Spark job in overwrite
mode, so a file from an earlier run at the same place is replaced, never
appended to, and a failed write leaves no partial file behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.functions.json_text import is_json, pretty_json

RULE_LINE = "-" * 50


def write_lines(df: DataFrame, line: Column | str, path: str, order_by: list | None = None) -> None:
    """Write one text line per row of ``df``, replacing whatever was at ``path``.

    With ``order_by`` the lines are range-partitioned and sorted, so reading
    the parts in name order gives the lines in that order.
    """
    col = F.col(line) if isinstance(line, str) else line
    out = df.select(col.alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file or folder written by ``write_lines``."""
    return spark.read.text(path)


def audit_blocks(results: DataFrame) -> DataFrame:
    """One human-readable block per delivery result.

    The block shows the request indented by two spaces, the status line (a
    missing status is written ``None``), the response body (indented when it
    is JSON, otherwise as one JSON string) and a rule of 50 hyphens.
    """
    status_line = F.concat(
        F.lit("Status Code: "), F.coalesce(F.col("status_code").cast("string"), F.lit("None"))
    )
    request_text = pretty_json(F.col("request"), is_json("request"))
    body_text = pretty_json(F.col("response_body"), is_json("response_body"))
    block = F.concat_ws(
        "\n",
        F.lit("Request:"), request_text,
        F.lit("Response:"), status_line,
        F.concat(F.lit("Response Body: "), body_text),
        F.lit(RULE_LINE),
    )
    return results.select("ledger_id", status_line.alias("status_line"), block.alias("block"), "sent_at")


def write_audit_report(results: DataFrame, path: str) -> DataFrame:
    """Write the audit report as text, blocks in send order; return the blocks.

    The formatted blocks are written beside the report before they are sorted, so each
    is formatted once.
    """
    audit_blocks(results).write.mode("overwrite").parquet(f"{path}_blocks")
    blocks = results.sparkSession.read.parquet(f"{path}_blocks")
    write_lines(blocks, "block", path, order_by=["sent_at", "ledger_id"])
    return blocks.drop("sent_at")

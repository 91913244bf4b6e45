"""Loading a raw payment extract under its declared schema.

The extract's schema is checked against the declared one before anything is
written: a missing column or a column of another type stops the load.  Every
row is kept, repeats and nulls included, and the typed table is written
partitioned by creation date so that date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmend.sources.tables import PAYMENT_SCHEMA


class SchemaMismatch(ValueError):
    """The extract does not have the declared columns and types."""


def check_schema(df: DataFrame, declared: T.StructType = PAYMENT_SCHEMA) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = actual.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def ingest_extract(df: DataFrame, path: str, declared: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Check the schema, write the typed table by create date, and read it back."""
    check_schema(df, declared)
    typed = df.select(*[F.col(f.name) for f in declared.fields]).withColumn(
        "create_date", F.to_date("payment_create_dt")
    )
    # Rebalancing on the date lets adaptive execution split a date that holds
    # a large share of rows over several writers and merge small dates, so
    # files come out of even size.
    (
        typed.hint("rebalance", "create_date")
        .write.mode("overwrite")
        .partitionBy("create_date")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def rows_per_create_date(table: DataFrame) -> DataFrame:
    """Rows and distinct payment ids per creation date (null dates in one row)."""
    return table.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("payment_id").alias("distinct_payment_ids")
    )

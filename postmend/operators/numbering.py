"""Dense, partitioning-independent row numbers at scale.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task.  Instead the rows are range-partitioned and sorted by the key,
materialised with a reliable checkpoint (range bounds are sampled, so the
partitioning must be fixed before it is used twice), and numbered as
``offset of the partition + position inside it``.  The offsets come from one
count per partition, a list as long as the number of partitions, which is the
only thing collected to the Spark driver and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmend.session import checkpoint_root

# monotonically_increasing_id() holds the partition index in its upper 31
# bits and the record number inside the partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def sort_keys(columns: Sequence[str]) -> list[Column]:
    """Ascending keys with nulls first; strings compare by code point."""
    return [F.col(c).asc_nulls_first() for c in columns]


def dense_numbers(df: DataFrame, order_by: Sequence[str], out_col: str, base: int = 0) -> DataFrame:
    """``df`` with ``out_col = base + zero-based position`` in ``order_by`` order.

    Rows equal in all ``order_by`` columns get consecutive numbers in an
    unspecified order among themselves.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Each row's partition and position are stored with it in the
    # checkpoint, so they do not depend on the plan that later reads them
    # (a task's partition id shifts under a union, for example).  Persisting
    # first lets the checkpoint write the sorted rows without sorting twice.
    # The row id breaks ties last: rows equal in every key (repeats kept by
    # the export) would otherwise all fall into one range partition.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = tied.orderBy(*sort_keys(order_by), F.col("_tie")).drop("_tie").select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    ).persist()
    tagged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    # One count per partition: a list as long as the number of partitions,
    # whatever the number of rows, turned into each partition's first number.
    sizes = sorted((r["_part"], r["_n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for part, n in sizes:
        starts.append((part, total))
        total += n
    offsets = spark.createDataFrame(starts, "_part int, _start long")
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        out_col, F.lit(base) + F.col("_start") + F.col("_pos")
    ).drop("_part", "_pos", "_start")

"""Reading the payment table from a relational database over JDBC, in parallel.

The read is split into ``num_partitions`` range predicates on a numeric,
date or timestamp column, so each executor fetches its own slice.  Spark
cannot combine a ``query`` option with a partition column, so a SQL text is
passed as a parenthesised subquery in ``dbtable``; it may begin with ``WITH``.
Column names and types come from the result set; a connection or query error raises instead of
looking like an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table_or_query: str, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int = 8,
                 fetch_size: int = 10_000, properties: dict | None = None) -> dict[str, str]:
    """The reader options for one partitioned JDBC read."""
    source = table_or_query.strip()
    if re.match(r"(select|with)\s", source, re.IGNORECASE):
        source = f"({source}) extract"
    options = {"url": url, "dbtable": source, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        options.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    options.update({k: str(v) for k, v in (properties or {}).items()})
    return options


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, **kwargs) -> DataFrame:
    """Read a table or query result over JDBC; see ``jdbc_options`` for arguments."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table_or_query, **kwargs)).load()

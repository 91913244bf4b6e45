"""Shared pieces of the streaming jobs: file sources and keyed tables.

Streams read Parquet files as they appear in a folder (or a single file),
under a declared schema.  Jobs whose output is keyed (one row per payment,
one row per hour) keep it in a ``KeyedTable``, merged on read: each
micro-batch writes only the rows of the keys it changed, into a folder named
for the batch, and a reader takes the newest row of every key.  A micro-batch
that is run again after a failure rewrites its own folder, so no batch counts
twice.  Every few batches a compacted base is written; reads start from the
newest base and skip older batch folders by partition pruning, so neither
writing nor reading grows with the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmend.session import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def stream_files(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files at ``path``, in arrival order of files.

    ``path`` is a folder that receives new files, or a single file, which is
    streamed as the only file of its folder that matches its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``v=N`` folders under ``path`` whose write has committed."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, upserted batch by batch and merged on read.

    ``changes/batch=N`` holds the rows that batch N changed, each the full
    new value of its key; ``base/v=N`` is a compacted copy of the table as of
    batch N.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    compact_every: int = 20

    @property
    def _changes(self) -> str:
        return f"{self.path.rstrip('/')}/changes"

    @property
    def _bases(self) -> str:
        return f"{self.path.rstrip('/')}/base"

    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def read(self, through: int | None = None) -> DataFrame:
        """The newest row of every key, counting batches up to ``through``."""
        bases = [v for v in _committed_versions(self.spark, self._bases) if through is None or v <= through]
        base = bases[-1] if bases else None
        parts = []
        if base is not None:
            parts.append(
                self.spark.read.schema(self.schema).parquet(f"{self._bases}/v={base:012d}")
                .withColumn("_batch", F.lit(base).cast("long"))
            )
        if path_exists(self.spark, self._changes):
            with_batch = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
            changes = self.spark.read.schema(with_batch).parquet(self._changes)
            if base is not None:
                changes = changes.where(F.col("batch") > F.lit(base))
            if through is not None:
                changes = changes.where(F.col("batch") <= F.lit(through))
            parts.append(changes.withColumnRenamed("batch", "_batch"))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        cols = self._columns()
        newest = rows.groupBy(self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_batch")).alias("_row")
        )
        return newest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Record the rows of ``changed`` as the new values of their keys."""
        changed.select(*self._columns()).write.mode("overwrite").parquet(
            f"{self._changes}/batch={batch_id}"
        )
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.read(through=batch_id).write.mode("overwrite").parquet(f"{self._bases}/v={batch_id:012d}")

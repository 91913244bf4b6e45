"""Session helpers: a local session for development, and shared work folders.

Jobs that write (staged tables, ledgers, reports, stream checkpoints) need a
folder that every executor and the Spark driver can reach.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``; this module reads it from
the session and never falls back to a machine-local folder unless the session
runs in local mode.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "postmend") -> SparkSession:
    """A local session with the settings the jobs assume.

    AQE is on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC, although no job depends on it;
    speculation is off so that no request is sent by two task attempts at once.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.speculation", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset directory is replaced by a fresh temporary folder,
    which is then also used for ``DataFrame.checkpoint``.  On a cluster an
    unset directory is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postmend-checkpoint-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read back.

    Later steps read finished files, so nothing above is computed twice, and a lost
    executor costs no more than its running tasks.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether some path matches ``pattern``, in which ``*`` stands for any characters of a name."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return found is not None and len(found) > 0


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` as Spark reports it in ``_metadata.file_path``, with one slash behind ``file:``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    qualified = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jpath)
    return re.sub("^file:/+", "file:/", qualified.toUri().toString())

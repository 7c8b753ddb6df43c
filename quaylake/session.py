"""Session-level helpers: where a job may write its intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that must write intermediate tables (silver, bronze, checkpoints of
    streams) write under it, so that every executor sees the same files and
    a lost executor does not lose them. Only a local-mode session without
    the setting (one machine, so any local folder is shared) gets a fresh
    temporary folder; on a cluster the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it names the shared "
                               "folder that jobs write intermediate tables to")
        root = tempfile.mkdtemp(prefix="quaylake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored as a checkpoint in the shared folder
    (cuts the lineage; survives the loss of an executor)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quaylake/{label}-{uuid.uuid4().hex[:12]}"


def stored(df, label: str):
    """Write `df` once as Parquet to a fresh folder under the shared folder and
    return the table read back: later uses read columnar files (with column
    pruning) instead of recomputing, and the data survives a lost executor."""
    spark = df.sparkSession
    path = run_dir(spark, f"stage-{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder `path` on its (Hadoop) file system; none if it is absent."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


class Workspace:
    """Intermediate tables of one run of one job, in a fresh folder under the
    shared folder. Tables that later steps no longer read can be dropped, so
    a job of many rounds holds only its last ones; only tables made by this
    object are ever removed."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = run_dir(spark, label)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """`df` written once as Parquet and read back with the same schema."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove the table `name` if this object stored it."""
        if name in self._made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)

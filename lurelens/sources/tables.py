"""Table access by name under a data folder, and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and reports there so that
    they survive executor loss. A cluster must set it; a session that runs in one
    process gets a temporary folder where it is unset.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="lurelens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, in whatever store it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/lurelens/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder path that stays the same for the same job and key (used by restartable streams)."""
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/lurelens/{name}-{digest}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of redoing
    the work) and, unlike an RDD checkpoint, stores columns compressed so later
    readers scan only the columns they use.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class WorkTables:
    """Tables that only one block of work needs; leaving the block removes the folder it made for them.

    What the block returns must not read them any more: write it with ``materialize`` first.
    """

    def __init__(self, spark: SparkSession, name: str = "work"):
        self.spark, self.path, self.count = spark, new_work_dir(spark, name), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table of this block and read it back."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *failure: object) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

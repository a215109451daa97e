"""Where jobs keep intermediate tables.

Jobs cut long lineages by writing to the shared folder that the cluster names in
``spark.checkpoint.dir`` (or that ``SparkContext.setCheckpointDir`` set). Nothing
here falls back to a machine-local temporary folder: on a cluster every executor
must see the same path, so an unset checkpoint folder is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kindred/{label}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, label: str) -> str:
    """A folder under the shared checkpoint folder that keeps its name across jobs
    of one deployment, for state that later jobs resume from."""
    return f"{checkpoint_root(spark)}/kindred/{label}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared
    folder (``path``, or a fresh folder under the checkpoint folder) and reading
    it back.

    Used where later steps must see exactly the rows that were computed once (ids
    numbered once, cells every search trial reads) and where recomputation after
    a lost executor must not repeat the upstream work. The write runs the plan
    once; the read-back carries exact size statistics for the next joins.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh folder under the shared checkpoint folder, for tables that only one step of
    a job reads. It goes at the end with all it holds, so many steps need the room of one."""
    path = scratch_path(spark, "temporary")
    try:
        yield path
    finally:
        _delete(spark, path)


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the files of a checkpoint that this session made and nothing reads any more."""
    path = rdd.getCheckpointFile()
    if path:
        _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` ran to its end: Spark's writers put the
    ``_SUCCESS`` marker there last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)

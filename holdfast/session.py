"""Where jobs keep intermediate state.

Lineage is cut, and multi-day state is stored, in the shared folder the cluster
names in ``spark.checkpoint.dir``.  The folder is read from the session; jobs
never fall back to a machine-local temporary directory.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's zones."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, path: str) -> tuple:
    """A folder of this run and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def materialize_for_now(df: DataFrame, name: str, partition_by: str | None = None) -> tuple[DataFrame, Callable[[], None]]:
    """``materialize``, and a function that deletes the copy as soon as nothing reads it any more."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
    writer.parquet(path, compression="zstd")
    folder, files = _folder(spark, path)
    files.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path), lambda: files.delete(folder, True)


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return a scan of it.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once, and the stage survives the loss of the executors that computed it.
    With ``partition_by`` the rows go to one folder per value, so a filter on
    that column later reads only the matching folders.  The copy is deleted when
    the application ends.
    """
    return materialize_for_now(df, name, partition_by)[0]

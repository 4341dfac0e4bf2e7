"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write tables use the shared folder that the cluster
names in ``spark.checkpoint.dir``; every executor can reach it, so checkpoints
and written tables survive the loss of an executor.
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, without a trailing slash."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder that every executor can reach")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/wayfare-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Cuts lineage like a reliable checkpoint but in one pass (an eager
    checkpoint computes its plan twice) and gives later stages a columnar,
    splittable scan that prunes columns.  The data lives in the cluster's
    shared folder, so a lost executor does not lose it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    _written[written] = path
    return written


# Folders of tables that `materialize` wrote in this process, by the DataFrame that reads each.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def release(*tables: DataFrame) -> None:
    """Delete the folders of tables from `materialize` once nothing reads them any more."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            fs, p = _hadoop_path(table.sparkSession, path)
            fs.delete(p, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))

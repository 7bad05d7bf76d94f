"""Folder checks and clean-up on the cluster's file system (HDFS, object stores, local).

Goes through Hadoop's ``FileSystem`` of the session, the same one Spark
reads and writes with, so it works wherever the tables live.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself in this run (never a given path)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)

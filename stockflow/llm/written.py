"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.workspace import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder below ``spark.checkpoint.dir``; it goes when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps neither repeat the work nor depend on the executors that did
    it, and values that could differ between runs of a task are fixed.
    """
    path = f"{new_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

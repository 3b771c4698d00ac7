"""Hadoop file system helpers that work on any path Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, address: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``address``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(address)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` that Spark does not treat as hidden, or an empty list if it is missing."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing as one string. A Py4J call per entry would take seconds for a stream with many commits.
    jvm = spark.sparkContext._jvm
    entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    entry_paths = (
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(entries)
        .mkString("\n")
        .splitlines()
    )
    names = (entry_path.rpartition("/")[2] for entry_path in entry_paths)
    return sorted(name for name in names if not name.startswith((".", "_")))


def remove(spark: SparkSession, address: str) -> None:
    """Recursively delete a file or directory written by this run."""
    fs, path = resolve_hadoop_path(spark, address)
    fs.delete(path, True)


def publish(spark: SparkSession, address: str, text: str = "") -> None:
    """Atomically create a small file, so that readers never see a partial write."""
    fs, path = resolve_hadoop_path(spark, address)
    temp_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(
            f"Could not create {address}; is another run writing to the same folder?"
        )

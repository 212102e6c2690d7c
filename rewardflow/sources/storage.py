"""Small storage helpers over the Hadoop file system of the session (works for local and shared stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path as a Hadoop object, its file system and the session's Hadoop settings."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.makeQualified(p), fs, conf


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _open(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _open(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``, sorted; none when it does not exist."""
    p, fs, _ = _open(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    p, fs, _ = _open(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """A new small file that appears with its whole text at once; fails when ``path`` exists already."""
    p, fs, conf = _open(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(text.encode())
    stream.close()
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    keep_existing = spark.sparkContext._gateway.new_array(rename, 1)
    keep_existing[0] = rename.NONE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf).rename(draft, p, keep_existing)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that the caller itself has written in this run."""
    p, fs, _ = _open(spark, folder)
    fs.delete(p, True)

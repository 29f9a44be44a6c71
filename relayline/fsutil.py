"""Small atomic file operations through Hadoop's FileSystem API.

Used on the Spark driver to publish a new version of a table folder by writing
a file under a temporary name and renaming it to one that must not exist yet.
Works for any URI scheme the cluster's Hadoop configuration knows.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small text file, or None when it does not exist."""
    jvm, fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names of the files in ``folder`` that match a glob pattern, sorted."""
    jvm, fs, hpath = _fs_and_path(spark, folder)
    return sorted(x.getPath().getName() for x in fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, pattern)) or [])


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes of all files below ``paths``."""
    found = [_fs_and_path(spark, path) for path in paths]
    return sum(fs.getContentSummary(hpath).getLength() for _, fs, hpath in found)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name, under which it then appears whole."""
    jvm, fs, hpath = _fs_and_path(spark, source)
    if not fs.rename(hpath, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{source} couldn't be renamed to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that appears whole; False if the path is already taken.

    Needs a file system whose rename is atomic and refuses an existing target, such as HDFS.
    Local ones don't refuse it, so there a hard link takes the name.
    """
    jvm, fs, hpath = _fs_and_path(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"._tmp-{uuid.uuid4().hex}")
    if fs.getUri().getScheme() == "file":
        own, target = tmp.toUri().getPath(), hpath.toUri().getPath()
        with open(own, "x", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(own, target)
        except FileExistsError:
            return False
        finally:
            os.unlink(own)
        return True
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(tmp, hpath, no_options)
    except Py4JJavaError as error:
        fs.delete(tmp, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True

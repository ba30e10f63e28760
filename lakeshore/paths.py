"""Small file-system queries through Hadoop's FileSystem API (any URI Spark can read)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Does ``path`` exist?"""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def remove_tree(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` recursively. Callers pass only folders they created in this run."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.delete(jpath, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``, creating ``dst``'s parent folders."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    fs.mkdirs(jdst.getParent())
    return bool(fs.rename(jsrc, jdst))


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern, as fully qualified paths."""
    fs, jpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(jpath) or []
    return sorted(str(st.getPath().toString()) for st in statuses if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata such as a commit) and publish it by a rename.

    The file is written under a temporary name first, so readers never see
    a partial file; an existing file at ``path`` is never overwritten.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):  # a local rename would replace the file
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Names of the entries of ``folder`` matching ``pattern`` (sorted; empty if none)."""
    fs, jpath = _fs_and_path(spark, f"{folder.rstrip('/')}/{pattern}")
    statuses = fs.globStatus(jpath) or []
    return sorted(str(st.getPath().getName()) for st in statuses)

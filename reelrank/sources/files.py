"""Single small files in the session's shared storage, whatever file system holds it."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as one of its own paths."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return fs.exists(target)


def write_bytes(spark: SparkSession, path: str, data: bytes, overwrite: bool = False) -> None:
    """Write a file; one that exists already is an error unless ``overwrite`` is set."""
    fs, target = file_system(spark, path)
    out = fs.create(target, overwrite)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """The whole file, or None if there is none."""
    fs, target = file_system(spark, path)
    if not fs.exists(target):
        return None
    source = fs.open(target)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(source))
    finally:
        source.close()


def write_if_absent(spark: SparkSession, path: str, data: bytes) -> bool:
    """Write a file unless there is one; of several writers at once, one gets True.

    Hadoop's local file system looks first and writes then, so two writers could
    both succeed; there the file is linked into place, which the operating system
    does for one of them only.  Other file systems create a file exclusively.
    """
    fs, target = file_system(spark, path)
    if fs.getScheme() != "file":
        try:
            write_bytes(spark, path, data)
            return True
        except Exception:
            if fs.exists(target):
                return False
            raise
    local = target.toUri().getPath()
    os.makedirs(os.path.dirname(local), exist_ok=True)
    draft = f"{local}.{os.getpid()}.{id(data)}.{os.urandom(6).hex()}"
    with open(draft, "xb") as f:
        f.write(data)
    try:
        os.link(draft, local)
        return True
    except FileExistsError:
        return False
    finally:
        os.unlink(draft)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove one file that the caller wrote itself in this run."""
    fs, target = file_system(spark, path)
    fs.delete(target, False)

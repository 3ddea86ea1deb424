"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from reelrank.session import run_folder
from reelrank.sources.files import file_system

#: Lets Spark delete a query's shuffle files once its result is stored.
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that this process has stored.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps, and tasks that are repeated after an executor is lost, read the
    table instead of computing its lineage again.  So the shuffle files behind it
    are freed at once and do not add up over the steps of a job.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES_CONF)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables made by :func:`staged` in this run, once no later step reads them."""
    for table in tables:
        fs, path = file_system(table.sparkSession, _FOLDERS.pop(table))
        fs.delete(path, True)

"""Landing rating lines as bounded, headerless dump files.

Lines are numbered in (topic partition, offset) order with the distributed
row numbering, cut into files of at most ``size`` lines (the last file holds
the remainder; none is empty), and written one file per folder so every line
lands exactly once and no two files share a path.  Each file is then named
with its write time, ``ratings_dump_yyyyMMddHHmmss.csv``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.staging import staged
from reelrank.operators.ranking import global_row_number


def cut_into_files(lines: DataFrame, size: int = 50_000) -> DataFrame:
    """``(file_seq, line_no, topic_partition, msg_offset, line)``, files from 1.

    The lines are stored first: a distributed sort reads its input twice, and would
    decode and encode every record again.
    """
    numbered = global_row_number(staged(lines, "encoded_lines"), [F.col("topic_partition").asc(), F.col("msg_offset").asc()], "_i")
    return numbered.select(
        (F.expr(f"_i div {int(size)}") + 1).cast(T.LongType()).alias("file_seq"),
        (F.pmod(F.col("_i"), F.lit(int(size))) + 1).cast(T.IntegerType()).alias("line_no"),
        "topic_partition",
        "msg_offset",
        "line",
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def name_files_by_write_time(spark: SparkSession, folder: str, prefix: str = "ratings_dump_", first: int = 1) -> list[str]:
    """Rename the data files Spark wrote in ``folder`` to
    ``<n>-<prefix><write time>.csv``.

    The write time is each file's own modification time; the leading file
    number, counted from ``first``, keeps files written in the same second apart.
    """
    fs, jvm = _hadoop_fs(spark, folder)
    parts = sorted(
        (f for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if f.getPath().getName().startswith("part-")),
        key=lambda f: f.getPath().getName(),
    )
    renamed = []
    for n, f in enumerate(parts, start=first):
        stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(f.getModificationTime() / 1000))
        target = jvm.org.apache.hadoop.fs.Path(f.getPath().getParent(), f"{n:05d}-{prefix}{stamp}.csv")
        fs.rename(f.getPath(), target)
        renamed.append(target.toString())
    return renamed


def write_dump_files(cut: DataFrame, out_dir: str) -> DataFrame:
    """Write each file of ``cut`` as one headerless CSV file; return ``cut``."""
    spark = cut.sparkSession
    (
        cut.repartition("file_seq")
        .sortWithinPartitions("file_seq", "line_no")
        .select("file_seq", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("file_seq")
        .text(out_dir)
    )
    fs, jvm = _hadoop_fs(spark, out_dir)
    for sub in fs.listStatus(jvm.org.apache.hadoop.fs.Path(out_dir)):
        if sub.isDirectory():
            number = int(sub.getPath().getName().partition("=")[2])
            name_files_by_write_time(spark, sub.getPath().toString(), first=number)
    return cut

"""Dump files: headerless CSV batches of ratings landed by the ingest job.

Legacy dump files never escaped quotes inside titles, so they are parsed
line by line with :func:`reelrank.functions.codecs.parse_dump_line` rather
than with a CSV reader.  A line is identified by ``(dump_file, line_no)``;
rows with the same identity are copies (a file listed twice) and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import codecs

LINE_KEY = ["dump_file", "line_no"]
SCAN_COLUMNS = ["dump_file", "line_no", "movie_id", "title", "rating", "rating_old"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line number); rows sharing both are copies.

    Keyed on the two short columns only: measured faster than a distinct
    over the whole row, whose long line text would be hashed and compared.
    """
    return lines.select("dump_file", "line_no", "line").dropDuplicates(LINE_KEY)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their parsed fields in a struct ``_p``.

    Accepts raw lines or the output of :func:`parsed_table` (already parsed
    and collapsed), so a job can parse once and derive everything from it.
    """
    if "_p" in lines.columns:
        return lines
    return distinct_lines(lines).select(
        "dump_file", "line_no", "line", codecs.parse_dump_line(F.col("line")).alias("_p")
    )


def parsed_table(lines: DataFrame) -> DataFrame:
    """Distinct, parsed lines, ready to be stored once and reused."""
    return parse_lines(lines)


def scan(lines: DataFrame) -> DataFrame:
    """Valid dump lines as typed ratings."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("_p.valid")).select(
        "dump_file",
        "line_no",
        F.col("_p.movie_id").alias("movie_id"),
        F.col("_p.title").alias("title"),
        F.col("_p.rating").alias("rating"),
        F.col("_p.rating_old").alias("rating_old"),
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed as ratings, with file and line number."""
    return parse_lines(lines).where(~F.col("_p.valid")).select("dump_file", "line_no", "line")


def manifest(lines: DataFrame) -> DataFrame:
    """Per dump file: label time from its name, lines, valid ratings, movies.

    One aggregation over the parsed lines: no second scan and no join.
    """
    parsed = parse_lines(lines)
    return parsed.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_p.valid"), F.lit(1))).alias("valid_rows"),
        F.count_distinct(F.when(F.col("_p.valid"), F.col("_p.movie_id"))).alias("movies"),
    ).select(
        "dump_file",
        codecs.label_time(F.col("dump_file")).alias("label_time"),
        F.col("lines").cast(T.LongType()),
        F.col("valid_rows").cast(T.LongType()),
        F.col("movies").cast(T.LongType()),
    )


def read_dump_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Landed dump files as ``(dump_file, line_no, line)`` rows.

    Each file is read whole (a dump holds a bounded number of lines by
    construction), split into lines and numbered from 1.  A final newline
    does not make an extra line.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
        .select(F.col("_metadata.file_path").alias("dump_file"), F.col("value"))
    )
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    exploded = files.select("dump_file", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return exploded.where(~((F.col("pos") == 0) & (F.col("line") == ""))).select(
        "dump_file", (F.col("pos") + 1).cast(T.IntegerType()).alias("line_no"), "line"
    )


def read_dump_csv(spark: SparkSession, path: str) -> DataFrame:
    """Dump files written with doubled inner quotes, read by a CSV reader.

    Titles come back as they were written, empty ones and line breaks included.
    """
    from reelrank import schemas

    return (
        spark.read.schema(schemas.DUMP_CSV)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", "\u0000")
        .csv(path)
    )

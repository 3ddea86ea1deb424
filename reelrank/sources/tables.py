"""Readers for the raw tables, each with its declared schema.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading with the declared schema keeps column pruning and filter pushdown at
the scan and fails fast if a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas

CATALOG_TABLE = "movie_catalog"
RANKS_TABLE = "movie_ranks"
TOPIC_TABLE = "rating_messages"
DUMP_TABLE = "dump_lines"
SEED_TABLE = "seed_lines"

_SCHEMAS = {
    CATALOG_TABLE: schemas.CATALOG,
    RANKS_TABLE: schemas.RANKS,
    TOPIC_TABLE: schemas.TOPIC_RECORDS,
    DUMP_TABLE: schemas.DUMP_LINES,
    SEED_TABLE: schemas.SEED_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_TABLE)


def raw_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RANKS_TABLE)


def raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_TABLE)


def raw_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DUMP_TABLE)


def raw_seed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEED_TABLE)

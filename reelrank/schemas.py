"""Declared schemas of the raw tables and of the stored state.

Nothing is inferred: every scan states its schema, so a drifted input fails at
the scan instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Seed catalog of per-movie aggregates, as bulk-loaded.
CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("avg_rating", T.DecimalType(3, 2)),
        T.StructField("rating_std", T.DecimalType(3, 2)),
        T.StructField("count", T.IntegerType()),
        T.StructField("release_year", T.IntegerType()),
    ]
)

# Catalog after a refresh that grows counts.
CATALOG_GROWN = T.StructType(
    [f if f.name != "count" else T.StructField("count", T.LongType()) for f in CATALOG.fields]
)

# Leaderboard positions from the previous run.
RANKS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("movie_rank", T.IntegerType()),
        T.StructField("rank_diff", T.IntegerType()),
    ]
)

# The rating topic as captured: one row per record.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Dump files as landed, one row per line.
DUMP_LINES = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# CSV exports of the catalog and the ranks, one row per record.
SEED_LINES = T.StructType(
    [
        T.StructField("seed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# A headerless dump CSV file, read by position.
DUMP_CSV = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_old", T.DoubleType()),
    ]
)

MAX_TITLE_CHARS = 255

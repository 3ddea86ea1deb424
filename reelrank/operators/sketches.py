"""Bounded-memory sketches over the rating stream.

Heavy hitters use Misra-Gries summaries, which are mergeable: each task folds
its Arrow batches into a summary of at most ``capacity`` counters (memory
bounded by the capacity plus one batch), emits it with its row total, and
Spark sums the summaries per movie.  Every counter undercounts by at most
``rows / (capacity + 1)`` in its task, so the summed counter undercounts by at
most ``N / (capacity + 1)`` overall.  Adding that bound back gives an estimate
``true <= est <= true + N / (capacity + 1)``.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.pyhelpers import misra_gries

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("counter", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def heavy_hitters(keys: DataFrame, share: float = 0.01, capacity: int | None = None) -> DataFrame:
    """Movies whose estimated record count is at least ``share`` of all records.

    ``keys`` holds one ``movie_id`` per record.  Estimates exceed the true
    count by at most ``N / (capacity + 1)``.  By default that is a tenth of the
    threshold, and 0.1% of N at most, so every movie at or above ``share``
    appears and none below nine tenths of it does.
    """
    capacity = capacity or max(1000, math.ceil(10 / share))
    # At most capacity + 1 rows per task, read twice (total and merge), so it
    # is kept rather than recomputed through Python.
    summaries = (
        keys.select(F.col("movie_id").cast(T.LongType()))
        .mapInPandas(misra_gries(capacity), _SUMMARY_SCHEMA)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = summaries.agg(F.sum("rows")).scalar()
    slack = F.floor(total / F.lit(capacity + 1))
    merged = summaries.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.sum("counter").alias("_counter")
    )
    est = F.col("_counter") + slack
    return merged.where(est >= total * F.lit(share)).select("movie_id", est.cast(T.LongType()).alias("est_records"))


def approx_distinct_per_group(
    rows: DataFrame, group: str, value: str, relative_sd: float = 0.01, name: str = "approx_distinct"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group``."""
    return rows.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=relative_sd).cast(T.LongType()).alias(name)
    )

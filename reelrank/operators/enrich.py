"""Attaching catalog values to rating records.

Records outnumber catalog rows by far and one movie may draw a large share of
them, so the join is left to adaptive execution: it broadcasts the catalog
side when its measured size is under the broadcast threshold and otherwise
runs a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import rounding as R


def enrich(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every decoded record with the catalog's title and mean (NULL if unknown)."""
    cat = catalog.select(
        "movie_id", F.col("title").alias("catalog_title"), F.col("avg_rating").alias("catalog_avg_rating")
    )
    return decoded.join(cat, "movie_id", "left").select(
        "topic_partition", "msg_offset", "movie_id", "title", "rating", "catalog_title", "catalog_avg_rating"
    )


def stale_old_ratings(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records whose carried previous mean, rounded to two decimals, differs
    from the stored mean of a known movie."""
    cat = catalog.where(F.col("avg_rating").isNotNull()).select("movie_id", "avg_rating")
    # No stored mean is so large that it could equal a value without exact decimals.
    huge = F.abs("old_rating") >= R.EXACT_BELOW
    exact = R.round2_half_away(F.when(~huge, F.col("old_rating"))) - F.col("avg_rating")
    joined = decoded.join(cat, "movie_id", "inner")
    return joined.where(huge | (exact != 0)).select(
        "topic_partition",
        "msg_offset",
        "movie_id",
        "old_rating",
        "avg_rating",
        F.when(huge, F.col("old_rating") - F.col("avg_rating").cast(T.DoubleType())).otherwise(exact.cast(T.DoubleType())).alias("drift"),
    )


def most_rated(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the most records, ties by movie id; titles ignored."""
    from pyspark.sql import Window

    counts = decoded.groupBy("movie_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("records"))
    order = [F.col("records").desc(), F.col("movie_id").asc()]
    return (
        counts.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
        .select("position", "movie_id", "records")
    )

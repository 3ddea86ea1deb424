"""Integrity audits of the stored catalog and ranks.

Each audit is an aggregation keyed by movie id or rank, plus at most one
semi/anti join against the catalog ids, so it scales with the tables and
needs no driver-side logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.operators.ranking import DEFAULT_MIN_COUNT, eligible

VIOLATION_COLUMNS = ["check_name", "movie_id", "offending_rows"]


def constraint_violations(
    catalog: DataFrame, ranks: DataFrame, max_title: int = schemas.MAX_TITLE_CHARS
) -> DataFrame:
    """Duplicate catalog ids, overlong titles, and rank rows without a movie.

    One row per (check, movie) with the number of offending rows; NULL rank
    ids are reported once, with a NULL movie id.
    """
    per_id = catalog.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.length("title") > max_title, F.lit(1))).alias("_long"),
    )
    duplicate = per_id.where(F.col("_rows") > 1).select(
        F.lit("duplicate_id").alias("check_name"), "movie_id", F.col("_rows").alias("offending_rows")
    )
    too_long = per_id.where(F.col("_long") > 0).select(
        F.lit("title_too_long").alias("check_name"), "movie_id", F.col("_long").alias("offending_rows")
    )
    rank_ids = ranks.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_rows"))
    unknown = (
        rank_ids.where(F.col("movie_id").isNotNull())
        .join(catalog.select("movie_id"), "movie_id", "left_anti")
        .select(F.lit("unknown_rank_id").alias("check_name"), "movie_id", F.col("_rows").alias("offending_rows"))
    )
    null_ids = rank_ids.where(F.col("movie_id").isNull()).select(
        F.lit("null_rank_id").alias("check_name"), "movie_id", F.col("_rows").alias("offending_rows")
    )
    return (
        duplicate.unionByName(too_long)
        .unionByName(unknown)
        .unionByName(null_ids)
        .select("check_name", "movie_id", F.col("offending_rows").cast(T.LongType()))
    )


def rank_collisions(ranks: DataFrame) -> DataFrame:
    """Stored positions held by more than one movie, with those movies."""
    held = ranks.where(F.col("movie_rank").isNotNull()).select("movie_rank", "movie_id").dropDuplicates()
    return (
        held.groupBy("movie_rank")
        .agg(F.count(F.lit(1)).alias("movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("movies") > 1)
        .select("movie_rank", F.col("movies").cast(T.LongType()), "movie_ids")
    )


def rank_coverage_gaps(catalog: DataFrame, ranks: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Eligible movies without a rank row, and ineligible movies that keep one."""
    rows = ranks.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rank_rows"))
    pool = catalog.select("movie_id", "count").join(rows, "movie_id", "left")
    is_eligible = F.coalesce(F.col("count") > F.lit(min_count), F.lit(False))
    has_rows = F.col("rank_rows").isNotNull()
    reason = F.when(is_eligible & ~has_rows, F.lit("eligible_without_rank")).when(
        ~is_eligible & has_rows, F.lit("ranked_but_ineligible")
    )
    return pool.select(
        "movie_id",
        reason.alias("reason"),
        "count",
        F.coalesce(F.col("rank_rows"), F.lit(0)).cast(T.LongType()).alias("rank_rows"),
    ).where(F.col("reason").isNotNull())


def unpaired_ratings(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Per movie, ratings that were sent but not landed, and ratings landed more often than sent.

    Both tables hold ``movie_id``, ``title``, ``rating`` and ``old_rating``.  Each sent
    rating pairs with one equal landed rating at most, so a repeat needs a partner
    of its own.  Only counts of equal ratings are moved, never the ratings.  Movies
    whose ratings all pair are left out.
    """
    rating = ["movie_id", "title", "rating", "old_rating"]
    sides = sent.select(*rating, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(landed.select(*rating, F.lit(0).alias("s"), F.lit(1).alias("l")))
    equal = sides.groupBy(*rating).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    return (
        equal.groupBy("movie_id")
        .agg(
            F.sum("s").alias("topic_count"),
            F.sum("l").alias("dump_count"),
            F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("lost"),
            F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("surplus"),
        )
        .where("lost > 0 or surplus > 0")
    )


def newly_eligible(before: DataFrame, after: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Movies at or below the threshold before a refresh and above it after."""
    was = before.where(F.col("count").isNull() | (F.col("count") <= F.lit(min_count))).select(
        "movie_id", F.col("count").alias("old_count")
    )
    now = eligible(after, min_count).select(
        "movie_id", F.col("count").cast(T.LongType()).alias("new_count"), F.col("avg_rating").alias("new_avg_rating")
    )
    return was.join(now, "movie_id", "inner").select("movie_id", "old_count", "new_count", "new_avg_rating")

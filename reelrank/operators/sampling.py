"""Seeded synthetic ratings drawn from each movie's mean and deviation.

Randomness comes from hashing ``(seed, sample id, stream)``, never from a
task-local generator, so the same ``n`` and ``seed`` give the same rows under
any partitioning and after any task retry.  Movies are numbered densely with
the distributed row numbering from :mod:`reelrank.operators.ranking`, and
each sample joins the movie it picked by that number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.codecs import encode_rating_json, quantize_score
from reelrank.operators.ranking import global_row_number

_TWO_POW_53 = float(2**53)


def uniform(seed: int, key: Column, stream: int) -> Column:
    """A uniform draw in [0, 1) determined by ``(seed, key, stream)``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, F.lit(stream)), 11)
    return bits.cast(T.DoubleType()) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, key, 1)  # in (0, 1], so the log is finite
    u2 = uniform(seed, key, 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def sample_source(catalog: DataFrame) -> DataFrame:
    """Movies that can be sampled: a mean and a deviation are known."""
    return catalog.where(F.col("avg_rating").isNotNull() & F.col("rating_std").isNotNull()).select(
        "movie_id", "title", "avg_rating", "rating_std"
    )


def profile_sample(
    spark: SparkSession, catalog: DataFrame, n: int | None = None, seed: int = 42, per_movie: int = 10
) -> DataFrame:
    """``n`` ratings (default ``per_movie`` per catalog movie).

    Each sample picks a movie uniformly with replacement and draws a score
    from that movie's normal distribution, clamped to [0, 5] and rounded up
    to a whole star.
    """
    source = sample_source(catalog)
    sizes = catalog.agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(F.col("avg_rating").isNotNull() & F.col("rating_std").isNotNull(), F.lit(1))).alias("usable"),
    ).first()
    usable = int(sizes["usable"])
    total = per_movie * int(sizes["movies"]) if n is None else int(n)
    schema = "sample_id BIGINT, movie_id BIGINT, title STRING, rating DOUBLE, old_rating DECIMAL(3,2)"
    if usable == 0 or total == 0:
        return spark.createDataFrame([], schema)
    indexed = global_row_number(source, [F.col("movie_id").asc()], "_pick").withColumnRenamed("_pick", "_idx")
    picks = spark.range(total).withColumnRenamed("id", "sample_id")
    picks = picks.withColumn(
        "_idx", F.least(F.floor(uniform(seed, F.col("sample_id"), 0) * F.lit(usable)), F.lit(usable - 1)).cast(T.LongType())
    )
    drawn = picks.join(indexed, "_idx").withColumn(
        "_x",
        F.col("avg_rating").cast(T.DoubleType())
        + F.col("rating_std").cast(T.DoubleType()) * standard_normal(seed, F.col("sample_id")),
    )
    return drawn.select(
        "sample_id",
        "movie_id",
        "title",
        quantize_score(F.col("_x")).alias("rating"),
        F.col("avg_rating").alias("old_rating"),
    )


def rating_messages(
    spark: SparkSession, catalog: DataFrame, n: int | None = None, seed: int = 42, per_movie: int = 10
) -> DataFrame:
    """The same draws as :func:`profile_sample`, encoded as topic messages."""
    samples = profile_sample(spark, catalog, n, seed, per_movie)
    return samples.select(
        F.col("sample_id").alias("msg_seq"),
        encode_rating_json(F.col("movie_id"), F.col("title"), F.col("rating"), F.col("old_rating")).alias("value"),
    )

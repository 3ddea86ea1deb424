"""Intake of movies that are rated but missing from the catalog.

A refresh drops ratings of unknown movies.  The intake gives such a movie a catalog
row made from all its ratings so far, and notes which dump files they came from, so
that refreshes that apply these files later do not count them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.functions import rounding as R
from reelrank.operators import aggregates as A
from reelrank.plans.refresh import new_run_id
from reelrank.sources import dumps
from reelrank.sources.store import SnapshotStore


def unknown_movies(ratings: DataFrame, known: DataFrame) -> DataFrame:
    """A catalog row for every rated movie that ``known`` lacks, with a ``reason`` if it does not fit the catalog.

    Mean, deviation and count cover all ratings of the movie.  Its title is the one
    that most of them carry, the first in code point order if several do.  Ratings are
    grouped before unknown movies are picked out, so a popular movie does not weigh on
    one task.
    """
    known = known.select("movie_id")
    stats = A.rating_stats(ratings, ("movie_id",)).join(known, "movie_id", "left_anti")
    titles = ratings.groupBy("movie_id", "title").agg(F.count("rating").alias("_n")).join(known, "movie_id", "left_anti")
    titles = titles.groupBy("movie_id").agg(F.min_by("title", F.struct(-F.col("_n"), "title")).alias("title"))

    def cents(name: str):
        return R.double_to_cents(F.when(F.abs(name) < R.BLENDED_BELOW, F.col(name)))

    found = stats.join(titles, "movie_id").withColumns({"_mean": cents("mean_rating"), "_std": cents("std_rating")})
    mean_fits = F.coalesce(F.abs("_mean") <= R.MAX_MEAN_CENTS, F.lit(False))
    std_fits = F.coalesce(F.col("_std") <= R.MAX_MEAN_CENTS, F.col("std_rating").isNull())
    reason = (
        F.when(F.length("title") > schemas.MAX_TITLE_CHARS, "title_too_long")
        .when(~mean_fits, "bad_avg_rating")
        .when(~std_fits, "bad_rating_std")
    )
    return found.select(
        "movie_id", "title",
        R.cents_to_decimal(F.when(mean_fits, F.col("_mean"))).alias("avg_rating"),
        R.cents_to_decimal(F.when(std_fits, F.col("_std"))).alias("rating_std"),
        F.col("rating_count").alias("count"),
        F.lit(None).cast(T.IntegerType()).alias("release_year"),
        reason.alias("reason"),
    )


def run_movie_intake(lines: DataFrame, catalog: DataFrame, known: DataFrame, store: SnapshotStore, run_id: str | None = None) -> DataFrame:
    """Add unknown movies of the dump files to the store's newest catalog, or the given one, and return them.

    ``known`` has every id that the catalog has or had, rows in quarantine included;
    those never come in as new.  Movies that do not fit the catalog are quarantined
    with a reason.  A second run over the same files adds nothing.
    """
    run_id = run_id or new_run_id()
    with store.lease():
        if not store.is_committed(run_id):
            stored = store.latest("catalog")
            catalog = (catalog if stored is None else stored).withColumn("count", F.col("count").cast(T.LongType()))
            ratings = dumps.scan(store.write("parsed_lines", run_id, dumps.parsed_table(lines)))
            known = known.select("movie_id").union(catalog.select("movie_id"))
            found = store.write("unknown_movies", run_id, unknown_movies(ratings, known))
            added = store.write("new_movies", run_id, found.where("reason is null").drop("reason"))
            store.write("movie_quarantine", run_id, found.where("reason is not null"))
            store.append("taken_in", run_id, ratings.select("movie_id", "dump_file").distinct().join(added, "movie_id", "left_semi"))
            store.write("catalog", run_id, catalog.unionByName(added))
            store.commit(run_id)
    return store.read("new_movies", run_id)

"""Batch statistics and the incremental merge of a batch into the catalog.

A refresh never rereads history.  The stored mean ``a`` and count ``n`` stand
for all earlier ratings; a batch contributes its mean ``b`` and count ``m``
per (movie, title); the new mean is ``round((a*n + b*m) / (n + m), 2)``.
Both roundings (batch mean, then blend) are exact, half away from zero.

Plan shape: ratings are aggregated once (hash aggregation with map-side
partial aggregation, so a movie holding a third of all ratings collapses
before the shuffle); only the per-(movie, title) statistics, one row per
group, meet the catalog in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import rounding as R
from reelrank.functions.pyhelpers import fold_titles

STATS_COLUMNS = ["movie_id", "title", "mean_rating", "std_rating", "rating_count"]
BLEND_COLUMNS = [
    "movie_id",
    "title",
    "avg_rating",
    "count",
    "mean_rating",
    "rating_count",
    "new_avg_rating",
    "new_count",
]

MODE_REFERENCE = "reference"
MODE_CORRECTED = "corrected"


def _check_mode(mode: str) -> None:
    if mode not in (MODE_REFERENCE, MODE_CORRECTED):
        raise ValueError(f"mode must be '{MODE_REFERENCE}' or '{MODE_CORRECTED}', not {mode!r}")


def rating_stats(ratings: DataFrame, keys: tuple[str, ...] = ("movie_id", "title"), unrounded: bool = False) -> DataFrame:
    """Mean, sample standard deviation and count of ratings per group.

    ``rating_count`` counts non-NULL ratings; groups without any are dropped.
    ``mean_rating`` is the exact decimal sum over the count, rounded half away
    from zero to two decimals; ``std_rating`` is the sample deviation rounded
    the same way, NULL for a single rating.  Out-of-range ratings count as
    given.  With ``unrounded``, ``exact_mean`` and ``variance`` (divisor: the
    count) come as well.
    """
    grouped = ratings.groupBy(*keys).agg(
        F.count("rating").alias("rating_count"),
        F.sum(R.exact_decimal(F.col("rating"))).alias("_sum"),
        F.stddev_samp("rating").alias("_std"),
        F.avg("rating").alias("_mean"),
        F.max(F.abs("rating")).alias("_largest"),
        *([F.var_pop("rating").alias("variance")] if unrounded else []),
    )
    exact = R.cents_to_double(R.mean_cents(F.col("_sum"), F.col("rating_count")))
    return grouped.where(F.col("rating_count") > 0).select(
        *keys,
        F.when(F.col("_largest") < R.EXACT_BELOW, exact).otherwise(F.col("_mean")).alias("mean_rating"),
        F.when(F.col("rating_count") > 1, R.round2_double(F.col("_std"))).alias("std_rating"),
        F.col("rating_count").cast(T.LongType()),
        *([F.col("_mean").alias("exact_mean"), "variance"] if unrounded else []),
    )


def batch_stats(ratings: DataFrame) -> DataFrame:
    """Per (movie_id, title) statistics of a batch; titles compare exactly."""
    return rating_stats(ratings).select(*STATS_COLUMNS)


def _matched(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Batch groups with the catalog row of the same id and title, and the blended mean in cents, NULL if it is huge."""
    cat = catalog.select("movie_id", "title", "avg_rating", "rating_std", "count")
    blendable = F.when(F.abs("mean_rating") < R.BLENDED_BELOW, F.col("mean_rating"))
    cents = R.blend_cents(F.col("avg_rating"), F.col("count"), R.double_to_cents(blendable), F.col("rating_count"))
    return stats.join(cat, ["movie_id", "title"], "inner").withColumn("_cents", cents)


def _fits() -> Column:
    return F.coalesce(F.abs("_cents") <= R.MAX_MEAN_CENTS, F.lit(False))


def unfit_groups(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched batch groups whose blended mean does not fit the catalog's column; a refresh leaves them out."""
    return _matched(stats, catalog).where(~_fits()).select(*STATS_COLUMNS, "avg_rating", "count")


def blend(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Blend matched batch groups into the stored means.

    A group matches the catalog row with the same id and exactly the same
    title (a NULL stored title matches nothing).  A NULL stored mean or count
    gives the stored side zero weight.  Groups of :func:`unfit_groups` are left out.
    """
    n_eff = R.effective_count(F.col("avg_rating"), F.col("count"))
    return _matched(stats, catalog).where(_fits()).select(
        "movie_id",
        "title",
        "avg_rating",
        "count",
        "mean_rating",
        "rating_count",
        R.cents_to_decimal(F.col("_cents")).alias("new_avg_rating"),
        (n_eff + F.col("rating_count")).cast(T.LongType()).alias("new_count"),
    )


def merged_deviations(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sample standard deviation of each matched movie's stored and batch ratings taken together.

    ``stats`` comes from :func:`rating_stats` with ``unrounded``.  The stored mean,
    deviation and count stand for that many ratings with exactly these figures.  A
    missing deviation is 0 for a single rating; if any other of the three is missing,
    or the count is below 1, the batch stands alone.  A single rating in all has no
    deviation.
    """
    mean, count = F.col("avg_rating").cast(T.DoubleType()), F.col("count").cast(T.DoubleType())
    spread = F.when(count == 1, F.coalesce("rating_std", F.lit(0))).otherwise(F.col("rating_std")).cast(T.DoubleType())
    known = mean.isNotNull() & spread.isNotNull() & F.coalesce(count >= 1, F.lit(False))
    m = F.col("rating_count").cast(T.DoubleType())
    own = m * F.col("variance")
    apart = mean - F.col("exact_mean")
    squares = F.when(known, own + (count - 1) * spread * spread + count * m / (count + m) * apart * apart).otherwise(own)
    n = F.when(known, count + m).otherwise(m)
    return _matched(stats, catalog).where(_fits()).select(
        "movie_id", "rating_std", F.when(n > 1, F.sqrt(squares / (n - 1))).alias("new_rating_std")
    )


def rounding_drift(ratings: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Movies whose mean after many small refreshes differs from the mean rounded only once.

    ``before`` is the catalog that the refreshes started from, ``after`` the one that
    they left, and ``ratings`` all ratings that they applied.  A movie whose exact mean
    does not fit the catalog's column is left out, as refreshes leave it as it was.
    All three grow with the number of movies, so they are joined without a broadcast.
    """
    sums = ratings.groupBy("movie_id", "title").agg(
        F.count("rating").alias("rating_count"), F.sum(R.exact_decimal(F.col("rating"))).alias("_sum"), F.max(F.abs("rating")).alias("_largest")
    )
    stored = before.select("movie_id", "title", F.col("avg_rating").alias("_a"), R.effective_count(F.col("avg_rating"), F.col("count")).alias("_n"))
    earlier = F.coalesce(F.col("_a"), F.lit(0).cast(T.DecimalType(3, 2))) * F.col("_n").cast(T.DecimalType(20, 0))
    cents = R.mean_cents(earlier + F.col("_sum"), F.col("_n") + F.col("rating_count"))
    matched = sums.join(stored.hint("merge"), ["movie_id", "title"]).withColumn("_cents", F.when(F.col("_largest") < R.BLENDED_BELOW, cents))
    exact = matched.where(_fits()).select("movie_id", "rating_count", R.cents_to_decimal(F.col("_cents")).alias("exact_avg_rating"))
    drift = (F.col("avg_rating") - F.col("exact_avg_rating")).cast(T.DecimalType(3, 2))
    return exact.join(after.select("movie_id", "avg_rating").hint("merge"), "movie_id").where("avg_rating <> exact_avg_rating").select(
        "movie_id", "rating_count", "avg_rating", "exact_avg_rating", drift.alias("drift")
    )


def apply_deviations(catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """The catalog with new deviations, rounded to two decimals; one that its column cannot hold stays as stored."""
    new = merged.select("movie_id", F.col("new_rating_std").alias("_new"))
    fits = F.when(F.col("_new") < 9.995, R.round2_half_away(F.when(F.col("_new") < 9.995, F.col("_new"))).cast(T.DecimalType(3, 2)))
    return catalog.join(new, "movie_id", "left").withColumn("rating_std", F.coalesce(fits, "rating_std")).drop("_new")


def apply_blend(catalog: DataFrame, blended: DataFrame, mode: str = MODE_REFERENCE) -> DataFrame:
    """The catalog after a refresh: matched movies take the new mean.

    ``reference`` keeps the stored count (the legacy refresh never grew it);
    ``corrected`` stores the combined count.  Unmatched movies are unchanged
    and no row is added.
    """
    _check_mode(mode)
    changes = blended.select(
        "movie_id", F.col("new_avg_rating").alias("_new_avg"), F.col("new_count").alias("_new_count"),
        F.lit(True).alias("_matched"),
    )
    merged = catalog.join(changes, "movie_id", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    count = F.col("count")
    if mode == MODE_CORRECTED:
        count = F.when(matched, F.col("_new_count")).otherwise(F.col("count").cast(T.LongType()))
    return merged.select(
        "movie_id",
        "title",
        F.when(matched, F.col("_new_avg")).otherwise(F.col("avg_rating")).alias("avg_rating"),
        "rating_std",
        count.alias("count"),
        "release_year",
    )


def refresh_catalog(catalog: DataFrame, ratings: DataFrame, mode: str = MODE_REFERENCE) -> DataFrame:
    """Fold a batch of ratings (movie_id, title, rating) into the catalog."""
    return apply_blend(catalog, blend(batch_stats(ratings), catalog), mode)


def touched_rows(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog rows of movies that occur in the batch, whatever the title."""
    touched = ratings.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return catalog.join(touched, "movie_id", "left_semi")


fold_title = F.pandas_udf(fold_titles, T.StringType())


def unmatched_groups(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Batch groups a refresh drops: unknown ids and titles that differ.

    Only unmatched groups reach the title folding, which is the one step
    Spark has no built-in for (Unicode normalization), so the Python helper
    sees a small fraction of the rows.
    """
    cat = catalog.select("movie_id", F.col("title").alias("catalog_title"), F.lit(True).alias("_known"))
    dropped = stats.join(catalog.select("movie_id", "title"), ["movie_id", "title"], "left_anti")
    labelled = dropped.join(cat, "movie_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    same = F.when(known & F.col("catalog_title").isNotNull(), fold_title("title") == fold_title("catalog_title"))
    return labelled.select(
        "movie_id",
        "title",
        "rating_count",
        F.when(known, F.lit("title_mismatch")).otherwise(F.lit("unknown_id")).alias("reason"),
        "catalog_title",
        F.when(known, F.coalesce(same, F.lit(False))).alias("same_folded"),
    )

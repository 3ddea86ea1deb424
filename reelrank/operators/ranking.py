"""Ranking and leaderboards.

Positions are zero-based places in one total order over all eligible movies
(mean descending, NULLs last, ties by movie id).  A window with no partition
would move the whole catalog through one task, so the global numbering is
built the way a distributed sort works:

1. range-partition on the full sort key and sort within partitions (the key
   ends with the unique movie id, so even a mean shared by a third of all
   movies spreads evenly over the ranges);
2. tag rows with ``monotonically_increasing_id`` (partition index in the high
   bits, row index within the partition in the low bits) and checkpoint, so
   the tags stay fixed if a task is recomputed;
3. count rows per partition - a table with one row per partition, a size
   bound we choose - and broadcast its running totals as offsets.

Leaderboards are global top-k (``orderBy(...).limit(k)``), which Spark runs
as a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.aggregates import MODE_CORRECTED, MODE_REFERENCE, _check_mode
from reelrank.session import ensure_checkpoint_dir

DEFAULT_MIN_COUNT = 5000
DEFAULT_K = 10

BOARD_COLUMNS = ["board", "position", "movie_id", "title", "avg_rating", "release_year", "rank_diff"]

_LOW_BITS = (1 << 33) - 1


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add a zero-based position in the total order ``order``.

    ``order`` must make rows unique (end it with a key).  Work is spread over
    ``partitions`` range partitions; the only table gathered in one place has
    one row per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _range_partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rid"), 33)
    per_part = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(name, (F.col("_start") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))).cast(T.LongType()))
        .drop("_rid", "_pid", "_start")
    )


def rating_order() -> list[Column]:
    """Mean descending with NULLs last, ties by movie id ascending."""
    return [F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()]


def global_rating_rank(catalog: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every movie with a mean, numbered from 0 by mean (best first), then id."""
    rated = catalog.where(F.col("avg_rating").isNotNull()).select("movie_id", "avg_rating")
    return global_row_number(rated, rating_order(), "position", partitions).select(
        "movie_id", "avg_rating", "position"
    )


def eligible(catalog: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Movies with strictly more than ``min_count`` ratings (NULL is not)."""
    return catalog.where(F.col("count") > F.lit(min_count))


def new_positions(catalog: DataFrame, min_count: int = DEFAULT_MIN_COUNT, partitions: int | None = None) -> DataFrame:
    """Zero-based place of each eligible movie: ``movie_id, avg_rating, new_rank``."""
    pool = eligible(catalog, min_count).select("movie_id", "avg_rating")
    return global_row_number(pool, rating_order(), "new_rank", partitions)


def position_ranges(catalog: DataFrame, min_count: int = DEFAULT_MIN_COUNT, z: float = 1.96, chunk: int = 100_000) -> DataFrame:
    """The range of positions that the spread of its ratings allows each eligible movie.

    A movie's mean is known to within ``z`` standard errors.  ``best_rank`` counts the
    movies whose whole interval lies above its own, ``worst_rank`` all others but those
    whose whole interval lies below.  Movies without a mean or a deviation are left out.

    Nothing is compared pair by pair.  All interval ends stand in one sorted line, upper
    ends before equal lower ones, and both counts follow from an end's place in the line
    and the number of upper ends up to there.
    """
    pool = eligible(catalog, min_count).where("avg_rating is not null and rating_std >= 0")
    mean, error = F.col("avg_rating").cast(T.DoubleType()), F.lit(float(z)) * F.col("rating_std").cast(T.DoubleType()) / F.sqrt("count")
    bounds = [F.struct(F.round(end, 6).cast(T.DecimalType(20, 6)).alias("at"), F.lit(upper).alias("upper")) for end, upper in ((mean - error, 0), (mean + error, 1))]
    ends = pool.select("movie_id", F.explode(F.array(*bounds)).alias("_end")).select("movie_id", "_end.*")
    line = global_row_number(ends, [F.col("at").desc(), F.col("upper").desc(), F.col("movie_id").asc()], "_place")
    line = line.withColumn("_chunk", F.expr(f"_place div {int(chunk)}"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = line.groupBy("_chunk").agg(F.sum("upper").alias("_n")).select("_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    uppers = F.col("_before") + F.sum("upper").over(Window.partitionBy("_chunk").orderBy("_place"))
    counted = line.join(starts, "_chunk").withColumn("_uppers", uppers)
    ranges = counted.groupBy("movie_id").agg(
        F.max(F.when(F.col("upper") == 1, F.col("_place") + 1 - F.col("_uppers"))).cast(T.IntegerType()).alias("best_rank"),
        F.max(F.when(F.col("upper") == 0, F.col("_uppers") - 1)).cast(T.IntegerType()).alias("worst_rank"),
    )
    ranked = global_row_number(pool.select("movie_id", "avg_rating"), rating_order(), "_rank")
    return ranked.join(ranges, "movie_id").select("movie_id", F.col("_rank").cast(T.IntegerType()).alias("movie_rank"), "best_rank", "worst_rank")


def eligible_prior_ranks(catalog: DataFrame, ranks: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Eligible movies with their mean and each stored rank row (or NULL)."""
    pool = eligible(catalog, min_count).select("movie_id", "avg_rating")
    return pool.join(ranks.select("movie_id", "movie_rank"), "movie_id", "left").select(
        "movie_id", "avg_rating", "movie_rank"
    )


def rerank(
    catalog: DataFrame,
    ranks: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
    mode: str = MODE_REFERENCE,
    partitions: int | None = None,
) -> DataFrame:
    """The ranks table after re-ranking by mean.

    ``reference``: every rank row of an eligible movie takes the new position
    and ``rank_diff = old rank - new position``; rows of ineligible movies
    stay as they were; eligible movies without a row get none.
    ``corrected``: exactly one row per eligible movie, positions 0..N-1, and
    ``rank_diff`` measured from the movie's smallest old rank (NULL if none).
    """
    _check_mode(mode)
    positions = new_positions(catalog, min_count, partitions).select("movie_id", "new_rank")
    if mode == MODE_CORRECTED:
        old = ranks.groupBy("movie_id").agg(F.min("movie_rank").alias("_old"))
        return positions.join(old, "movie_id", "left").select(
            "movie_id",
            F.col("new_rank").cast(T.IntegerType()).alias("movie_rank"),
            (F.col("_old") - F.col("new_rank")).cast(T.IntegerType()).alias("rank_diff"),
        )
    flagged = ranks.join(positions, "movie_id", "left")
    hit = F.col("new_rank").isNotNull()
    return flagged.select(
        "movie_id",
        F.when(hit, F.col("new_rank").cast(T.IntegerType())).otherwise(F.col("movie_rank")).alias("movie_rank"),
        F.when(hit, (F.col("movie_rank") - F.col("new_rank")).cast(T.IntegerType()))
        .otherwise(F.col("rank_diff"))
        .alias("rank_diff"),
    ).dropDuplicates()


def ranked_movies(catalog: DataFrame, ranks: DataFrame) -> DataFrame:
    """Catalog columns attached to every rank row (an inner join on id)."""
    cat = catalog.select("movie_id", "title", "avg_rating", "release_year")
    return ranks.select("movie_id", "movie_rank", "rank_diff").join(cat, "movie_id", "inner")


def _top(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    limited = rows.orderBy(*order).limit(k)
    return limited.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def top_order() -> list[Column]:
    return [F.col("movie_rank").asc_nulls_last(), F.col("movie_id").asc(), F.col("rank_diff").asc_nulls_first()]


def riser_order() -> list[Column]:
    return [F.col("rank_diff").desc_nulls_last(), F.col("movie_id").asc(), F.col("movie_rank").asc_nulls_last()]


def faller_order() -> list[Column]:
    return [F.col("rank_diff").asc_nulls_first(), F.col("movie_id").asc(), F.col("movie_rank").asc_nulls_last()]


def top_rated(catalog: DataFrame, ranks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k best stored positions (not the k best means)."""
    return _top(ranked_movies(catalog, ranks), top_order(), k).select(
        "position", "movie_id", "title", "avg_rating", "release_year", "movie_rank"
    )


def top_risers(catalog: DataFrame, ranks: DataFrame, k: int = DEFAULT_K, known_only: bool = False) -> DataFrame:
    """The k largest rank changes; no sign filter."""
    rows = ranked_movies(catalog, ranks)
    if known_only:
        rows = rows.where(F.col("rank_diff").isNotNull())
    return _top(rows, riser_order(), k).select(
        "position", "movie_id", "title", "avg_rating", "release_year", "rank_diff"
    )


def top_fallers(catalog: DataFrame, ranks: DataFrame, k: int = DEFAULT_K, known_only: bool = False) -> DataFrame:
    """The k smallest rank changes; a stored NULL change sorts first unless
    ``known_only`` drops rows with no known movement."""
    rows = ranked_movies(catalog, ranks)
    if known_only:
        rows = rows.where(F.col("rank_diff").isNotNull())
    return _top(rows, faller_order(), k).select(
        "position", "movie_id", "title", "avg_rating", "release_year", "rank_diff"
    )


def leaderboards(catalog: DataFrame, ranks: DataFrame, k: int = DEFAULT_K, mode: str = MODE_REFERENCE) -> DataFrame:
    """The three boards as one table: ``top``, ``risers`` and ``fallers``.

    In ``corrected`` mode, rows with no known movement stay off the riser and
    faller boards.
    """
    _check_mode(mode)
    known = mode == MODE_CORRECTED
    top = top_rated(catalog, ranks, k).select(
        F.lit("top").alias("board"), "position", "movie_id", "title", "avg_rating", "release_year",
        F.lit(None).cast(T.IntegerType()).alias("rank_diff"),
    )
    risers = top_risers(catalog, ranks, k, known).select(F.lit("risers").alias("board"), *BOARD_COLUMNS[1:])
    fallers = top_fallers(catalog, ranks, k, known).select(F.lit("fallers").alias("board"), *BOARD_COLUMNS[1:])
    return top.unionByName(risers).unionByName(fallers)


def best_rank_per_movie(ranks: DataFrame) -> DataFrame:
    """Smallest non-NULL rank of each movie (NULL when it has none)."""
    return ranks.groupBy("movie_id").agg(F.min("movie_rank").alias("movie_rank"))

"""Loading and validating the catalog and rank seeds.

The catalog should hold one row per movie, but seeds arrive dirty: exact
repeats, conflicting repeats of an id, overlong titles.  ``clean_catalog``
keeps every movie whose rows agree after exact repeats collapse, and
``catalog_quarantine`` returns the rest with a reason.  Ranks must reference a
movie of the clean catalog.

Both are one hash aggregation keyed by movie id with map-side combining, so a
movie repeated millions of times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import schemas

CATALOG_COLUMNS = [f.name for f in schemas.CATALOG.fields]
RANK_COLUMNS = [f.name for f in schemas.RANKS.fields]


def _distinct_catalog_rows(raw: DataFrame) -> DataFrame:
    return raw.select(*CATALOG_COLUMNS).dropDuplicates()


def _catalog_verdicts(raw: DataFrame) -> DataFrame:
    """Per movie id: number of distinct rows and, when there is one, that row."""
    rows = _distinct_catalog_rows(raw)
    return rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.any_value(F.struct(*[c for c in CATALOG_COLUMNS if c != "movie_id"])).alias("_row"),
        F.max(F.coalesce(F.length("title"), F.lit(0))).alias("_longest"),
    )


def clean_catalog(raw: DataFrame, max_title: int = schemas.MAX_TITLE_CHARS) -> DataFrame:
    """One row per movie id whose rows agree and whose title fits.

    Exact repeats count once; an id whose remaining rows differ in any column
    is left out entirely, as is a row whose title is longer than
    ``max_title`` characters.  Surviving rows pass unchanged.
    """
    verdicts = _catalog_verdicts(raw)
    return verdicts.where((F.col("_versions") == 1) & (F.col("_longest") <= max_title)).select(
        "movie_id", "_row.*"
    )


def catalog_quarantine(raw: DataFrame, max_title: int = schemas.MAX_TITLE_CHARS) -> DataFrame:
    """Distinct catalog rows that did not pass, each with a reason."""
    rows = _distinct_catalog_rows(raw)
    versions = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_versions"))
    flagged = rows.join(versions, "movie_id")
    reason = (
        F.when(F.col("_versions") > 1, F.lit("conflicting_repeat"))
        .when(F.length("title") > max_title, F.lit("title_too_long"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_versions")


def clean_ranks(raw_ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct rank rows whose movie is in the clean catalog."""
    return (
        raw_ranks.select(*RANK_COLUMNS)
        .where(F.col("movie_id").isNotNull())
        .dropDuplicates()
        .join(catalog.select("movie_id"), "movie_id", "left_semi")
    )


def ranks_quarantine(raw_ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct rank rows that reference no movie of the clean catalog."""
    rows = raw_ranks.select(*RANK_COLUMNS).dropDuplicates()
    unknown = rows.join(catalog.select("movie_id"), "movie_id", "left_anti")
    return unknown.withColumn(
        "reason",
        F.when(F.col("movie_id").isNull(), F.lit("null_movie_id")).otherwise(F.lit("unknown_movie_id")),
    )

"""Seed bootstrap: load and validate the seeds, store the first snapshots.

Writes the clean catalog, the clean ranks, the quarantined seed rows with a
reason, and the first top-k snapshot of the best-ranked movies, all as one
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.operators import ranking
from reelrank.sources import seed_files, seeds
from reelrank.sources.store import SnapshotStore


def top_snapshot(catalog: DataFrame, ranks: DataFrame, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The k best-ranked rows with the mean widened to DECIMAL(5,2)."""
    joined = ranking.ranked_movies(catalog, ranks)
    return (
        joined.orderBy(*ranking.top_order())
        .limit(k)
        .select(
            "movie_id",
            "title",
            F.col("avg_rating").cast(T.DecimalType(5, 2)).alias("avg_rating"),
            "release_year",
            "movie_rank",
        )
    )


def run_bootstrap(
    raw_catalog: DataFrame, raw_ranks: DataFrame, store: SnapshotStore, batch_id: str = "bootstrap", k: int = 10
) -> DataFrame:
    """Validate the seeds, write the first versions and the top snapshot."""
    if store.is_committed(batch_id):
        return store.read("top_snapshot", batch_id)
    catalog = store.write("catalog", batch_id, seeds.clean_catalog(raw_catalog))
    store.write("catalog_quarantine", batch_id, seeds.catalog_quarantine(raw_catalog))
    ranks = store.write("ranks", batch_id, seeds.clean_ranks(raw_ranks, catalog))
    store.write("ranks_quarantine", batch_id, seeds.ranks_quarantine(raw_ranks, catalog))
    snapshot = store.write("top_snapshot", batch_id, top_snapshot(catalog, ranks, k))
    store.commit(batch_id)
    return snapshot


def run_seed_files_load(lines: DataFrame, store: SnapshotStore, batch_id: str = "seed-files") -> DataFrame:
    """Load the CSV exports of the catalog and the ranks into typed tables.

    Stores both tables, the records that could not be read, and the rows that the
    rules for a clean catalog and clean ranks turn away, each with a reason.
    Returns every stored catalog row with each of its rank rows.
    """
    if not store.is_committed(batch_id):
        parsed = store.write("parsed_catalog", batch_id, seed_files.parse_catalog(lines))
        parsed_ranks = store.write("parsed_ranks", batch_id, seed_files.parse_ranks(lines))
        raw = seed_files.typed_rows(parsed, schemas.CATALOG)
        raw_ranks = seed_files.typed_rows(parsed_ranks, schemas.RANKS)
        catalog = store.write("catalog", batch_id, seeds.clean_catalog(raw))
        store.write("ranks", batch_id, seeds.clean_ranks(raw_ranks, catalog))
        store.write("seed_rejects", batch_id, seed_files.rejected(parsed).unionByName(seed_files.rejected(parsed_ranks)))
        store.write("catalog_quarantine", batch_id, seeds.catalog_quarantine(raw))
        store.write("ranks_quarantine", batch_id, seeds.ranks_quarantine(raw_ranks, catalog))
        store.commit(batch_id)
    return store.read("catalog", batch_id).join(store.read("ranks", batch_id), "movie_id", "left")

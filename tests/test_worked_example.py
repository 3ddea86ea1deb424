"""A hand-built refresh in both modes (rows invented for the test)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import aggregates as A
from reelrank.operators import ranking

CATALOG = [
    (1, "Harbor Lights", "4.50", "0.50", 6000, 1994),
    (2, "Quiet, Please", "4.40", "0.60", 5001, 2001),
    (3, "Night Ferry", "4.40", "0.70", 8000, 1987),
    (4, "Paper Kites", "4.90", "0.30", 5000, 2015),
    (5, "Old Orchard", "3.00", "1.00", 10, 1972),
    (6, "Glass River", "4.45", "0.80", 7000, 2009),
    (7, "Salt Road", "2.00", "0.90", 9000, 1999),
]
RANKS = [(1, 0, 0), (2, 1, 0), (3, 2, 0), (7, 3, 0), (5, 4, 7)]
BATCH = (
    [(1, "Harbor Lights", 1.0)] * 1000
    + [(2, "Quiet, Please", 5.0)] * 1000
    + [(3, "night ferry", 0.0)] * 2
    + [(4, "Paper Kites", 5.0)]
    + [(5, "Old Orchard", 4.0), (5, "Old Orchard", 5.0), (5, "Old Orchard", 5.0)]
    + [(99, "Unlisted", 3.0)]
)


@pytest.fixture()
def tables(spark):
    catalog = spark.createDataFrame(
        [(i, t, Decimal(a), Decimal(s), c, y) for i, t, a, s, c, y in CATALOG], schemas.CATALOG
    )
    ranks = spark.createDataFrame(RANKS, schemas.RANKS)
    batch = spark.createDataFrame(BATCH, "movie_id BIGINT, title STRING, rating DOUBLE")
    return catalog, ranks, batch


def test_batch_stats(tables):
    _, _, batch = tables
    got = {(r.movie_id, r.title): (r.mean_rating, r.std_rating, r.rating_count) for r in A.batch_stats(batch).collect()}
    assert got == {
        (1, "Harbor Lights"): (1.0, 0.0, 1000),
        (2, "Quiet, Please"): (5.0, 0.0, 1000),
        (3, "night ferry"): (0.0, 0.0, 2),
        (4, "Paper Kites"): (5.0, None, 1),
        (5, "Old Orchard"): (4.67, 0.58, 3),
        (99, "Unlisted"): (3.0, None, 1),
    }


EXPECTED = {
    "reference": {
        "catalog": {1: ("4.00", 6000), 2: ("4.50", 5001), 3: ("4.40", 8000), 4: ("4.90", 5000), 5: ("3.39", 10),
                    6: ("4.45", 7000), 7: ("2.00", 9000)},
        "ranks": {(1, 3, -3), (2, 0, 1), (3, 2, 0), (5, 4, 7), (7, 4, -1)},
        "boards": {"top": [2, 3, 1, 5, 7], "risers": [5, 2, 3, 7, 1], "fallers": [1, 7, 3, 2, 5]},
    },
    "corrected": {
        "catalog": {1: ("4.00", 7000), 2: ("4.50", 6001), 3: ("4.40", 8000), 4: ("4.90", 5001), 5: ("3.39", 13),
                    6: ("4.45", 7000), 7: ("2.00", 9000)},
        "ranks": {(1, 4, -4), (2, 1, 0), (3, 3, -1), (4, 0, None), (6, 2, None), (7, 5, -2)},
        "boards": {"top": [4, 2, 6, 3, 1, 7], "risers": [2, 3, 7, 1], "fallers": [1, 7, 3, 2]},
    },
}


@pytest.mark.parametrize("mode", ["reference", "corrected"])
def test_refresh_rerank_and_boards(tables, mode):
    catalog, ranks, batch = tables
    refreshed = A.refresh_catalog(catalog, batch, mode)
    want = EXPECTED[mode]
    got = {r.movie_id: (str(r.avg_rating), r["count"]) for r in refreshed.collect()}
    assert got == want["catalog"]
    assert {r.rating_std for r in refreshed.where(F.col("movie_id") == 5).collect()} == {Decimal("1.00")}
    new_ranks = ranking.rerank(refreshed, ranks, mode=mode)
    assert {tuple(r) for r in new_ranks.collect()} == want["ranks"]
    boards = ranking.leaderboards(refreshed, new_ranks, mode=mode).collect()
    for board, ids in want["boards"].items():
        rows = sorted((r.position, r.movie_id) for r in boards if r.board == board)
        assert [m for _, m in rows] == ids
        assert [p for p, _ in rows] == list(range(1, len(ids) + 1))


def test_empty_batch_changes_no_mean_but_reranks(tables, spark):
    catalog, ranks, _ = tables
    empty = spark.createDataFrame([], "movie_id BIGINT, title STRING, rating DOUBLE")
    refreshed = A.refresh_catalog(catalog, empty)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, catalog.collect()))
    new_ranks = {tuple(r) for r in ranking.rerank(refreshed, ranks).collect()}
    assert new_ranks == {(1, 0, 0), (2, 2, -1), (3, 3, -1), (7, 4, -1), (5, 4, 7)}


def test_all_null_group_changes_nothing(tables, spark):
    catalog, _, _ = tables
    nulls = spark.createDataFrame([(1, "Harbor Lights", None)], "movie_id BIGINT, title STRING, rating DOUBLE")
    refreshed = A.refresh_catalog(catalog, nulls, "corrected")
    assert sorted(map(tuple, refreshed.collect())) == sorted(
        (r[0], r[1], r[2], r[3], r[4], r[5]) for r in catalog.collect()
    )

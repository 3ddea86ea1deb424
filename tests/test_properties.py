"""Properties checked against brute force on rows built by the tests."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import ranking, sampling, sketches


def _skewed_ids(n: int, seed: int = 7) -> list[int]:
    rng = random.Random(seed)
    ids = []
    for i in range(n):
        r = rng.random()
        if r < 0.33:
            ids.append(104)  # a third of all records on one movie
        elif r < 0.36:
            ids.append(101)
        elif r < 0.372:
            ids.append(102)
        elif r < 0.3772:
            ids.append(103)
        else:
            ids.append(1000 + rng.randrange(20000))
    return ids


def test_heavy_hitters_meet_their_error_bounds(spark):
    ids = _skewed_ids(60000)
    df = spark.createDataFrame([(i,) for i in ids], "movie_id BIGINT").repartition(7)
    got = {r.movie_id: r.est_records for r in sketches.heavy_hitters(df, share=0.01).collect()}
    true = Counter(ids)
    n = len(ids)
    for movie, c in true.items():
        if c >= 0.01 * n:
            assert movie in got
        if c < 0.005 * n:
            assert movie not in got
    for movie, est in got.items():
        assert true[movie] <= est <= true[movie] + 0.001 * n


def test_approx_distinct_within_five_percent(spark):
    rng = random.Random(3)
    rows = [(f"f{g}", rng.randrange(g * 500 + 1)) for g in range(6) for _ in range(4000)]
    df = spark.createDataFrame(rows, "dump_file STRING, movie_id BIGINT")
    got = {r.dump_file: r.n for r in sketches.approx_distinct_per_group(df, "dump_file", "movie_id", 0.01, "n").collect()}
    for g in range(6):
        exact = len({m for f, m in rows if f == f"f{g}"})
        assert abs(got[f"f{g}"] - exact) <= 0.05 * exact


def test_global_row_number_is_a_permutation_under_a_hot_tie(spark):
    rng = random.Random(11)
    rows = [(i, Decimal("3.50") if rng.random() < 0.34 else Decimal(rng.randrange(0, 501)) / 100) for i in range(5000)]
    rows.append((5000, None))
    df = spark.createDataFrame(rows, "movie_id BIGINT, avg_rating DECIMAL(3,2)")
    got = ranking.global_row_number(df, ranking.rating_order(), "pos", partitions=6).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r.pos, r.movie_id) for r in got) == [(p, r[0]) for p, r in enumerate(expected)]


def _sample_catalog(spark):
    rows = [(i, f"Movie {i}", Decimal("2.50") + Decimal(i % 5) / 2, Decimal("0.80"), 100, 2000) for i in range(40)]
    rows.append((99, "No deviation", Decimal("3.00"), None, 1, 2000))
    return spark.createDataFrame(rows, schemas.CATALOG)


def test_profile_sample_is_partitioning_invariant_and_whole_stars(spark):
    catalog = _sample_catalog(spark)
    a = {tuple(r) for r in sampling.profile_sample(spark, catalog, n=3000, seed=5).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in sampling.profile_sample(spark, catalog.repartition(5), n=3000, seed=5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) == 3000
    assert {r[3] for r in a} <= {0.0, 1.0, 2.0, 3.0, 4.0, 5.0}
    assert 99 not in {r[1] for r in a}


def test_profile_sample_picks_pass_chi_square(spark):
    catalog = _sample_catalog(spark)
    picks = Counter(r.movie_id for r in sampling.profile_sample(spark, catalog, n=8000, seed=9).collect())
    expected = 8000 / 40
    chi2 = sum((picks.get(i, 0) - expected) ** 2 / expected for i in range(40))
    assert chi2 < 72.0  # chi-square critical value, 39 degrees of freedom, level 0.001


def test_profile_sample_rating_distribution(spark):
    import math

    catalog = _sample_catalog(spark)
    rows = sampling.profile_sample(spark, catalog, n=8000, seed=13).collect()

    def cdf(x, mu, sd):
        return 0.5 * (1 + math.erf((x - mu) / (sd * math.sqrt(2))))

    probs = Counter()
    means = [float(Decimal("2.50") + Decimal(i % 5) / 2) for i in range(40)]
    for mu in means:
        edges = [cdf(k, mu, 0.8) for k in range(6)]
        probs[0] += edges[0] / 40
        for k in range(1, 5):
            probs[k] += (edges[k] - edges[k - 1]) / 40
        probs[5] += (1 - edges[4]) / 40
    seen = Counter(int(r.rating) for r in rows)
    chi2 = sum((seen[k] - 8000 * p) ** 2 / (8000 * p) for k, p in probs.items() if 8000 * p > 5)
    assert chi2 < 20.5  # 5 degrees of freedom, level 0.001


def test_rating_messages_are_json(spark):
    import json

    catalog = _sample_catalog(spark)
    msgs = sampling.rating_messages(spark, catalog, n=50, seed=1).collect()
    bodies = [json.loads(m.value) for m in msgs]
    assert sorted(m.msg_seq for m in msgs) == list(range(50))
    assert all(set(b) == {"rating", "old_rating", "movie_id", "title"} for b in bodies)
    assert all(b["rating"] in (0.0, 1.0, 2.0, 3.0, 4.0, 5.0) for b in bodies)

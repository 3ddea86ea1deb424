"""Runs that follow, repeat, interrupt or meet one another."""

from __future__ import annotations

import threading
from collections import Counter
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F
from reelrank.operators import aggregates as A
from reelrank.sources import dumps, topic
from reelrank.sources.store import SnapshotStore, StoreBusyError

CATALOG = "movie_id long, title string, avg_rating decimal(3,2), rating_std decimal(3,2), count int, release_year int"


@pytest.fixture()
def small(spark):
    """Made-up catalog of two movies, no ranks, and dump files of 2,000 equal ratings of the second."""
    catalog = spark.createDataFrame([(1, "A", Decimal(3), Decimal(1), 6000, 2000), (2, "B", Decimal(2), Decimal(1), 6000, 2000)], CATALOG)
    ranks = spark.createDataFrame([], "movie_id long, movie_rank int, rank_diff int")

    def lines(*hours, rating="5.0"):
        rows = [(f"ratings_dump_2026060{h}120000.csv", i, f'2,"B",{rating},3.0') for h in hours for i in range(1, 6001)]
        return spark.createDataFrame(rows, "dump_file string, line_no int, line string")

    return catalog, ranks, lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _movements(boards):
    return {r.movie_id: r.rank_diff for r in boards.where("board = 'risers'").collect()}


def test_a_run_whose_lease_ran_out_cannot_commit_over_another(spark, scratch):
    old, new = SnapshotStore(spark, scratch), SnapshotStore(spark, scratch)
    with old.lease(seconds=0):
        with new.lease():
            new.write("t", "new", spark.range(1))
            new.commit("new")
        old.write("t", "old", spark.range(2))
        with pytest.raises(StoreBusyError):
            old.commit("old")
    assert SnapshotStore(spark, scratch).latest("t").count() == 1
    assert not new.is_committed("old")


def test_growing_tables_keep_few_parts_and_every_row(spark, scratch):
    store = SnapshotStore(spark, scratch)
    for i in range(40):
        store.append("t", f"b{i}", spark.range(i, i + 1, numPartitions=1))
        if i != 20:  # a run that stopped before its commit
            store.commit(f"b{i}")
    assert _rows(SnapshotStore(spark, scratch).appended("t")) == sorted(((i,) for i in range(40) if i != 20), key=str)
    assert len(store.newest()[1]["parts"]["t"]) < 16
    assert store.newest()[0] == 39


# Plain versions of the jobs that apply many batches -------------------------


def _half_away(x: Decimal) -> Decimal:
    cents = (abs(x) * 100 + Decimal("0.5")).to_integral_value(ROUND_FLOOR) / 100
    return -cents if x < 0 else cents


def _apply(state: dict, batch: list) -> None:
    """Fold the ratings of one batch into ``{movie: [title, mean, count]}``."""
    groups: dict = {}
    for r in batch:
        groups.setdefault((r.movie_id, r.title), []).append(Decimal(str(r.rating)))
    for (movie, title), ratings in groups.items():
        if movie in state and state[movie][0] == title:
            _, mean, count = state[movie]
            b, m = _half_away(sum(ratings) / len(ratings)), len(ratings)
            a, n = (0, 0) if mean is None or count is None else (mean, count)
            new = _half_away((a * n + b * m) / (n + m))
            if abs(new) < 10:
                state[movie][1:] = [new, n + m]


def _state(catalog) -> dict:
    return {r.movie_id: [r.title, r.avg_rating, r["count"]] for r in catalog.collect()}


def _plain_history(catalog, ranks, files: dict, ratings: list) -> dict:
    """``{(refresh, movie): (rank, change)}``, one refresh after another."""
    state, out = _state(catalog), {}
    old = {r.movie_id: r.m for r in ranks.groupBy("movie_id").agg(F.min("movie_rank").alias("m")).collect()}
    for time in sorted(set(files.values())):
        _apply(state, [r for r in ratings if files[r.dump_file] == time])
        pool = sorted((-mean if mean is not None else 99, i) for i, (_, mean, n) in state.items() if n is not None and n > 5000)
        new = {i: place for place, (_, i) in enumerate(pool)}
        out |= {(time, i): (place, None if old.get(i) is None else old[i] - place) for i, place in new.items()}
        old = new
    return out


def test_published_messages_take_the_next_offsets_once(spark, scratch):
    log = SnapshotStore(spark, scratch)
    first = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "n int, value string")
    for batch, values in (("a", first), ("a", first), ("b", first.limit(0)), ("c", first.where("n < 5"))):
        topic.publish(values, ["n"], log, batch, partitions=3)
    records = log.appended("records").collect()
    assert Counter(r.value for r in records) == Counter([f"v{i}" for i in range(20)] + [f"v{i}" for i in range(5)])
    for p in range(3):
        offsets = sorted(r.msg_offset for r in records if r.topic_partition == p)
        assert offsets == list(range(len(offsets)))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_drift_is_found_without_a_broadcast(small):
    catalog, _, lines = small
    drift = A.rounding_drift(dumps.scan(lines(1)), catalog, catalog)
    assert "Broadcast" not in _plan(drift)
    assert _rows(drift) == [(2, 6000, Decimal("2.00"), Decimal("3.50"), Decimal("-1.50"))]

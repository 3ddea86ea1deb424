"""New movies, drift of rounded means, seed exports and rebuilt databases against plain versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from reelrank import jobs, schemas
from reelrank.plans import backup
from reelrank.operators import aggregates as A
from reelrank.operators import ranking
from reelrank.sources import dumps, seed_files, seeds, tables
from reelrank.sources.store import SnapshotStore


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_drift_equals_plain_arithmetic(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.movie_id: r for r in jobs.rounding_drift(spark, d).collect()}
    refreshed = {r.movie_id: r.avg_rating for r in jobs.sequential_dump_refresh(spark, d).collect()}
    batch = defaultdict(list)
    for r in dumps.scan(tables.raw_dump_lines(spark, d)).collect():
        batch[r.movie_id, r.title].append(Decimal(str(r.rating)))
    want = {}
    for r in jobs.clean_catalog(spark, d).collect():
        new = batch.get((r.movie_id, r.title), []) if r.title is not None else []
        n = 0 if r.avg_rating is None or r["count"] is None else r["count"]
        if new:
            exact = ((n * (r.avg_rating or 0) + sum(new)) / (n + len(new))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if exact != refreshed[r.movie_id]:
                want[r.movie_id] = (r.movie_id, len(new), refreshed[r.movie_id], exact, refreshed[r.movie_id] - exact)
    assert want and {m: tuple(r) for m, r in got.items()} == want


def test_exported_seed_files_read_back_as_the_same_tables(spark, data_root, scratch):
    raw = tables.raw_catalog(spark, f"{data_root}/odd")
    # Titles made up around the rules for quotes.
    odd = [(10**9 + i, t, None, None, None, None) for i, t in enumerate(['"', '""', 'a",b', "NULL", '"NULL"', "", "\\", ',"', " é "])]
    catalog = seeds.clean_catalog(raw).union(spark.createDataFrame([*odd, (10**10, None, Decimal("3.5"), Decimal(0), 7, 1999)], schemas.CATALOG))
    ranks = jobs.clean_ranks(spark, f"{data_root}/odd")
    records = backup.run_seed_export(catalog, ranks, SnapshotStore(spark, scratch))
    for table, name, schema in ((catalog, "movie_catalog.csv", schemas.CATALOG), (ranks, "movie_ranks.csv", schemas.RANKS)):
        with open(f"{scratch}/seeds/export/{name}", encoding="utf-8", newline="") as f:
            written = f.read().removesuffix("\n").split("\n")
        assert written[0] == ",".join(schema.names)
        assert sorted(written) == sorted(r.line for r in records.where(records.seed_file == name).collect())
        lines = spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(written)], schemas.SEED_LINES)
        parsed = seed_files.parse_records(lines, name, schema)
        assert parsed.where("reason is not null").isEmpty()
        assert _rows(seed_files.typed_rows(parsed, schema)) == _rows(table)


def test_rebuild_folds_the_topic_into_the_seeds(spark, data_root, scratch):
    seed_lines, topic = tables.raw_seed_lines(spark, f"{data_root}/odd"), tables.raw_topic(spark, f"{data_root}/odd")
    store = SnapshotStore(spark, f"{scratch}/full")
    got = backup.run_rebuild(seed_lines, topic, store)
    seeded = SnapshotStore(spark, f"{scratch}/full/seed_files")
    ratings = jobs.decoded_messages(spark, f"{data_root}/odd")
    catalog = A.refresh_catalog(seeded.latest("catalog"), ratings, A.MODE_CORRECTED)
    ranks = ranking.rerank(catalog, seeded.latest("ranks"), mode=A.MODE_CORRECTED)
    assert _rows(got) == _rows(catalog.join(ranks, "movie_id", "left"))
    assert _rows(store.latest("message_rejects").drop("reason")) == _rows(jobs.reject_messages(spark, f"{data_root}/odd").drop("reason"))
    assert _rows(backup.run_rebuild(seed_lines, topic, SnapshotStore(spark, f"{scratch}/again"))) == _rows(got)
    # Without ratings the seeds stay as they are.
    empty = backup.run_rebuild(seed_lines, topic.limit(0), SnapshotStore(spark, f"{scratch}/empty"))
    assert _rows(empty.select(*schemas.CATALOG.names)) == _rows(seeded.latest("catalog"))

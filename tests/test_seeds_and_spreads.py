"""Seed files, merged deviations, unpaired ratings and very large ratings against plain versions."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelrank import jobs, schemas
from reelrank.operators import aggregates as A
from reelrank.operators import enrich
from reelrank.plans import bootstrap
from reelrank.sources import dumps, seed_files, seeds, tables, topic
from reelrank.sources.store import SnapshotStore


def _fields(line: str) -> list[tuple[str, bool]] | None:
    """Fields of a seed record with whether each was quoted, read one character at a time."""
    out, i = [], 0
    while True:
        text = ""
        if line[i : i + 1] == '"':
            i += 1
            while True:
                if i >= len(line):
                    return None
                if line[i : i + 2] == '""':
                    text, i = text + '"', i + 2
                elif line[i] == '"' and (i + 1 == len(line) or line[i + 1] == ","):
                    i += 1
                    break
                else:
                    text, i = text + line[i], i + 1
            out.append((text, True))
        else:
            end = line.find(",", i)
            end = len(line) if end < 0 else end
            out.append((line[i:end], False))
            i = end
        if i == len(line):
            return out
        i += 1


def _record(line: str, kinds: str) -> tuple | None:
    """Typed values of a record, or None; ``kinds`` has i (INT), l (BIGINT), d (DECIMAL(3,2)) or s for each column."""
    fields = _fields(line)
    if fields is None or len(fields) != len(kinds):
        return None
    values = []
    for (text, quoted), kind in zip(fields, kinds):
        if text == "NULL" and not quoted:
            values.append(None)
        elif kind == "s":
            values.append(text)
        elif kind == "d" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            x = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(x) >= 10:
                return None
            values.append(x)
        elif kind in "il" and re.fullmatch(r"-?[0-9]+(\.0+)?", text):
            x = int(text.split(".")[0])
            if not -(2 ** (63 if kind == "l" else 31)) <= x < 2 ** (63 if kind == "l" else 31):
                return None
            values.append(x)
        else:
            return None
    return None if values[0] is None else tuple(values)


def _same_records(lines, schema, file_name, kinds):
    parsed = seed_files.parse_records(lines, file_name, schema).collect()
    assert parsed
    for r in parsed:
        want = _record(r.line, kinds)
        assert (None if r.reason else tuple(r)[4:]) == want, r


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_seed_records_equal_plain_parsing(spark, data_root, dataset):
    lines = tables.raw_seed_lines(spark, f"{data_root}/{dataset}")
    _same_records(lines, schemas.CATALOG, seed_files.CATALOG_FILE, "lsddii")
    _same_records(lines, schemas.RANKS, seed_files.RANKS_FILE, "lii")


def test_odd_seed_records(spark):
    # Made-up records around every rule of the dialect.
    rng = random.Random(2)
    pieces = ['"', '""', ",", "a", "NULL", "\\", "\n", "1", " ", "é", '",']
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(1500)] + ["x" * 50_000 + '"', '"' + 'y""' * 3000 + '"']
    records = [f"7,{t},1.005,0.994999999999999999999999999999,5.0,1999" for t in texts]
    records += ["", ",", ",,,,,", '"', '"7","t","9.995","-0.005","5","6"', "7,t,9.9949,1e3,5,6", "99999999999999999999,t,1,1,1,1", "NULL,t,1,1,1,1", '7,"NULL",NULL,NULL,2147483648,1', "7,t,1,1,1.5,1", "7,t,+1,1,1,1"]
    lines = spark.createDataFrame([("x/movie_catalog.csv", i + 2, t) for i, t in enumerate(records)], schemas.SEED_LINES)
    _same_records(lines, schemas.CATALOG, seed_files.CATALOG_FILE, "lsddii")


def test_seed_files_load_stores_every_record_somewhere(spark, data_root, scratch):
    lines = tables.raw_seed_lines(spark, f"{data_root}/odd")
    store = SnapshotStore(spark, scratch)
    got = bootstrap.run_seed_files_load(lines, store)
    catalog, ranks, rejects = store.latest("catalog"), store.latest("ranks"), store.latest("seed_rejects")
    assert got.count() == catalog.join(ranks, "movie_id", "left").count()
    assert got.select("movie_id").distinct().count() == catalog.count()
    assert rejects.where("reason is null or line is null").isEmpty() and rejects.count() > 0
    raw = seed_files.typed_rows(seed_files.parse_catalog(lines), schemas.CATALOG).distinct()
    assert raw.count() == catalog.count() + store.latest("catalog_quarantine").count()
    assert sorted(map(tuple, catalog.collect()), key=str) == sorted(map(tuple, seeds.clean_catalog(raw).collect()), key=str)


def test_merged_deviations_equal_those_of_all_ratings(spark):
    # Stored figures made up so that half the ratings lie one distance above the mean and half below.
    rng = random.Random(4)
    catalog, batch, want = [], [], {}
    for i in range(200):
        n, mean, std = rng.choice([2, 10, 400]), Decimal(rng.randint(100, 400)) / 100, Decimal(rng.randint(0, 150)) / 100
        away = float(std) * ((n - 1) / n) ** 0.5
        earlier = [float(mean) + away, float(mean) - away] * (n // 2)
        if i % 10 == 0:
            n, std, earlier = 1, None, [float(mean)]
        elif i % 10 == 1:
            mean, earlier = None, []
        elif i % 10 == 2:
            n, earlier = 0, []
        new = [float(rng.randint(-1, 7)) for _ in range(rng.choice([1, 2, 30]))]
        catalog.append((i, "t", mean, std, n, 2000))
        batch += [(i, "t", x) for x in new]
        want[i] = statistics.stdev(earlier + new) if len(earlier + new) > 1 else None
    catalog = spark.createDataFrame([*catalog, (999, "t", None, Decimal(1), 5, 2000)], schemas.CATALOG)
    ratings = spark.createDataFrame([*batch, (999, "T", 1.0)], "movie_id long, title string, rating double")
    merged = A.merged_deviations(A.rating_stats(ratings, unrounded=True), catalog)
    got = {r.movie_id: r.new_rating_std for r in merged.collect()}
    assert got.keys() == want.keys()
    assert all(x is None if want[i] is None else x == pytest.approx(want[i], abs=1e-9) for i, x in got.items())
    stored = {r.movie_id: r.rating_std for r in A.apply_deviations(catalog, merged).collect()}
    assert stored[999] == 1 and all(abs(float(stored[i]) - x) < 0.0051 for i, x in got.items() if x is not None)


def test_unpaired_ratings_equal_plain_matching(spark, data_root):
    d = f"{data_root}/odd"
    sent = Counter((r.movie_id, r.title, r.rating, r.old_rating) for r in topic.decoded_ratings(tables.raw_topic(spark, d)).collect())
    landed = Counter((r.movie_id, r.title, r.rating, r.rating_old) for r in dumps.scan(tables.raw_dump_lines(spark, d)).collect())
    want: dict = {}
    for side, (own, other) in enumerate(((sent, landed), (landed, sent))):
        for rating, n in own.items():
            row = want.setdefault(rating[0], [0, 0, 0, 0])
            row[side] += n
            row[2 + side] += max(n - other[rating], 0)
    got = {r.movie_id: list(r)[1:] for r in jobs.landing_reconciliation(spark, d).collect()}
    assert got == {m: x for m, x in want.items() if x[2] or x[3]}

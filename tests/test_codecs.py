"""Codecs on edge inputs, and round trips through Spark's own readers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelrank.functions import codecs


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, value STRING")
    return {r["id"]: r for r in codecs.decode_records(df).collect()}


def test_decode_accepts_lenient_numbers_and_extra_fields(spark):
    rows = _decode(
        spark,
        [
            '{"movie_id":1,"title":"A","rating":4.0,"old_rating":3.5}',
            '{"movie_id":1,"title":"A","rating":4.0,"old_rating":3.5,"client":"web","schema":2}',
            '{"movie_id":"2","title":"B","rating":"3.0","old_rating":3.5}',
            '{"rating": 5.0, "old_rating": 3.7, "movie_id": 17.0, "title": "C"}',
            '{"title": "  Ünïcode \\"q\\" ", "old_rating": -1, "rating": 7, "movie_id": -3}',
        ],
    )
    assert [(r.movie_id, r.title, r.rating, r.old_rating, r.reason) for r in rows.values()] == [
        (1, "A", 4.0, 3.5, None),
        (1, "A", 4.0, 3.5, None),
        (2, "B", 3.0, 3.5, None),
        (17, "C", 5.0, 3.7, None),
        (-3, '  Ünïcode "q" ', 7.0, -1.0, None),
    ]


def test_decode_rejects_keep_a_reason(spark):
    values = [
        '{"movie_name":"X","review_score":4.5}',
        "rating=5;movie=1",
        '{"rating": 3.0',
        "",
        "null",
        None,
        '{"rating": NaN, "old_rating": 3.5, "movie_id": 1, "title": "A"}',
        '{"rating": null, "old_rating": 3.5, "movie_id": 1, "title": "A"}',
        '{"old_rating": 3.5, "movie_id": 1, "title": "A"}',
        '{"rating": 3.0, "old_rating": 3.5, "movie_id": 1.5, "title": "A"}',
        '{"rating": 3.0, "old_rating": 3.5, "movie_id": 99999999999999999999, "title": "A"}',
        '{"rating": 3.0, "old_rating": 3.5, "movie_id": 1, "title": 5}',
        '{"rating": "NaN", "old_rating": 3.5, "movie_id": 1, "title": "A"}',
        '{"rating": "3.0", "old_rating": 3.5, "movie_id": "1.0", "title": "A"}',
    ]
    rows = _decode(spark, values)
    reasons = [rows[i].reason for i in range(len(values))]
    assert all(r is not None for r in reasons)
    assert reasons[0] == "demo_message"
    assert reasons[5] == "tombstone"
    assert reasons[8] == "missing_field"


def test_dump_line_rule(spark):
    lines = {
        '15611908,"The "Mirror" Affair",5.0,2.71': (15611908, 'The "Mirror" Affair', 5.0, 2.71),
        '7,"Quiet, Please",4.0,3.87': (7, "Quiet, Please", 4.0, 3.87),
        '-5,"",-1,0.50': (-5, "", -1.0, 0.5),
        '17149367,"Glass Kites"': None,
        '13528944,"Tender Frontier: Redux",5': None,
        '1,",3.0,2.0': None,
        '99999999999999999999,"a",1,2': None,
        '1,"x",1.,2': None,
        '1,x,1,2': None,
        "117274": None,
    }
    df = spark.createDataFrame([(k,) for k in lines], "line STRING")
    got = {
        r.line: (r.p.movie_id, r.p.title, r.p.rating, r.p.rating_old) if r.p.valid else None
        for r in df.select("line", codecs.parse_dump_line(F.col("line")).alias("p")).collect()
    }
    assert got == lines


def test_dump_lines_round_trip_through_csv_reader(spark, scratch):
    titles = ['A "B", C', "plain", 'He said ""hi""', "comma, only", "Ünïcode – dash"]
    src = spark.createDataFrame(
        [(i + 1, t, float(i) + 0.5, 3.87) for i, t in enumerate(titles)],
        "movie_id BIGINT, title STRING, rating DOUBLE, old_rating DOUBLE",
    )
    lines = src.select(codecs.encode_dump_line(F.col("movie_id"), F.col("title"), F.col("rating"), F.col("old_rating")).alias("value"))
    lines.write.text(f"{scratch}/dump")
    from reelrank.sources.dumps import read_dump_csv

    back = read_dump_csv(spark, f"{scratch}/dump")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_json_encoding_round_trips_exactly(spark):
    src = spark.createDataFrame(
        [(1, 'A "quoted" \\ title', 3.5, 3.87), (2, "日本語", 4.0, 2.0), (3, "x", -1.0, 4.25)],
        "movie_id BIGINT, title STRING, rating DOUBLE, old_rating DOUBLE",
    )
    values = [r.value for r in src.select(codecs.encode_rating_json(*[F.col(c) for c in src.columns]).alias("value")).collect()]
    parsed = [json.loads(v) for v in values]
    assert [(p["movie_id"], p["title"], p["rating"], p["old_rating"]) for p in parsed] == [tuple(r) for r in src.collect()]
    assert '"rating":3.5' in values[0]


def test_number_format_is_shortest_and_plain(spark):
    xs = [4.0, 3.87, -1.0, 1e7, 1.5e-5, 1e22, -2.5e-7, 12345678.0]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    out = [r[0] for r in df.select(codecs.format_double(F.col("x"))).collect()]
    assert out == ["4.0", "3.87", "-1.0", "10000000.0", "0.000015", "10000000000000000000000.0", "-0.00000025", "12345678.0"]
    assert all(float(s) == x for s, x in zip(out, xs))


def test_quantize_scores(spark):
    xs = [-1.0, 0.0, 0.01, 4.01, 7.0, None, float("nan"), 3.0]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    out = [r[0] for r in df.select(codecs.quantize_score(F.col("x"))).collect()]
    assert out == [0.0, 0.0, 1.0, 5.0, 5.0, None, None, 3.0]


def test_label_time(spark):
    df = spark.createDataFrame(
        [("landing/x/ratings_dump_20260602110600.csv",), ("bad_20261302110600.csv",), ("none.csv",)], "p STRING"
    )
    out = [r[0] for r in df.select(codecs.label_time(F.col("p"))).collect()]
    assert out[0].strftime("%Y%m%d%H%M%S") == "20260602110600"
    assert out[1:] == [None, None]


def test_text_after_the_object_is_rejected(spark):
    # Message bodies made up for this test.
    good = '{"rating": 4.0, "old_rating": 3.87, "movie_id": 104, "title": "A"}'
    rows = [(good,), (good + " xyz",), (good + good,), (good + ",7",), ("null",)]
    out = codecs.decode_records(spark.createDataFrame(rows, "value string")).select("value", "reason").collect()
    assert {r.value: r.reason for r in out} == {
        good: None, good + " xyz": "not_json", good + good: "not_json", good + ",7": "not_json", "null": "not_object"
    }


def test_null_title_keeps_its_field(spark):
    row = spark.range(1).select(codecs.encode_rating_json(F.lit(1), F.lit(None).cast("string"), F.lit(4.0), F.lit(3.5)).alias("v")).first()
    assert '"title":null' in row.v


def test_file_label_is_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        label = codecs.label_time(F.lit("x/ratings_dump_20260601120000.csv"))
        assert spark.range(1).select(F.unix_timestamp(label)).first()[0] == 1780315200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

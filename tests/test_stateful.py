"""Replays, restarts and micro-batch splits leave the same state."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.operators import aggregates as A
from reelrank.operators import sketches
from reelrank.plans import landing
from reelrank.sources import seeds, tables, topic
from reelrank.streaming import jobs as S
from tests import compare


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_totals_ignore_micro_batch_split_and_restarts(spark, data_root, scratch):
    d = f"{data_root}/odd"
    raw = tables.raw_topic(spark, d)
    raw.repartition(5).write.parquet(f"{scratch}/capture")
    out, ckpt = f"{scratch}/totals", f"{scratch}/ckpt"
    stream = S.capture_stream(spark, f"{scratch}/capture/", max_files_per_trigger=1)
    S.run_rating_totals(stream, out, ckpt)
    S.run_rating_totals(S.capture_stream(spark, f"{scratch}/capture/", max_files_per_trigger=2), out, ckpt)
    got = S.read_rating_totals(spark, out)
    decoded = topic.decoded_ratings(raw)
    want = decoded.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rating_count"),
        F.sum(F.col("rating").cast("decimal(38,12)")).cast("double").alias("rating_sum"),
    )
    want = want.select("movie_id", "rating_count", "rating_sum", (F.col("rating_sum") / F.col("rating_count")).alias("m"))
    assert not compare.diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_topic_capture_lands_each_record_once_across_restarts(spark, data_root, scratch):
    d = f"{data_root}/odd"
    raw = tables.raw_topic(spark, d)
    raw.repartition(4).write.parquet(f"{scratch}/capture")
    for n in (1, 3):
        S.land_topic(S.capture_stream(spark, f"{scratch}/capture/", max_files_per_trigger=n), f"{scratch}/out",
                     f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    assert _rows(got) == _rows(topic.distinct_records(raw))


def test_land_dump_files_bounds_and_coverage(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    encoded = jobs.encode_dump_lines(spark, d)
    cut = landing.cut_into_files(encoded, size=300)
    landing.write_dump_files(cut, f"{scratch}/files")
    sizes = {r.file_seq: r.n for r in cut.groupBy("file_seq").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = encoded.count()
    assert sum(sizes.values()) == total
    assert all(v == 300 for k, v in sizes.items() if k < max(sizes)) and 0 < sizes[max(sizes)] <= 300
    written = spark.read.text(f"{scratch}/files/*/*.csv")
    assert written.count() == total
    names = spark.read.text(f"{scratch}/files").select(F.input_file_name().alias("f")).distinct().collect()
    assert all("ratings_dump_" in r.f and r.f.endswith(".csv") for r in names)


def test_seed_quarantine_explains_every_dropped_row(spark, data_root):
    d = f"{data_root}/odd"
    raw = tables.raw_catalog(spark, d)
    clean = seeds.clean_catalog(raw)
    quarantined = seeds.catalog_quarantine(raw).select("movie_id").distinct()
    all_ids = raw.select("movie_id").distinct()
    assert all_ids.subtract(clean.select("movie_id")).subtract(quarantined).count() == 0
    assert clean.join(quarantined, "movie_id").count() == 0


def test_huge_rating_does_not_end_the_job(spark):
    rows = spark.createDataFrame([(1, "A", 1e30), (1, "A", 1.0), (2, "B", 4.0)], "movie_id long, title string, rating double")
    out = {r.movie_id: r.mean_rating for r in A.rating_stats(rows).collect()}
    assert out == {1: 5e29, 2: 4.0}


def test_small_share_finds_all_equally_rated_movies(spark):
    keys = spark.range(40_000).select((F.col("id") % 2000).alias("movie_id"))
    assert sketches.heavy_hitters(keys, share=0.0004).count() == 2000


def _counted(spark, column):
    """The column unchanged, and a counter of how often a value of it was worked out."""
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value

    return F.udf(look, "string").asNondeterministic()(column), seen


def test_landing_works_out_each_line_once(spark):
    line, seen = _counted(spark, F.concat(F.lit("line "), F.col("id").cast("string")))
    lines = spark.range(1000).select(F.lit(0).alias("topic_partition"), F.col("id").alias("msg_offset"), line.alias("line"))
    assert landing.cut_into_files(lines, size=300).where("line_no = 1").count() == 4
    assert seen.value == 1000


def test_streamed_dumps_read_each_batch_once(spark, data_root, scratch):
    raw = tables.raw_topic(spark, f"{data_root}/sf0.001").limit(500)
    raw.write.parquet(f"{scratch}/capture")
    value, seen = _counted(spark, F.col("value"))
    stream = S.capture_stream(spark, f"{scratch}/capture/").withColumn("value", value)
    S.run_topic_to_dumps(stream, f"{scratch}/dumps", f"{scratch}/quarantine", f"{scratch}/ckpt")
    assert seen.value == 500
    landed, rejected = S.read_landed_dumps(spark, f"{scratch}/dumps").count(), spark.read.parquet(f"{scratch}/quarantine")
    assert landed + rejected.count() == topic.distinct_records(raw).count()
    assert rejected.where("value is null").count() == topic.rejected_records(raw).where("value is null").count()

"""The stages one after another on a small set of documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_run(spark, data_root):
    mixed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert mixed.columns == [*given.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < given.count()
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()


def _prose(seed: int) -> str:
    """Sentences made up of invented words, long enough for the quality rules."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3)))
    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(15))


GOOD = [_prose(i) for i in range(3)]


def test_rows_without_an_id_or_with_a_common_one_are_judged_alone(spark, scratch):
    benchmark = " ".join(f"question{i} answer{i}" for i in range(20))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(None, GOOD[0]), (None, GOOD[0]), (7, GOOD[1]), (7, "too short"), (7, f"{GOOD[2]} {benchmark}"), (8, None), (None, GOOD[2])]
    docs = spark.createDataFrame([(i, t, "s", -1) for i, t in texts], "doc_id long, text string, source string, _row int")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == ["doc_id", "text", "source", "_row"]
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted([(None, GOOD[0]), (7, GOOD[1]), (None, GOOD[2])], key=str)
    mixed = corpus_pipeline.mix_to_targets(spark, docs.unionByName(docs), scratch)
    assert mixed.count() == 6 and mixed.where("copy > 1").isEmpty()


def test_stages_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0

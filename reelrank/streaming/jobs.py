"""Structured Streaming jobs over the rating topic and the dump folder.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped with no loss and no repeats, and every sink is written per
micro-batch id so a replayed micro-batch overwrites rather than duplicates.
The same DataFrame functions as the batch jobs do the work inside each
micro-batch.

Sources: in production the topic is Spark's Kafka source
(:func:`reelrank.sources.topic.read_kafka_topic`); a captured topic folder
(or a single captured file, see :func:`file_stream_path`) works the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import codecs
from reelrank.functions import rounding as R
from reelrank.operators import aggregates as A
from reelrank.operators import ranking
from reelrank.sources import dumps, topic
from reelrank.sources.store import LEASE_SECONDS, SnapshotStore
from reelrank.plans.landing import name_files_by_write_time
from reelrank.plans.refresh import publish_reports


def file_stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a
    glob that matches only that file."""
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topic.read_capture_stream(spark, file_stream_path(path), max_files_per_trigger=max_files_per_trigger)


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Records once each across micro-batches (copies share partition and offset).

    The key set lives in the checkpointed state store; with a Kafka source,
    which never replays a committed offset, this step can be skipped.
    """
    return records.dropDuplicates(topic.RECORD_KEY)


# ---------------------------------------------------------------------------
# topic_source: land the topic's records once each
# ---------------------------------------------------------------------------


def land_topic(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write each record once to ``out_dir`` (Parquet), resuming from ``checkpoint``."""
    writer = (
        distinct_record_stream(records)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now, None)


# ---------------------------------------------------------------------------
# streaming_rating_totals: running per-movie totals
# ---------------------------------------------------------------------------


def rating_totals_stream(records: DataFrame) -> DataFrame:
    """Per-movie count and sum of decoded ratings (see :func:`reelrank.functions.rounding.sum_parts`), as a streaming aggregation."""
    decoded = codecs.decode_records(distinct_record_stream(records)).where(F.col("reason").isNull())
    exact, rest = R.sum_parts(F.col("rating"))
    return decoded.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), exact.alias("_exact"), rest.alias("_rest"))


def run_rating_totals(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Emit updated totals after each micro-batch into ``out_dir/batch=<id>``."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (
        rating_totals_stream(records)
        .writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, None)


def read_rating_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted totals of every movie."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("movie_id").agg(F.max_by(F.struct("rating_count", "_exact", "_rest"), "batch").alias("t"))
    return latest.select(
        "movie_id",
        F.col("t.rating_count").cast(T.LongType()).alias("rating_count"),
        R.total(F.col("t._exact"), F.col("t._rest")).alias("rating_sum"),
        (R.total(F.col("t._exact"), F.col("t._rest")) / F.col("t.rating_count")).alias("mean_rating"),
    )


# ---------------------------------------------------------------------------
# topic_to_dumps: decode, quarantine, land bounded dump files
# ---------------------------------------------------------------------------


def run_topic_to_dumps(
    records: DataFrame,
    dump_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_lines: int = 50_000,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Decode records, quarantine bad ones, land the rest as dump CSV files.

    Each micro-batch writes files of at most ``max_lines`` lines (a partial
    last file instead of a dropped tail) under a folder labelled with the
    write time and the micro-batch id, so no two files share a path and a
    replayed micro-batch overwrites its own output.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        line = codecs.encode_dump_line(F.col("movie_id"), F.col("title"), F.col("rating"), F.col("old_rating"))
        raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        columns = [raw if c == "value" else c for c in topic.REJECT_COLUMNS]
        # Both outputs read the batch; kept, its records are told apart and decoded once.
        decoded = codecs.decode_records(batch).select(*columns, F.when(F.col("reason").isNull(), line).alias("line")).persist()
        try:
            decoded.where(F.col("reason").isNotNull()).select(*topic.REJECT_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
            folder = f"{dump_dir}/batch={batch_id}"
            lines = decoded.where(F.col("reason").isNull()).select(F.col("line").alias("value"))
            lines.write.mode("overwrite").option("maxRecordsPerFile", max_lines).text(folder)
        finally:
            decoded.unpersist()
        name_files_by_write_time(batch.sparkSession, folder, f"{batch_id:06d}-ratings_dump_")

    writer = (
        distinct_record_stream(records)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, processing_time)


def read_landed_dumps(spark: SparkSession, dump_dir: str) -> DataFrame:
    """All landed dump lines read back by a CSV reader (doubled quotes = one)."""
    return dumps.read_dump_csv(spark, f"{dump_dir}/*/*.csv")


# ---------------------------------------------------------------------------
# consume_dumps_once: each landed file exactly once
# ---------------------------------------------------------------------------


def run_consume_dumps(
    spark: SparkSession,
    landing_dir: str,
    manifest_dir: str,
    checkpoint: str,
    archive_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Consume dump files as they land; record each run's files in a manifest.

    The file source's checkpoint lists every file consumed, so a restart
    neither skips nor repeats one.  With ``archive_dir``, consumed files are
    moved there (a file already gone is not an error).
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    lines = reader.load(landing_dir).select(F.col("_metadata.file_path").alias("path"), "value")

    def record(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy("path").agg(F.count(F.lit(1)).cast(T.LongType()).alias("lines"))
        per_file.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{manifest_dir}/batch={batch_id}"
        )

    writer = lines.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, None)


# ---------------------------------------------------------------------------
# streaming_refresh: fold, re-rank and publish every trigger
# ---------------------------------------------------------------------------


def run_streaming_refresh(
    records: DataFrame,
    seed_catalog: DataFrame,
    seed_ranks: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    mode: str = A.MODE_CORRECTED,
    min_count: int = ranking.DEFAULT_MIN_COUNT,
    every: str = "30 minutes",
    available_now: bool = False,
):
    """Every ``every``: fold the new decoded records into the stored means,
    re-rank, publish the boards.  Each micro-batch is one committed batch id in
    ``store``; a replayed micro-batch finds its id committed and changes
    nothing, and a restart resumes from the newest committed snapshot.  Ids
    name the checkpoint too, so a new one can go on with an existing store.
    """
    stream = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:8]
    if store.latest("catalog") is None:
        store.write("catalog", "seed", seed_catalog.withColumn("count", F.col("count").cast(T.LongType())))
        store.write("ranks", "seed", seed_ranks)
        store.commit("seed")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        with store.lease(wait=LEASE_SECONDS):
            apply(batch, f"micro-{stream}-{batch_id}")

    def apply(batch: DataFrame, bid: str) -> None:
        if store.is_committed(bid):
            # The stream's own state is only complete once the batch has been read.
            batch.write.format("noop").mode("overwrite").save()
            return
        catalog = store.latest("catalog")
        ranks = store.latest("ranks")
        ratings = codecs.decode_records(batch).where(F.col("reason").isNull()).select("movie_id", "title", "rating")
        next_catalog = store.write("catalog", bid, A.refresh_catalog(catalog, ratings, mode))
        next_ranks = store.write("ranks", bid, ranking.rerank(next_catalog, ranks, min_count, mode))
        boards = store.write("boards", bid, ranking.leaderboards(next_catalog, next_ranks, mode=mode))
        publish_reports(boards, f"{store.root}/reports")
        store.commit(bid)

    writer = distinct_record_stream(records).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, None if available_now else every)


__all__ = [
    "capture_stream",
    "land_topic",
    "run_rating_totals",
    "read_rating_totals",
    "run_topic_to_dumps",
    "read_landed_dumps",
    "run_consume_dumps",
    "run_streaming_refresh",
]

"""The rating topic: raw records, decoded ratings and rejects.

In production the topic is read with Spark's Kafka source; a captured copy of
the topic (one row per record, as Parquet or JSON lines) is read with the
same columns, so every downstream job works on either.

A record is identified by ``(topic_partition, msg_offset)``.  Copies of the
same record in a capture are collapsed; producer resends (same body, new
offset) are separate records and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions import codecs
from reelrank.operators.ranking import global_row_number
from reelrank.sources.store import SnapshotStore

RECORD_KEY = ["topic_partition", "msg_offset"]
RECORD_COLUMNS = [f.name for f in schemas.TOPIC_RECORDS.fields]
DECODED_COLUMNS = RECORD_KEY + ["broker_ts", "movie_id", "title", "rating", "old_rating"]
REJECT_COLUMNS = RECORD_COLUMNS + ["reason"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record.

    Rows with the same partition and offset are identical copies, so a
    distinct over the whole row collapses them; that runs as a hash
    aggregation with map-side combining on the row itself.
    """
    return records.select(*RECORD_COLUMNS).distinct()


def decode(records: DataFrame) -> DataFrame:
    """Distinct records with decoded fields and a ``reason`` (NULL when valid)."""
    return codecs.decode_records(distinct_records(records))


def decoded_ratings(records: DataFrame) -> DataFrame:
    """Records that decode into a rating, with typed fields."""
    return decode(records).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that are not valid ratings, with the raw value and a reason."""
    return decode(records).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decoded_once(records: DataFrame, store: SnapshotStore, batch_id: str) -> tuple[DataFrame, DataFrame]:
    """:func:`decoded_ratings` and :func:`rejected_records` from one stored decoding; raw text is stored for rejects only."""
    kept = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    decoded = store.write("decoded_records", batch_id, decode(records).select(*DECODED_COLUMNS, kept, "reason"))
    return decoded.where("reason is null").select(*DECODED_COLUMNS), decoded.where("reason is not null").select(*REJECT_COLUMNS)


def read_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, as topic records.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked by
    the streaming checkpoint, so a restart resumes without loss or repeats.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_capture_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A captured topic folder read as a stream of records, oldest files first."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def publish(values: DataFrame, order: list[str], log: SnapshotStore, batch_id: str, partitions: int = 8) -> None:
    """Publish each ``value`` as one unkeyed message to a topic kept as files.

    Messages are dealt to the partitions in turn, in the given order, and take the
    next offsets of each; readers see them once all are written.  A batch id that
    was published before publishes nothing more.
    """
    with log.lease(wait=600):
        if log.is_committed(batch_id):
            return
        starts = log.newest()[1].get("info", {}).get("next_offsets", [0] * partitions)
        numbered = global_row_number(values.select("value", *order), [F.col(c).asc() for c in order], "_i")
        partition = (F.col("_i") % len(starts)).cast("int")
        offset = F.element_at(F.array(*[F.lit(x).cast("long") for x in starts]), partition + 1) + F.floor(F.col("_i") / len(starts))
        log.append(
            "records", batch_id,
            numbered.select(partition.alias("topic_partition"), offset.alias("msg_offset"), F.current_timestamp().alias("broker_ts"), "value"),
        )
        n = numbered.count()
        log.commit(batch_id, next_offsets=[start + (n + len(starts) - 1 - i) // len(starts) for i, start in enumerate(starts)])


def write_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish each ``value`` as one unkeyed message (needs the Kafka connector)."""
    (
        values.select(F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

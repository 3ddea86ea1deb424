"""Seed files of the current state, and a database rebuilt from seed files and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.operators import aggregates as A
from reelrank.operators import ranking
from reelrank.plans.bootstrap import run_seed_files_load
from reelrank.sources import files, topic
from reelrank.sources.seed_files import CATALOG_FILE, RANKS_FILE
from reelrank.sources.store import SnapshotStore


def seed_records(rows: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """A table as records of a seed file, ``(seed_file, line)``, the header among them.

    Titles are quoted, with inner quotes doubled, and otherwise verbatim; a missing value is a bare ``NULL``.
    """

    def field(f: T.StructField):
        text = F.col(f.name).cast(T.StringType())
        if isinstance(f.dataType, T.StringType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(text, F.lit("NULL"))

    header = rows.sparkSession.range(1).select(F.lit(",".join(schema.names)).alias("line"))
    lines = header.union(rows.select(F.concat_ws(",", *map(field, schema))))
    return lines.select(F.lit(file_name).alias("seed_file"), "line")


def write_seed_file(records: DataFrame, header: str, drafts: str, path: str) -> None:
    """Write records as one text file, the header first.

    A seed file is one file by nature, so one task writes it; it streams the lines and spills what it sorts.
    """
    spark = records.sparkSession
    records.repartition(1).sortWithinPartitions(F.col("line") != header).select("line").write.text(drafts)
    fs, folder = files.file_system(spark, drafts)
    part = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    target = files.file_system(spark, path)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(part, target):
        raise OSError(f"could not move the seed file to {path}")


def run_seed_export(catalog: DataFrame, ranks: DataFrame, store: SnapshotStore, batch_id: str = "export") -> DataFrame:
    """Write the catalog and the ranks as seed files below ``<store>/seeds/<batch_id>`` and return their records.

    :func:`~reelrank.plans.bootstrap.run_seed_files_load` reads them back as the same two tables.
    """
    if not store.is_committed(batch_id):
        both = ((catalog, CATALOG_FILE, schemas.CATALOG), (ranks, RANKS_FILE, schemas.RANKS))
        parts = [seed_records(*x) for x in both]
        records = store.write("seed_records", batch_id, parts[0].union(parts[1]))
        for _, name, schema in both:
            own = records.where(F.col("seed_file") == name)
            write_seed_file(own, ",".join(schema.names), f"{store.root}/drafts/{batch_id}/{name}", f"{store.root}/seeds/{batch_id}/{name}")
        store.commit(batch_id)
    return store.read("seed_records", batch_id)


def run_rebuild(seed_lines: DataFrame, records: DataFrame, store: SnapshotStore, batch_id: str = "rebuild") -> DataFrame:
    """Rebuild the catalog and the ranks from seed files and every rating on the topic.

    All ratings are one batch with growing counts, and movies are re-ranked with the
    seed ranks as old ones.  Both tables become visible together, with one commit;
    rejected seed records stay in the store ``<store>/seed_files``, rejected messages
    in this one.  Returns every movie with its new rank, if it has one.
    """
    if not store.is_committed(batch_id):
        seeds = SnapshotStore(store.spark, f"{store.root}/seed_files")
        run_seed_files_load(seed_lines, seeds, batch_id)
        ratings, rejects = topic.decoded_once(records, store, batch_id)
        store.write("message_rejects", batch_id, rejects)
        catalog = store.write("catalog", batch_id, A.refresh_catalog(seeds.read("catalog", batch_id), ratings, A.MODE_CORRECTED))
        store.write("ranks", batch_id, ranking.rerank(catalog, seeds.read("ranks", batch_id), mode=A.MODE_CORRECTED))
        store.commit(batch_id)
    return store.read("catalog", batch_id).join(store.read("ranks", batch_id), "movie_id", "left")

"""Turn raw documents into a training mix, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame.  :func:`run` writes every
stage as Parquet and reads it back for the next, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.decontamination import benchmark_overlap
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_duplicates import near_duplicate_classes
from reelrank.llm.personal_data import masked
from reelrank.llm.quality_rules import judge_quality
from reelrank.llm.staging import staged


#: So many row keys, of eight bytes each, are sent to every executor; more are joined by a shuffle.
SENT_KEYS = 1_000_000


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key for each row, since ids may be missing or repeated; also return its name.

    Rows read from Parquet files are known by their file and place, hashed to 64
    bits, which no later read changes.  Other documents are stored first.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    try:
        return docs.withColumn(key, F.xxhash64("_metadata.file_path", "_metadata.row_index")), key
    except AnalysisException:
        return staged(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def _without(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The rows whose keys are not among ``found``; texts stay where they are unless those are many."""
    found = staged(found.toDF(key), "dropped")
    if found.count() <= SENT_KEYS:
        found = F.broadcast(found)
    return rows.join(found, key, "left_anti").drop(key)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the voting quality rules reject.

    Each row is judged by its own text, whatever its id; null and empty texts go.
    """
    rows, key = _with_key(docs)
    return _without(rows, key, judge_quality(rows, key).where("not kept").select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    Repeated rows are duplicates too, and rows without an id are compared like
    all others.  Null and wordless texts stay.
    """
    rows, key = _with_key(docs)
    return _without(rows, key, near_duplicate_classes(rows, key).where("doc_id <> class_id").select("doc_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item, each row by its own text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows, key = _with_key(docs)
    return _without(rows, key, benchmark_overlap(rows, items, key).where("n_hit > 0").select("doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows the new text.  Every row stays, and null texts stay null."""
    columns = docs.columns
    docs = docs.withColumn("text", masked(F.col("text")))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    Every copy is a row of its own, numbered from 1 in ``copy``.  Each row has its
    own number of copies, whatever its id; texts without words have none.
    """
    rows, key = _with_key(docs)
    copies = mix_sources(rows, key).where("copies > 0").select(F.col("doc_id").alias(key), F.sequence(F.lit(1), "copies").alias("_copies"))
    # Nearly every text stays, so the join moves the texts at any size.
    mixed = rows.join(copies.hint("merge"), key)
    return mixed.select(*docs.drop("copy").columns, F.explode("_copies").alias("copy"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

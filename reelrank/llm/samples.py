"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.boosting import SAMPLE_ROWS
from reelrank.llm.staging import staged


def labelled_sample(labels: DataFrame, label_column: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labels as ``doc_id`` and ``label`` (0 or 1), drawn by a hash of the id.

    Labels without an id or a value are left out, and an id counts once.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    return staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "sample")

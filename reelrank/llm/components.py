"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has the integer columns ``a`` and ``b``; null ends and self-links
    count for nothing.  Returns ``node`` and ``root``, one row per node that has
    a link to another one; an empty table gives an empty result.

    Alternates two steps until the links stop changing: tie every node's larger
    neighbours to the smallest node around it, then its smaller neighbours.  The
    table never holds more rows than there are links, however large a component
    gets, and every step is a join and an aggregation on node ids.
    """
    now = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outward = staged(outward.distinct(), "links")
        low = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = staged(inward.unionByName(low.withColumnRenamed("m", "v")).distinct(), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

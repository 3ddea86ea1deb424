"""Mixing document sources to target weights by pivotal rounding.

A source that must grow or shrink by a factor gives each of its documents that
expected number of copies.  The whole part is certain.  The fraction is rounded
by duels: two documents trade words at random until one of them has a whole
number of copies, and the other goes on to the next duel.  Trades keep the number
of words constant, so a source misses its target by less than one document,
while every document keeps its expected number of copies.

Duels run in groups of bounded size; the one undecided document that each group
leaves meets the others in a tree of further groups.  Documents that lost in a
source's first group come along, so that the last round can fill what is missing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import staged
from reelrank.operators.ranking import global_row_number

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEAT = 3
#: Documents per group of first duels, and groups whose leftovers meet in the next.
GROUP_SIZE = 4096
FAN_IN = 64

_EPS = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share all words among the sources by weight, none above ``MAX_REPEAT`` times its own.

    ``sizes`` has ``source`` and ``size``.  Returns ``source``, ``source_size``,
    ``n_docs`` and ``target``, one row per source; null is a source, the last.
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), "sources")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    ranked = staged(global_row_number(totals, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight), "weights")
    # What full sources cannot take raises the level of the others; it only rises, so full ones stay full.
    level, before, limit = 0.0, None, MAX_REPEAT * F.col("source_size")
    while level != before:
        before = level
        full = F.col("weight") * before > limit
        row = ranked.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if row["weight"]:
            level = max(before, ((row["all"] or 0) - (row["full"] or 0)) / row["weight"])
    return ranked.select("source", "source_size", "n_docs", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))


def _duels(group: pd.DataFrame) -> pd.DataFrame:
    """Trade words between documents until at most one keeps a fraction of a copy."""
    group = group.sort_values(["size", "draw", "doc_id"], ascending=False, ignore_index=True)
    share, size, draw = group["share"].tolist(), group["size"].tolist(), group["draw"].tolist()
    open_one = None
    for i in range(len(share)):
        if not _EPS < share[i] < 1 - _EPS:
            continue
        if open_one is None:
            open_one = i
            continue
        j, ratio = open_one, size[i] / size[open_one]
        up = min(1 - share[j], share[i] * ratio)
        down = min(share[j], (1 - share[i]) * ratio)
        change = up if draw[i] * (up + down) < down else -down
        share[j] += change
        share[i] -= change / ratio
        share[i], share[j] = (round(x) if min(x, 1 - x) < _EPS else x for x in (share[i], share[j]))
        open_one = next((x for x in (j, i) if 0 < share[x] < 1), None)
    group["share"] = [float(x) for x in share]
    return group


def _last_duels(group: pd.DataFrame) -> pd.DataFrame:
    """Duels among the last documents of a source; smaller ones that fit make up for the undecided one."""
    group = _duels(group)
    share, size = group["share"].tolist(), group["size"].tolist()
    missing = sum(x * n for x, n in zip(share, size) if 0 < x < 1)
    share = [float(x == 1) for x in share]
    for i, n in enumerate(size):
        if share[i] == 0 and n <= missing:
            share[i] = 1.0
            missing -= n
    group["share"] = share
    return group


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how often each document enters a mix whose sources have fixed weights.

    The mix has as many words as ``docs``.  Sources in code-point order, null
    last, weigh 1, 2, 3, 1, 2, 3, ...; no source is repeated more than three
    times, and what it cannot take goes to the others.  Returns one row per row
    of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to 3).

    The same rows always give the same mix.  Null and blank texts have no words
    and no copies.  Rows are judged one by one, so repeated and null ids are kept.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = staged(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MAX_REPEAT)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("draw")), 11) / F.lit(2.0**53)).alias("draw")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    rated = sizes.alias("s").join(targets.alias("t"), same).select("doc_id", "s.source", "size", "source_size", "target", "n_docs", rate.alias("rate"), draw)
    groups = F.ceil(F.col("n_docs") / GROUP_SIZE)
    rated = rated.where("size > 0").select(
        "doc_id", "source", "size", "source_size", "target", "draw",
        F.floor("rate").cast("int").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("share"),
        F.pmod(F.xxhash64("doc_id"), groups).cast("long").alias("group"),
    )
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    settled, todo, n_groups = None, rated, -(-largest // GROUP_SIZE)
    while True:
        last = n_groups <= 1
        done = staged(todo.groupBy("source", "group").applyInPandas(_last_duels if last else _duels, rated.schema), "duels")
        # Losers of the first group, at most about one group per source, are held back to fill the remainder.
        over = F.lit(last) | (F.col("share") == 1) | ((F.col("share") == 0) & (F.col("group") > 0))
        part = done.where(over)
        settled = part if settled is None else settled.unionByName(part)
        if last:
            break
        todo = done.where(~over).withColumn("group", F.floor(F.col("group") / FAN_IN))
        n_groups = -(-n_groups // FAN_IN)
    copies = (F.col("whole") + F.col("share").cast("int")).alias("copies")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    empty = sizes.where("size = 0").alias("s").join(targets.alias("t"), same).select("doc_id", "s.source", "size", "source_size", "target", F.lit(0).alias("copies"))
    return settled.select(*columns, copies).unionByName(empty)

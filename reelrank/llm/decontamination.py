"""Benchmark passages in training documents, found by winnowing.

A span of n words keeps one fingerprint: the smallest hash among its runs of
about n/2 words.  Equal spans keep equal fingerprints wherever they stand, so a
document needs to publish only the distinct fingerprints of its spans, about two
in seven words, and every shared span still meets in the join.  Hits are then
extended to whole spans in the text and confirmed by a hash of all n words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import staged
from reelrank.llm.tokens import Words, blocks, mix, ngrams, split_words

#: Consecutive words that must be shared; a shorter item counts as one span.
SPAN_WORDS = 10
#: Maximal runs of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _fingerprints(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every span of ``n`` words, and the index of its first word."""
    k = (n + 1) // 2
    grams = np.full(len(words.doc), np.uint64(0xFFFFFFFFFFFFFFFF))
    hashes, first = ngrams(words, k)
    grams[first] = hashes
    spans = np.flatnonzero(words.doc[: max(len(words.doc) - n + 1, 0)] == words.doc[n - 1 :])
    least = grams[spans]
    for i in range(1, n - k + 1):
        least = np.minimum(least, grams[spans + i])
    return mix(least + np.uint64(n)), spans


def _item_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = split_words(block)
            length = np.minimum(words.counts(), SPAN_WORDS)
            for n in np.unique(length[length > 0]).tolist():
                prints, spans = _fingerprints(words, n)
                whole, _ = ngrams(words, n)
                own = length[words.doc[spans]] == n
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + words.doc[spans][own])),
                        pa.array(np.full(own.sum(), n, np.int32)),
                        pa.array(prints[own].view(np.int64)),
                        pa.array(whole[own].view(np.int64)),
                    ],
                    ["item", "n", "print", "span"],
                )


def _document_prints(lengths: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = split_words(block)
                for n in lengths:
                    prints, spans = _fingerprints(words, n)
                    doc = words.doc[spans]
                    new = np.ones(len(doc), bool)
                    new[1:] = (prints[1:] != prints[:-1]) | (doc[1:] != doc[:-1])
                    ends = np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=block.n_docs))])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(block.first, block.n_docs),
                            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prints[new].view(np.int64))),
                        ],
                        ["doc", "prints"],
                    )

    return run


def _extended_hits(lengths: list[int]) -> Callable:
    """Spans of documents around the fingerprints that met an item's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column(2)
            for block in blocks(batch.column(1)):
                words = split_words(block)
                own = hits.slice(block.first, block.n_docs)
                wanted = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                of = np.repeat(np.arange(block.n_docs), own.value_lengths().to_numpy(zero_copy_only=False))
                wanted = np.unique(mix(wanted + of.astype(np.uint64)))
                place = words.position()
                for n in lengths:
                    prints, spans = _fingerprints(words, n)
                    whole, _ = ngrams(words, n)
                    doc = words.doc[spans]
                    near = np.isin(mix(prints + doc.astype(np.uint64)), wanted)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(block.first + doc[near])),
                            pa.array(place[spans[near]].astype(np.int32)),
                            pa.array(np.full(near.sum(), n, np.int32)),
                            pa.array(whole[near].view(np.int64)),
                        ],
                        ["doc", "at", "n", "span"],
                    )

    return run


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Measure how much of each document also stands in a benchmark item.

    Words are lower-cased (A-Z) runs of digits, letters and non-ASCII characters.
    Ten consecutive words of an item that occur in a document hit those words; an
    item of fewer words must occur whole.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words hit) and ``items`` (distinct ids of
    the items found, as sorted strings).

    Null and wordless texts have no words and no hits, on either side; with an
    empty ``items`` nothing is hit.  Documents that share an id share their hits.
    Items without an id still hit words but are not listed.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    listed = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    spans = staged(listed.mapInArrow(_item_spans, "item string, n int, print long, span long").distinct(), "item-spans")
    lengths = sorted(r.n for r in spans.select("n").distinct().collect())  # ten values at most

    prints = texts.where("doc is not null").mapInArrow(_document_prints(lengths), "doc long, prints array<long>")
    hits = (
        prints.select("doc", F.explode("prints").alias("print"))
        .join(spans.select("print").distinct(), "print", "left_semi")
        .groupBy("doc").agg(F.collect_set("print").alias("hits"))
    )
    found = texts.join(staged(hits, "hits"), "doc").mapInArrow(_extended_hits(lengths), "doc long, at int, n int, span long")
    found = staged(found.join(spans.select("n", "span").distinct(), ["n", "span"], "left_semi"), "found")

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "n"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["at"] + x["n"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["at"] + x["n"] - F.greatest(s["end"], x["at"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    n_hit = found.groupBy("doc").agg(covered.alias("n_hit"))
    listed = found.select("doc", "n", "span").distinct().join(spans.select("item", "n", "span"), ["n", "span"])
    listed = listed.select("doc", "item").distinct().groupBy("doc").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return (
        texts.select("doc", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_words"))
        .join(n_hit, "doc", "left").join(listed, "doc", "left")
        .select(
            F.col("doc").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )

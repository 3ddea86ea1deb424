"""Near-duplicate documents by weighted minwise signatures made from hashed darts.

A document is the set of its five-word shingles.  Every shingle owns an endless
stream of darts, fixed by its hash alone; each dart has a time, a height within
the shingle's weight and one of K coordinates.  A document keeps the earliest
dart of each coordinate among those that hit its shingles below their weight.
Two documents keep the same dart with a probability equal to their weighted
Jaccard similarity, and a long document costs about one dart per shingle instead
of K hashes per shingle.

Documents that agree on all coordinates of a band are candidates.  Candidates
are compared on their true shingle sets, so the signature only decides what is
compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.staging import staged
from reelrank.llm.tokens import blocks, mix, ngrams, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 20 bands of 4 coordinates miss a pair of similarity 0.8 once in 38,000 times.
BANDS = 20
BAND_SIZE = 4
#: Once its closest copies are linked, a bucket of more documents than this is dealt anew before its pairs are compared.
SMALL_BUCKET = 32
#: So many frequent shingles are told apart when shingles are ordered by rarity; the order affects speed alone.
COMMON_SHINGLES = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Cumulated Poisson probabilities of 0, 1, 2, ... darts in a unit of time.
_DARTS_PER_UNIT = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def dart_signatures(element: np.ndarray, weight: np.ndarray, doc: np.ndarray, n_docs: int, k: int) -> np.ndarray:
    """Signatures of weighted sets, as an array of ``n_docs`` rows and ``k`` dart ids.

    ``element``, ``weight`` and ``doc`` have one entry per element of a set.
    Repeated elements count once, with their largest weight.  A set without
    positive weight gets zeros.
    """
    cells = np.ceil(np.maximum(weight, 0)).astype(np.int64)
    owner = np.repeat(np.arange(len(element)), cells)
    floor = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(element[owner] + floor.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    doc, room = doc[owner], weight[owner] - floor
    total = np.bincount(doc, weights=np.minimum(room, 1), minlength=n_docs)
    filled = total > 0
    # So much time leaves a coordinate without a dart once in eight documents; those get more.
    since = np.zeros(n_docs, np.int64)
    until = np.where(filled, np.ceil(k * (math.log(k) + 2) / np.where(filled, total, 1)), 0).astype(np.int64)
    time, dart = np.full(n_docs * k, np.inf), np.zeros(n_docs * k, np.uint64)
    todo = np.arange(len(cell))
    while len(todo):
        _throw(cell[todo], room[todo], doc[todo], since, until, k, time, dart)
        short = np.isinf(time.reshape(n_docs, k)).any(axis=1) & filled
        since, until = until, np.where(short, 2 * until, until)
        todo = np.flatnonzero(short[doc])
    return dart.reshape(n_docs, k)


def _throw(cell, room, doc, since, until, k, time, dart) -> None:
    """Throw the darts of whole units of time, one per unit and cell on average, and keep the earliest per coordinate."""
    units = (until - since)[doc]
    at = np.repeat(np.arange(len(cell)), units)
    unit = np.arange(len(at)) - np.repeat(np.cumsum(units) - units, units) + since[doc[at]]
    seed = mix(cell[at] + (unit.astype(np.uint64) + np.uint64(1)) * _STEP)
    count = np.searchsorted(_DARTS_PER_UNIT, (seed >> np.uint64(11)).astype(np.float64) / 2.0**53, side="right")
    ends = np.cumsum(count)
    which = np.repeat(np.arange(len(at)), count)
    nth = np.arange(len(which)) - np.repeat(ends - count, count)
    thrown = mix(seed[which] + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
    spot = mix(thrown + _STEP)
    at = at[which]
    height = (spot >> np.uint64(32)).astype(np.float64) / 2.0**32
    hit = height < room[at]
    slot = (doc[at] * k + ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(k)).astype(np.int64))[hit]
    when, what = (unit[which] + (thrown >> np.uint64(11)).astype(np.float64) / 2.0**53)[hit], thrown[hit]
    np.minimum.at(time, slot, when)
    first = time[slot] == when
    dart[slot[first]] = what[first]


def _shingles(words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes with their documents; a text of fewer words is one shingle."""
    grams, first = ngrams(words, SHINGLE_WORDS)
    doc = words.doc[first]
    counts = words.counts()
    for n in range(1, SHINGLE_WORDS):
        if (counts == n).any():
            more, first = ngrams(words, n)
            own = counts[words.doc[first]] == n
            grams, doc = np.concatenate([grams, more[own]]), np.concatenate([doc, words.doc[first][own]])
    return grams, doc


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = split_words(block)
            grams, doc = _shingles(words)
            darts = dart_signatures(grams, np.ones(len(grams)), doc, block.n_docs, BANDS * BAND_SIZE)
            bands = darts.reshape(block.n_docs, BANDS, BAND_SIZE)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(BAND_SIZE):
                key = mix(key * _STEP + bands[:, :, i])
            placed = words.hash + mix(words.position().astype(np.uint64) + _STEP)
            same = [np.zeros(block.n_docs, np.uint64) for _ in range(2)]
            for i, total in enumerate(same):
                np.add.at(total, words.doc, mix(placed + np.uint64(i)))
            has = words.counts() > 0
            step = np.arange(0, has.sum() * BANDS + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.n_docs).filter(pa.array(has)),
                    *(pa.array(x[has].view(np.int64)) for x in same),
                    pa.ListArray.from_arrays(pa.array(step), pa.array(key[has].reshape(-1).view(np.int64))),
                ],
                ["doc", "same1", "same2", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            grams, doc = _shingles(split_words(block))
            # Half of each hash tells a document's shingles apart well enough and halves what is moved.
            grams = grams.astype(np.uint32)
            order = np.lexsort((grams, doc))
            grams, doc = grams[order], doc[order]
            new = np.ones(len(grams), bool)
            new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=block.n_docs))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.n_docs),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(grams[new].view(np.int32))),
                ],
                ["doc", "shingles"],
            )


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document the smallest id among its near duplicates.

    Documents are linked if their sets of five-word shingles (lower-cased words
    without punctuation) have a Jaccard similarity of 0.8 or more; a class is a
    connected component of links.  Returns ``doc_id`` and ``class_id``, one row
    per distinct id.  A document without near duplicates, and a null or wordless
    text, is a class of its own.  Texts of fewer than five words are near
    duplicates only if all their words agree.  Rows without an id are left out;
    rows that share an id count as one document that has the texts of all.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    sketches = staged(texts.mapInArrow(_sketch, "doc long, same1 long, same2 long, bands array<long>"), "sketches")
    # Texts with the same words form one node, so a thousand copies are compared once.
    firsts = sketches.groupBy("same1", "same2").agg(F.min("doc").alias("first"), F.min("bands").alias("bands"))
    firsts = staged(firsts, "texts")
    copies = sketches.join(firsts.drop("bands"), ["same1", "same2"]).where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    similar = similar_texts(texts, firsts.select(F.col("first").alias("doc"), F.explode("bands").alias("band")))
    classes = connected_components(copies.unionByName(similar))
    return (
        texts.select("doc").distinct()
        .join(classes, F.col("doc") == F.col("node"), "left")
        .select(F.col("doc").alias("doc_id"), F.coalesce("root", "doc").alias("class_id"))
    )


def _rarest(common: np.ndarray):
    """Function over (``doc``, ``shingles``) batches that keeps so many of a document's rarest shingles
    that two documents of the minimum similarity have one of them in common.

    Each comes with the document's ``length`` in shingles and with ``longest``: the
    length of the longest similar document that has this shingle as its first common
    one.  Such a document shares none of the rarer shingles, which bounds the overlap.

    ``common`` lists frequent shingles, the most frequent first; all others count as rarer.
    """
    order = np.argsort(common)
    known = np.append(common[order], np.iinfo(np.int64).max)
    rank = np.append(len(common) - order, 0)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            doc = np.repeat(np.arange(len(counts)), counts)
            at = np.searchsorted(known, values)
            by_rarity = np.lexsort((values, np.where(known[at] == values, rank[at], 0), doc))
            place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            length = counts[doc]
            longest = np.floor((length - place) * (1 + 1 / MIN_SIMILARITY) - length + 1e-6).astype(np.int64)
            kept = longest >= MIN_SIMILARITY * length - 1e-6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc[kept])), *(pa.array(x[kept]) for x in (values[by_rarity], length, longest))],
                ["doc", "band", "length", "longest"],
            )

    return keep


def _by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """New, finer buckets for the documents of ``members``: one for each of their rarest shingles.

    They lose no pair, whatever counts as frequent, so that list may be bounded.
    """
    sets = staged(sets.join(members.select("doc").distinct(), "doc", "left_semi"), "crowded")
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    common = counts.where(F.col("count") > SMALL_BUCKET).orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).collect()
    return sets.mapInArrow(_rarest(np.array([x.shingle for x in common], np.int64)), "doc long, band long, length long, longest long")


def similar_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents of similarity 0.8 or more that share a band.

    At first every member of a bucket is compared with one alone: the member that
    meets the most documents over all its buckets, which in a group of near copies
    is the text that the others were made from.  So n near copies take about n
    comparisons, and mostly the same one in each of their buckets.  A
    bucket whose members are all connected is done, since further links in it
    would join nothing new.

    Small buckets that are left are compared pair by pair across classes.  Large
    ones mostly hold texts around one common passage.  Their members are dealt anew
    by their rarest shingles, which such texts do not share but near duplicates do.
    There too every pair across classes is compared, unless the lengths of the two
    texts and the place of the shared shingle rule out that they are similar.
    """
    links = texts.sparkSession.createDataFrame([], "a long, b long")
    members, shared = _unsettled(members.select("doc", "band", F.col("doc").alias("root")))
    if not shared:
        return links
    wanted = members.select("doc").distinct()
    sets = staged(texts.join(wanted, "doc", "left_semi").mapInArrow(_shingle_sets, "doc long, shingles array<int>"), "shingles")
    met = members.groupBy("doc").agg(F.sum("size").alias("met"))
    centres = members.join(met, "doc").groupBy("band").agg(F.max(F.struct("met", "doc", "root")).alias("centre"))
    pairs = members.join(centres, "band").where("root <> centre.root")
    links = staged(_similar(_distinct_pairs(pairs, "doc", "centre.doc"), sets), "similar")
    roots = connected_components(links)
    members, shared = _unsettled(_rooted(members, roots))
    if not shared:
        return links
    small = members.where(F.col("size") <= SMALL_BUCKET)
    pairs = _distinct_pairs(small.alias("x").join(small.alias("y"), "band").where("x.doc < y.doc and x.root <> y.root"), "x.doc", "y.doc")
    crowded = members.where(F.col("size") > SMALL_BUCKET)
    if not crowded.isEmpty():
        pairs = pairs.unionByName(_pairs_in_reach(_rooted(_by_rare_shingles(crowded, sets), roots))).distinct()
    return links.unionByName(staged(_similar(pairs, sets), "similar"))


def _pairs_in_reach(members: DataFrame) -> DataFrame:
    """Pairs across classes that share a rare shingle and can be similar by their lengths and its place in both."""
    members = staged(members, "members")
    # The shorter text of a pair must reach its own length at least, which few texts around a common passage do.
    shorter = members.where("longest >= length").alias("x")
    within = "y.length between x.length and x.longest and x.length <= y.longest and x.root <> y.root"
    return _distinct_pairs(shorter.join(members.alias("y"), "band").where(within), "x.doc", "y.doc")


def _distinct_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members with the component that each belongs to by now."""
    found = members.drop("root", "size").join(roots, F.col("doc") == F.col("node"), "left")
    return found.withColumn("root", F.coalesce("root", "doc")).drop("node")


def _unsettled(members: DataFrame) -> tuple[DataFrame, bool]:
    """Members of buckets that hold more than one component, with the bucket's size."""
    buckets = members.groupBy("band").agg(F.min("root").alias("r1"), F.max("root").alias("r2"), F.count(F.lit(1)).alias("size"))
    left = staged(members.join(buckets.where("r1 <> r2"), "band").select("doc", "band", "root", "size"), "members")
    return left, not left.isEmpty()


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs whose shingle sets reach the minimum Jaccard similarity."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(F.least(F.size("of_a"), F.size("of_b")) >= MIN_SIMILARITY * F.greatest(F.size("of_a"), F.size("of_b")))
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(F.col("common") >= MIN_SIMILARITY * (F.col("total") - F.col("common")))
        .select("a", "b")
    )

"""The best documents for each of many texts, ranked by the words that they share.

Documents are reduced once to the words that any of the items asks for.  Then each
task searches its documents for all items together, by two hierarchies: items form
groups, documents form leaves and branches, and every node keeps the largest value
that each word has below it.  The product of two nodes bounds the score of every
pair below them.  Where that is less than what the weakest of an item's best
documents has so far, the whole batch of pairs is left out, without changing the
result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.staging import staged
from reelrank.llm.tokens import blocks, split_words

BEST = 10
#: Words of items searched for in one pass, about; more items take more passes.
PASS_WORDS = 1 << 16
GROUP_ITEMS = 16
LEAF_DOCUMENTS = 32
BRANCH_LEAVES = 16
#: Leaves scored before the weakest scores are looked at again.
STEP_LEAVES = 16

#: Larger sums of whole numbers are not exact in doubles.
_EXACT = 2**53
#: No word of a document contributes so much, whatever its weight.
_FULL_VALUE = 10**6


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the distinct words of each item that has any."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = split_words(block)
            order = np.lexsort((words.hash, words.doc))
            doc, word = words.doc[order], words.hash[order]
            new = np.append(True, (doc[1:] != doc[:-1]) | (word[1:] != word[:-1]))[: len(doc)]
            counts = np.bincount(doc[new], minlength=block.n_docs)
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(word[new].view(np.int64)))
            has = pa.array(counts > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n_docs).filter(has), lists.filter(has)], ["item_id", "words"])


def _counted(wanted: np.ndarray) -> Callable:
    """Function that reduces texts to their number of words and the frequencies of the wanted ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = split_words(block)
                at = np.minimum(np.searchsorted(wanted, words.hash), len(wanted) - 1)
                hit = wanted[at] == words.hash
                key, count = np.unique(words.doc[hit] * len(wanted) + at[hit], return_counts=True)
                ends = np.append(0, np.cumsum(np.bincount(key // len(wanted), minlength=block.n_docs))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (key % len(wanted), count)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_docs), pa.array(words.counts()), *lists], ["doc_id", "n", "word", "times"]
                )

    return run


class _Group:
    """Items searched together: their words, the weight of each word in each item, and the largest of these."""

    def __init__(self, items: np.ndarray, item: np.ndarray, word: np.ndarray, weight: np.ndarray):
        self.items = items
        place = np.full(item.max() + 1, -1)
        place[items] = np.arange(len(items))
        own = place[item] >= 0
        self.words, column = np.unique(word[own], return_inverse=True)
        totals = np.bincount(place[item[own]], weight[word[own]])
        self.kind = np.float64 if totals.max() * _FULL_VALUE < _EXACT else np.int64
        self.weights = np.zeros((len(self.words), len(items)), self.kind)
        self.weights[column, place[item[own]]] = weight[word[own]]
        self.most = self.weights.max(axis=1)


def _groups(item: np.ndarray, word: np.ndarray, weight: np.ndarray) -> list[_Group]:
    """Groups of items; those with the same rarest word come together."""
    order = np.lexsort((word, -weight[word], item))
    first = order[np.append(True, item[order][1:] != item[order][:-1])]
    by_word = item[first][np.lexsort((item[first], word[first]))]
    return [_Group(by_word[i : i + GROUP_ITEMS], item, word, weight) for i in range(0, len(by_word), GROUP_ITEMS)]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    _, order = np.unique(ids, return_inverse=True)
    return np.lexsort((order, -scores))[:k]


class _Leaves:
    """The documents of one batch in leaves and branches, with the largest value of each word below each."""

    def __init__(self, doc: np.ndarray, word: np.ndarray, value: np.ndarray, weight: np.ndarray, n_docs: int):
        # Documents with the same rarest word come together, so that few leaves hold a rare word.
        order = np.lexsort((-weight[word], doc))
        first = order[np.append(True, doc[order][1:] != doc[order][:-1])]
        self.order = doc[first][np.lexsort((value[first], word[first]))]
        place = np.zeros(n_docs, np.int64)
        place[self.order] = np.arange(len(self.order))
        by_place = np.argsort(place[doc], kind="stable")
        self.place, self.word, self.value = place[doc][by_place], word[by_place], value[by_place]
        n = -(-len(self.order) // LEAF_DOCUMENTS)
        self.leaves = np.zeros((n, len(weight)), np.int32)
        np.maximum.at(self.leaves, (self.place // LEAF_DOCUMENTS, self.word), self.value)
        self.branches = np.maximum.reduceat(self.leaves, np.arange(0, n, BRANCH_LEAVES), axis=0)
        self.ends = np.searchsorted(self.place, np.arange(n + 1) * LEAF_DOCUMENTS)

    def scores(self, leaves: np.ndarray, group: _Group) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents of the given leaves for all items of a group."""
        size = (self.ends[leaves + 1] - self.ends[leaves]).astype(np.int64)
        entry = np.repeat(self.ends[leaves] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        column = np.minimum(np.searchsorted(group.words, self.word[entry]), len(group.words) - 1)
        known = group.words[column] == self.word[entry]
        row = np.repeat(np.arange(len(leaves)), size) * LEAF_DOCUMENTS + self.place[entry] % LEAF_DOCUMENTS
        values = np.zeros((len(leaves) * LEAF_DOCUMENTS, len(group.words)), group.kind)
        values[row[known], column[known]] = self.value[entry][known]
        place = (leaves[:, None] * LEAF_DOCUMENTS + np.arange(LEAF_DOCUMENTS)).ravel()
        real = place < len(self.order)
        return self.order[place[real]], (values @ group.weights)[real]


def _search(ids: pa.Array, item: np.ndarray, word: np.ndarray, weight: np.ndarray, n_texts: int, n_words: int, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(item, word, weight)
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        weakest = np.ones(len(ids), np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            n, counts = batch.column(1).to_numpy(), batch.column(2).value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(n)), counts)
            if not len(doc):
                continue
            times = batch.column(3).flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * n[doc] * n_texts // n_words
            value = 1_000_000_000 * times // (1000 * times + 8 * length)
            tree = _Leaves(doc, batch.column(2).flatten().to_numpy(), value, weight, len(n))
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for group in groups:
                reach = tree.branches[:, group.words].astype(group.kind) @ group.most
                branches = np.flatnonzero(reach >= weakest[group.items].min())
                leaves = (branches[:, None] * BRANCH_LEAVES + np.arange(BRANCH_LEAVES)).ravel()
                leaves = leaves[leaves < len(tree.leaves)]
                reach = tree.leaves[np.ix_(leaves, group.words)].astype(group.kind) @ group.weights
                # The most promising leaves come first and raise the weakest scores for the rest.
                order = np.argsort(-reach.max(axis=1, initial=0), kind="stable")
                leaves, reach = leaves[order], reach[order]
                while len(leaves):
                    open_ = (reach >= weakest[group.items]).any(axis=1)
                    leaves, reach = leaves[open_], reach[open_]
                    rows, scores = tree.scores(leaves[:STEP_LEAVES], group)
                    leaves, reach = leaves[STEP_LEAVES:], reach[STEP_LEAVES:]
                    for i, own in zip(group.items.tolist(), scores.T):
                        good = own >= weakest[i]
                        if good.any():
                            before = best.get(i, (np.zeros(0, np.int64), names[:0]))
                            all_scores = np.append(before[0], own[good].astype(np.int64))
                            all_names = np.append(before[1], names[rows[good]])
                            top = _first(all_scores, all_names, k)
                            best[i] = all_scores[top], all_names[top]
                            if len(top) == k:
                                weakest[i] = all_scores[top[-1]]
        for i, (scores, names) in best.items():
            row = pa.array(np.full(len(scores), i))
            yield pa.RecordBatch.from_arrays([row, ids.take(row), pa.array(names, kind), pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    return run


def _search_pass(texts: DataFrame, asked: pa.Table, item_kind: str, k: int) -> DataFrame | None:
    """The best documents for the items of one pass."""
    item = np.repeat(np.arange(len(asked)), asked["words"].combine_chunks().value_lengths().to_numpy())
    wanted, word = np.unique(asked["words"].combine_chunks().flatten().to_numpy().view(np.uint64), return_inverse=True)
    id_kind = texts.schema["doc_id"].dataType.simpleString()
    counted = staged(texts.mapInArrow(_counted(wanted), f"doc_id {id_kind}, n bigint, word array<int>, times array<int>"), "counted")
    n_texts, n_words = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_texts:
        return None
    held = np.zeros(len(wanted), np.int64)
    for r in counted.select(F.explode("word").alias("word")).groupBy("word").count().collect():  # a row per wanted word at most
        held[r.word] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in held.tolist()])
    found = counted.where("size(word) > 0").mapInArrow(
        _search(asked["item_id"].combine_chunks(), item, word, weight, n_texts, n_words, k),
        f"item bigint, item_id {item_kind}, doc_id {id_kind}, score bigint",
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores for the text of each item.

    Words are lower-cased (A-Z) runs of digits, letters and non-ASCII characters.  A
    word that ``d`` of ``N`` documents hold weighs ``w = floor(1000 ln((2N + 2) / (2d + 1)))``.
    A document that has it ``t`` times scores ``w * (10^9 t div (1000 t + 8 m))`` for
    it, where ``m`` is 10 plus 90 times the document's length over the mean length,
    rounded down.  An item's score sums its distinct words.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, with fewer rows
    for an item that fewer documents share a weighted word with, and equal scores by
    ascending id.  Null and wordless texts are no documents and no items.  Documents
    without an id are left out; rows that share an id count as documents, or items,
    of their own.  Other columns are ignored.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    listed = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    kind = listed.schema["item_id"].dataType.simpleString()
    asked = staged(listed.mapInArrow(_item_words, f"item_id {kind}, words array<bigint>"), "asked")
    total = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = -(-total // PASS_WORDS)
    part = F.pmod(F.xxhash64("item_id", "words"), F.lit(max(passes, 1)))
    found = [_search_pass(texts, asked.where(part == i).toArrow(), kind, k) for i in range(passes)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score bigint")
    return reduce(DataFrame.unionByName, [x for x in found if x is not None] or [empty])

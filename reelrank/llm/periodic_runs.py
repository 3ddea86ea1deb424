"""Stretches of text that repeat with a fixed period, such as looping model output.

A run is a stretch of words equal to itself some words further on.  Most words of
a text cannot belong to one, since the words around them occur nowhere else
nearby.  Such words split the text into segments; within a segment, more words
turn out to be too rare, so splitting goes on until nothing changes.  Ordinary
prose is used up after a round or two, and only the segments that survive are
scanned for words that equal the word one lag further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tokens import AS_WRITTEN, FILLED_BYTES, Block, Words, blocks, mix, split_words

#: A run has this many words at least, and two periods.
MIN_WORDS = 12
#: Every word of a run lies in so many consecutive words that occur again one period away.
CONTEXT = MIN_WORDS // 2
#: Lags below this are scanned word by word, larger ones at anchors.
SHORT_LAGS = 8
#: Comparisons of anchors held in memory at once.
CHUNK = 1 << 21

_ODD = np.uint64(0xD6E8FEB86659FD93)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def frequent_segments(word: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments at words too rare to join a run, until none is left.

    ``word`` holds hashes and ``segment`` non-decreasing numbers.  Returns the
    places of the surviving words and their new segment numbers.
    """
    at = np.arange(len(word))
    while len(at) >= MIN_WORDS:
        last = len(at) - CONTEXT + 1
        around = np.zeros(last, np.uint64)
        for i in range(CONTEXT):
            around = around * _ODD + word[at[i : i + last]]
        start = np.flatnonzero(segment[:last] == segment[CONTEXT - 1 :])
        _, which, count = np.unique(mix(around[start]) + mix(segment[start].astype(np.uint64)), return_inverse=True, return_counts=True)
        again = start[count[which] > 1]
        cover = np.zeros(len(at) + 1, np.int32)
        cover[again] += 1
        cover[again + CONTEXT] -= 1
        stays = np.cumsum(cover[:-1]) > 0
        opens = stays.copy()
        opens[1:] &= ~stays[:-1] | (segment[1:] != segment[:-1])
        number = np.cumsum(opens)
        stays &= np.bincount(number[stays], minlength=len(at) + 1)[number] >= MIN_WORDS
        if stays.all():
            return at, segment
        at, segment = at[stays], number[stays]
    return at[:0], segment[:0]


def _stretches(word: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of all runs of the given period."""
    same = np.zeros(len(word) - lag + 2, np.int8)
    same[1:-1] = word[:-lag] == word[lag:]
    step = np.diff(same)
    first, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    long = end - first >= max(MIN_WORDS - lag, lag)
    return first[long], end[long] + lag


def _long_lags(word: np.ndarray, longest: int, known: list[tuple]) -> None:
    """Add to ``known`` the runs with periods from ``SHORT_LAGS`` on.

    For lags from k to 2k, every run has an anchor, a multiple of k/2, from which
    k/2 words equal those one lag further on.  So each lag needs only two
    comparisons per k words, and all lags together take n log n.  Hits are
    extended to both sides by hashes of 1, 2, 4, ... words.
    """
    hashes = [word]
    while 2 ** len(hashes) <= longest:
        half = 2 ** (len(hashes) - 1)
        hashes.append(mix(hashes[-1][:-half] * _ODD + hashes[-1][half:]))
    k = SHORT_LAGS
    while k <= longest // 2:
        gram = hashes[(k // 2).bit_length() - 1]
        ahead = np.lib.stride_tricks.sliding_window_view(np.append(gram, np.zeros(2 * k, np.uint64)), k)
        anchors = np.arange(0, len(gram), k // 2)
        covered = _reach([x for x in known if x[2] <= k // 2])
        for part in np.split(anchors, range(CHUNK // k, len(anchors), CHUNK // k)):
            row, lag = np.nonzero(ahead[part + k] == gram[part][:, None])
            at, lag = part[row], lag + k
            inside = (at + lag < len(gram)) & (lag <= longest // 2)
            # What a run of a shorter period spans has no longer one of its own.
            inside &= covered(at) < at + lag + k // 2
            at, lag = at[inside], lag[inside]
            right, left = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for j in reversed(range(len(hashes))):
                size, h = 2**j, hashes[j]
                one = np.minimum(at + right, len(h) - 1)
                two = np.minimum(at + lag + right, len(h) - 1)
                right += size * ((at + lag + right < len(h)) & (h[one] == h[two]))
                one = at - left - size
                left += size * ((one >= 0) & (h[np.maximum(one, 0)] == h[np.minimum(np.maximum(one, 0) + lag, len(h) - 1)]))
            long = left + right >= lag
            found = np.unique(np.stack([at - left, at + lag + right, lag], axis=1)[long], axis=0)
            known.extend(map(tuple, found.tolist()))
        k *= 2


def _reach(runs: list[tuple]):
    """Function from places to the furthest end of the runs that have begun there."""
    if not runs:
        return lambda at: np.zeros(len(at), np.int64)
    start, end = np.array(sorted((x[0], x[1]) for x in runs)).T
    end = np.append(0, np.maximum.accumulate(end))
    return lambda at: end[np.searchsorted(start, at, side="right")]


def find_runs(word: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """All runs as rows of first word, end and period, sorted; none crosses from one ``doc`` to the next."""
    at, segment = frequent_segments(word, doc)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # A word of its own between segments keeps runs from crossing.
    new = np.append(True, segment[1:] != segment[:-1])
    place = np.arange(len(at)) + np.cumsum(new)
    joined = mix(np.arange(len(at) + new.sum() + 1, dtype=np.uint64) * _GOLDEN + np.uint64(1))
    joined[place] = word[at]
    longest = int(np.bincount(np.cumsum(new)).max())
    known: list[tuple] = []
    for lag in range(1, min(SHORT_LAGS - 1, longest // 2) + 1):
        first, end = _stretches(joined, lag)
        known.extend(zip(first.tolist(), end.tolist(), [lag] * len(first)))
    _long_lags(joined, longest, known)
    if not known:
        return np.zeros((0, 3), np.int64)
    first, end, lag = np.array(known).T
    # Two periods, one a multiple of the other, find the same stretch; the smaller one counts.
    order = np.lexsort((lag, end, first))
    first, end, lag = first[order], end[order], lag[order]
    own = np.append(True, (first[1:] != first[:-1]) | (end[1:] != end[:-1]))
    origin = np.zeros(len(joined), np.int64)
    origin[place] = at
    runs = np.stack([origin[first[own]], origin[first[own]] + (end - first)[own], lag[own]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(block: Block, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one blank."""
    doc, start, end = words.doc[kept], words.start[kept], words.end[kept]
    follows = np.zeros(len(doc), bool)
    follows[:-1] = doc[1:] == doc[:-1]
    edges = np.zeros(len(block.data) + 1, np.int8)
    edges[start] += 1
    edges[end + follows] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = block.data.copy()
    data[end[follows]] = ord(" ")
    size = np.bincount(doc, weights=end - start + follows, minlength=block.n_docs).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(block.n_docs, pa.py_buffer(ends), pa.py_buffer(data[taken]))


def _runs_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = split_words(block, FILLED_BYTES, AS_WRITTEN)
            first, end, period = find_runs(words.hash, words.doc).T
            drop = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(drop, first + period, 1)
            np.add.at(drop, end, -1)
            counts = words.counts()
            own = words.doc[first] if len(first) else first
            ends = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=block.n_docs))]).astype(np.int32)
            fields = [first - (np.cumsum(counts) - counts)[own], end - first, period]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.n_docs),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends), runs),
                    _joined(block, words, np.cumsum(drop[:-1]) == 0),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of each text and keep only its first period.

    Words are parted by blanks (space, tab, line feed, vertical tab, form feed,
    carriage return) and compared as written.  A run is a stretch of consecutive
    words with smallest period p that has 12 words and two periods at least and
    that no neighbouring word extends.  Runs may overlap.

    Returns one row per row of ``docs``: ``doc_id`` as given, ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start and period), and
    ``collapsed``: the words that no run holds after its first period, joined by
    one blank.  Null and blank texts have no words, no runs and an empty
    ``collapsed``.  Null or repeated ids make no difference, and other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return rows.mapInArrow(_runs_of_batch, f"doc_id {kind}, n_words bigint, runs array<{run}>, collapsed string")

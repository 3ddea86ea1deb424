"""Vectorised words, word hashes and word n-grams over Arrow text columns.

Texts are handled as UTF-8 bytes in blocks of several documents, so that one
numpy call covers thousands of words.  A block never splits a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

#: Bytes that belong to words once A-Z are lower-cased: digits, letters, and all of non-ASCII text.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[0x80:] = True

#: Bytes that belong to words where only blanks part them.
FILLED_BYTES = np.ones(256, dtype=bool)
FILLED_BYTES[[0x20, *range(0x09, 0x0E)]] = False

AS_WRITTEN = np.arange(256, dtype=np.uint8)
LOWER = AS_WRITTEN.copy()
LOWER[ord("A") : ord("Z") + 1] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
PAD = 8


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Documents ``first`` to ``first + len(offsets) - 2`` of a batch; ``data`` has eight spare bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """One entry per word: document within the block, byte span and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_docs: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)

    def position(self) -> np.ndarray:
        """Index of each word within its document."""
        first = np.cumsum(self.counts()) - self.counts()
        return np.arange(len(self.doc)) - first[self.doc]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield Block(first, np.concatenate([data[low:high], np.zeros(PAD, np.uint8)]), offsets[first : last + 1] - low)
        first = last


def split_words(block: Block, word_bytes: np.ndarray = WORD_BYTES, letters: np.ndarray = LOWER) -> Words:
    """Map bytes by ``letters`` (by default A-Z to lower case) and find the maximal runs of word bytes of each document."""
    data = letters[block.data]
    size = len(data) - PAD
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = word_bytes[data[:size]]
    before, after = inside[:-2].copy(), inside[2:].copy()
    bounds = block.offsets[(block.offsets > 0) & (block.offsets < size)]
    before[bounds] = False
    after[bounds - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    doc = np.searchsorted(block.offsets, start, side="right") - 1
    return Words(doc, start, end, hash_spans(data, start, end), block.n_docs)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each byte span, eight bytes at a time; ``data`` ends with ``PAD`` spare bytes."""
    eight = np.ndarray((len(data) - PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    length = end - start
    out = mix(length.astype(np.uint64) + _GOLDEN + np.uint64(seed))
    at = np.arange(len(start))
    done = 0
    while len(at):
        left = np.minimum(length[at] - done, 8).astype(np.uint64)
        chunk = eight[start[at] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        out[at] = mix(out[at] * _GOLDEN + chunk)
        done += 8
        at = at[length[at] > done]
    return out


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one document, and the index of each run's first word."""
    if len(words.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words.hash) - n + 1
    out = np.full(last, np.uint64(n), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words.hash[k : k + last]
    first = np.flatnonzero(words.doc[:last] == words.doc[n - 1 :])
    return mix(out[first]), first

"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

Merging byte pairs is slow, but most of a corpus repeats a few thousand words.
Those are counted over all texts, merged once, and compiled into a minimal acyclic
transducer: an automaton in which words share prefixes and suffixes, and whose
edges carry numbers that add up to the word's row in a table of token ids.  It
lies in one file that tasks map into memory.  A text is cut into words, all its
distinct words walk through the automaton together, and only those that it does
not know are merged byte by byte.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import unicodedata
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.staging import staged
from reelrank.llm.tokens import Block, blocks, hash_spans
from reelrank.session import run_folder
from reelrank.sources.files import write_bytes

#: Words in the lexicon at most, and bytes in each of them; all others are merged when met.
LEXICON_WORDS = 1 << 16
LEXICON_BYTES = 32
#: Tokens decoded together, about.
DECODED_AT_ONCE = 1 << 17
#: After so many common steps, words that still merge are finished one by one.
COMMON_STEPS = 24

_OTHER, _LETTER, _NUMBER, _BLANK, _SPACE = range(5)
_BEFORE_TEXT = 9
_SECTIONS = ("edges", "targets", "skips", "final", "id_ends", "ids", "token_ends", "token_bytes", "pairs", "byte_ids", "classes", "special_ids", "special_ends", "special_bytes")


# --------------------------------------------------------------------------
# Words
# --------------------------------------------------------------------------


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Letter, number, blank, space or other for every code point, as the tokenizer sees them.

    Characters that Unicode has added lately are letters to some libraries only, so
    the tokenizer is asked about those.
    """
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(points)
    classes = np.full(0x110000, _OTHER, np.int32)
    for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _BLANK)):
        classes[[ord(c) for c in regex.findall(pattern, text)]] = kind
    classes[ord(" ")] = _SPACE
    for c in np.flatnonzero((classes == _LETTER) | (classes == _NUMBER)).tolist():
        if unicodedata.category(chr(c)) == "Cn":
            cuts = {span[1] for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(f"a{chr(c)}1")}
            classes[c] = _OTHER if len(cuts) == 3 else _LETTER if 2 in cuts else _NUMBER
    return classes


def word_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words start among code points; ``first`` marks the first character of each text.

    A word is a run of letters, of numbers or of other signs, with one space before
    it if there is one.  Other blanks are words of their own.  The English endings
    's 't 'm 'd 're 've 'll are words where no space or sign stands before them.
    """
    kind = classes[points]
    white = kind >= _BLANK
    last = np.append(first[1:], True)
    before = np.append(_BEFORE_TEXT, kind[:-1])
    before[first] = _BEFORE_TEXT
    white_before = (before == _BLANK) | (before == _SPACE)
    white_after = np.append(white[1:], True) | last
    starts = np.where(white, ~white_before | ~white_after, (before != kind) & (before != _SPACE))
    at = np.flatnonzero((points == ord("'")) & starts & ~last)
    if len(at):
        ahead = np.append(points, [0, 0])
        one, two = ahead[at + 1], np.where(last[at + 1], 0, ahead[at + 2])
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 2
        at, size = at[size > 0], size[size > 0]
        starts[at + 1] = False
        after = at + 1 + size
        starts[after[after < len(points)]] = True
    return starts


def _cut(block: Block, classes: np.ndarray, specials: re.Pattern | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and end byte of each word; a special token is a word."""
    size = int(block.offsets[-1])
    raw = block.data[:size].tobytes()
    found: dict[int, int] = {}
    if specials and specials.search(raw):
        for low, high in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            found |= {m.start(): m.end() for m in specials.finditer(raw, low, high)}
    begins = np.flatnonzero((block.data[:size] & 0xC0) != 0x80)
    points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
    first = np.zeros(len(points), bool)
    edges = chain(block.offsets.tolist(), found, found.values())
    edges = np.array([x for x in edges if x < size], np.int64)
    first[np.searchsorted(begins, edges)] = True
    starts = word_starts(points, first, classes)
    for span in found.items():
        low, high = np.searchsorted(begins, span)
        starts[low + 1 : high] = False
    start = begins[starts]
    return np.searchsorted(block.offsets, start, side="right") - 1, start, np.append(start[1:], size)


def _distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One word of each kind, the kind of every word, and how often each occurs."""
    _, one, which, count = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True, return_counts=True)
    return one, which, count


# --------------------------------------------------------------------------
# Merging and the transducer
# --------------------------------------------------------------------------


class Merger:
    """Merges the bytes of words into tokens, the earliest learnt pair of each word first."""

    def __init__(self, vocabulary: dict[str, np.ndarray]):
        """``vocabulary`` holds left, right and merged id of each pair in the order learnt, and the id of each byte."""
        left, right, merged = vocabulary["pairs"].reshape(-1, 3).astype(np.int64).T
        order = np.argsort(left << 32 | right)
        self.keys, self.ranks, self.merged = (left << 32 | right)[order], order, merged
        self.byte_ids = np.asarray(vocabulary["byte_ids"])
        self.specials = _specials(vocabulary)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the order learnt; unknown pairs come last."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each word has."""
        special = {i: self.specials[x] for i, x in enumerate(words) if x in self.specials}
        plain = [b"" if i in special else x for i, x in enumerate(words)]
        word = np.repeat(np.arange(len(plain)), [len(x) for x in plain])
        ids = self.byte_ids[np.frombuffer(b"".join(plain), np.uint8)]
        done = [(np.array(list(special), np.int64), np.array(list(special.values()), np.int64))]
        for _ in range(COMMON_STEPS):
            if not len(ids):
                break
            rank = np.append(np.where(word[1:] == word[:-1], self._rank(ids[:-1], ids[1:]), len(self.keys)), len(self.keys))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            going = best < len(self.keys)
            done.append((word[~going], ids[~going]))
            hit = (rank == best)[going]
            word, ids, rank = word[going], ids[going].copy(), rank[going]
            # Of equal tokens in a row, every other one takes its neighbour in.
            opens = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            at = np.flatnonzero(hit)
            at = at[(at - opens[np.searchsorted(opens, at, side="right") - 1]) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            word, ids = word[stays], ids[stays]
        for own in np.split(np.arange(len(ids)), np.flatnonzero(word[1:] != word[:-1]) + 1) if len(ids) else ():
            rest = self._finish(ids[own].tolist())
            done.append((np.full(len(rest), word[own[0]]), np.array(rest)))
        word, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def _finish(self, ids: list[int]) -> list[int]:
        """Merge what is left of one word, in n log n steps however long it is."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        known = {pair: rank for pair, rank in zip(self.keys.tolist(), self.ranks.tolist())}
        todo = [(known[a << 32 | b], i, a << 32 | b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if a << 32 | b in known]
        heapq.heapify(todo)
        while todo:
            rank, i, pair = heapq.heappop(todo)
            j = after[i]
            if ids[i] < 0 or j == len(ids) or ids[i] << 32 | ids[j] != pair:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    pair = ids[left] << 32 | ids[after[left]]
                    if pair in known:
                        heapq.heappush(todo, (known[pair], left, pair))
        return [x for x in ids if x >= 0]


def minimal_transducer(words: list[bytes]) -> dict[str, np.ndarray]:
    """Compile sorted distinct words into an automaton that numbers them in order.

    States that accept the same endings are one.  An edge is keyed by state and
    byte; the ``skips`` on a word's way add up to its number.  The last state is
    where every word starts.
    """
    states: dict[tuple, int] = {}
    accepted: list[int] = []

    def close(final: bool, edges: list) -> int:
        key = final, tuple(edges)
        if key not in states:
            states[key] = len(states)
            accepted.append(final + sum(accepted[target] for _, target in edges))
        return states[key]

    way: list[tuple[bool, list]] = [(False, [])]
    before = b""

    def close_from(depth: int) -> None:
        while len(way) > depth + 1:
            done = close(*way.pop())
            way[-1][1].append((before[len(way) - 1], done))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close_from(shared)
        way += [(i == len(word), []) for i in range(shared + 1, len(word) + 1)]
        before = word
    close_from(0)
    # The start is never shared, so that it is the last state.
    states[("start", tuple(way[0][1]))] = len(states)
    edges, targets, skips, final = [], [], [], []
    for state, (ends, out) in enumerate(states):
        final.append(ends is True)
        skip = int(ends is True)
        for byte, target in out:
            edges.append(state * 256 + byte)
            targets.append(target)
            skips.append(skip)
            skip += accepted[target]
    return {k: np.array(v, np.int32) for k, v in zip(_SECTIONS, (edges, targets, skips, final))}


def look_up(lexicon: dict[str, np.ndarray], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of each word in the lexicon, or -1; all words take one step at a time together."""
    edges, length = lexicon["edges"], end - start
    state = np.full(len(start), len(lexicon["final"]) - 1, np.int32)
    number = np.where((length > 0) & (length <= LEXICON_BYTES) & (len(edges) > 0), 0, -1)
    for i in range(LEXICON_BYTES):
        on = np.flatnonzero((number >= 0) & (length > i))
        if not len(on):
            break
        key = state[on] * 256 + data[start[on] + i]
        edge = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        known = edges[edge] == key
        number[on] = np.where(known, number[on] + lexicon["skips"][edge], -1)
        state[on] = lexicon["targets"][edge]
    return np.where((number >= 0) & (lexicon["final"][state] == 1), number, -1)


# --------------------------------------------------------------------------
# The lexicon file
# --------------------------------------------------------------------------


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)


def _vocabulary(tokenizer_file: str) -> dict[str, np.ndarray]:
    """Pairs, bytes, spellings and character classes of a tokenizer; each of its pairs must make a token of its own."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stated = json.load(f)
    tokenizer, ids, byte = Tokenizer.from_file(tokenizer_file), stated["model"]["vocab"], _byte_characters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"]]
    special = {x["content"].encode(): x["id"] for x in stated["added_tokens"]}
    spelled = {i: bytes(byte[c] for c in token) for token, i in ids.items()} | {i: x for x, i in special.items()}
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return {
        "token_ends": _offsets([len(x) for x in tokens]),
        "token_bytes": np.frombuffer(b"".join(tokens), np.uint8),
        "pairs": np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).reshape(-1),
        "byte_ids": np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])]),
        "classes": character_classes(tokenizer),
        "special_ids": np.array(list(special.values())),
        "special_ends": _offsets([len(x) for x in special]),
        "special_bytes": np.frombuffer(b"".join(special), np.uint8),
    }


def _specials(vocabulary: dict[str, np.ndarray]) -> dict[bytes, int]:
    raw, ends = vocabulary["special_bytes"].astype(np.uint8).tobytes(), vocabulary["special_ends"].tolist()
    return {raw[a:b]: i for a, b, i in zip(ends, ends[1:], vocabulary["special_ids"].tolist())}


def _pattern(vocabulary: dict[str, np.ndarray]) -> re.Pattern | None:
    specials = _specials(vocabulary)
    return re.compile(b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None


def _word_counts(classes: np.ndarray, specials: re.Pattern | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, start, end = _cut(block, classes, specials)
                short = end - start <= LEXICON_BYTES
                start, end = start[short], end[short]
                one, _, count = _distinct(block.data, start, end)
                raw = block.data.tobytes()
                words = [raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(count)], ["word", "n"])

    return run


def _most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """Words from the lowest frequency on that ``words`` of them reach at most, give or take a twelfth."""
    level = F.floor(8 * F.log2("n"))
    taken, lowest = 0, math.inf
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # 512 levels at most
        taken += r["count"]
        if taken > words:
            break
        lowest = r.level
    return counts.where(level >= lowest)


def build_lexicon(docs: DataFrame, tokenizer_file: str, text_column: str = "text", words: int = LEXICON_WORDS) -> str:
    """Write the vocabulary and a lexicon of the most frequent words of all texts to one file.

    ``tokenizer_file`` describes a byte-level BPE tokenizer in the JSON form of the
    tokenizers library.  The file lies in the session's shared folder and is sent
    to every executor.  Returns its name, which :func:`encode_texts` and
    :func:`decode_ids` take.  Which words it holds changes speed, never results;
    words that occur once are left out.
    """
    spark = docs.sparkSession
    parts = _vocabulary(tokenizer_file)
    spelled = docs.select(F.col(text_column).alias("text"))
    found = spelled.mapInArrow(_word_counts(parts["classes"], _pattern(parts)), "word binary, n bigint")
    counts = staged(found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    listed = sorted(bytes(r.word) for r in _most_frequent(counts, words).select("word").collect())
    ids, size = Merger(parts).merge(listed)
    parts |= minimal_transducer(listed) | {"id_ends": _offsets(size), "ids": ids}
    sizes = np.array([len(parts[name]) for name in _SECTIONS])
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    path = f"{run_folder(spark, 'lexicon')}/{name}"
    write_bytes(spark, path, np.concatenate([sizes, *(parts[x] for x in _SECTIONS)]).astype("<i4").tobytes())
    spark.sparkContext.addFile(path)
    return name


def _mapped(name: str) -> dict[str, np.ndarray]:
    """The sections of a lexicon file, mapped into memory."""
    every = np.memmap(SparkFiles.get(name), "<i4", "r")
    ends = len(_SECTIONS) + np.cumsum(every[: len(_SECTIONS)])
    return dict(zip(_SECTIONS, np.split(every[: ends[-1]], [len(_SECTIONS), *ends[:-1]])[1:]))


# --------------------------------------------------------------------------
# Encoding and decoding
# --------------------------------------------------------------------------


def _gather(ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the chosen rows of a ragged table, and the size of each row."""
    size = (ends[1:] - ends[:-1])[which].astype(np.int64)
    before = np.cumsum(size) - size
    return np.repeat(ends[which] - before, size) + np.arange(size.sum()), size


def _encoder(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _mapped(name)
        merger = Merger(lexicon)
        specials = _pattern(lexicon)
        for batch in batches:
            for block in blocks(batch.column(1)):
                doc, start, end = _cut(block, lexicon["classes"], specials)
                one, which, _ = _distinct(block.data, start, end)
                number = look_up(lexicon, block.data, start[one], end[one])
                rare = np.flatnonzero(number < 0)
                raw = block.data.tobytes()
                merged, merged_size = merger.merge([raw[a:b] for a, b in zip(start[one[rare]].tolist(), end[one[rare]].tolist())])
                known, size = _gather(lexicon["id_ends"], number[number >= 0])
                sizes = np.zeros(len(one), np.int64)
                sizes[number >= 0], sizes[rare] = size, merged_size
                flat = np.zeros(sizes.sum(), np.int32)
                from_lexicon = np.repeat(number >= 0, sizes)
                flat[from_lexicon] = lexicon["ids"][known]
                flat[~from_lexicon] = merged
                places, size = _gather(np.concatenate([[0], np.cumsum(sizes)]), which)
                ends = np.cumsum(np.bincount(doc, weights=size, minlength=block.n_docs)).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(flat[places]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n_docs), ids], ["doc_id", "ids"])

    return run


def _decoder(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _mapped(name)
        ends, spelled = lexicon["token_ends"], lexicon["token_bytes"].astype(np.uint8)
        for batch in batches:
            tokens = np.append(0, np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            first = 0
            while first < len(batch):
                # A few texts at a time, since every byte of theirs takes several words of memory.
                last = max(int(np.searchsorted(tokens, tokens[first] + DECODED_AT_ONCE, side="right")) - 1, first + 1)
                part = batch.slice(first, last - first)
                places, size = _gather(ends, part.column(1).flatten().to_numpy(zero_copy_only=False))
                raw = spelled[places].tobytes()
                cuts = np.append(0, np.cumsum(size))[tokens[first : last + 1] - tokens[first]].tolist()
                texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])
                first = last

    return run


def encode_texts(docs: DataFrame, lexicon: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: one row per row of ``docs``, with ``doc_id`` and ``ids``.

    The ids equal those of the tokenizer that the lexicon was built from, without
    added start or end tokens; a special token spelled out in a text becomes that
    token.  Null and empty texts have no ids.  Null or repeated document ids make
    no difference, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encoder(lexicon), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, lexicon: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row spell, special tokens included.

    Bytes that form no character become U+FFFD; a row without ids has an empty text.
    """
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decoder(lexicon), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")

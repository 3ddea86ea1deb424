"""Removal of passages that an earlier document already has, to the byte.

Every window of 50 bytes is filed under the smallest hash among its runs of 20
bytes, its anchor.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so a text falls into pieces of about seventeen windows.  Only
pieces whose anchor occurs in several documents are looked at.

The pieces of an anchor meet in one task.  A piece that an earlier document has as
well goes as a whole.  The others are written below each other with their anchors
in line.  Their suffixes are sorted column by column from the right:
each round puts one more symbol before every piece and sorts the order of the last
round by it alone.  The symbols that come next, read in that order, are the
pieces' Burrows-Wheeler transform.  Pieces that share a window stand side by side
when the round of its first symbol is done, so a common prefix of 50 bytes between
neighbours shows it.  Anchors of very many documents would fill a task; their
pieces and windows are compared by hashes across tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import discard, staged
from reelrank.llm.tokens import PAD, Block, blocks, hash_spans, mix

WINDOW = 50
ANCHOR = 20
#: Windows in one piece at most; text that repeats itself would make endless pieces.
MAX_PIECE = 32
#: Bytes that a window can have before its anchor, and columns of pieces in line.
BEFORE = WINDOW - ANCHOR
COLUMNS = BEFORE + WINDOW
#: Pieces sorted together, about, and documents of an anchor from which on it is compared across tasks.
TOGETHER = 1 << 15
CROWDED = 1 << 16


def _grams(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``ANCHOR`` bytes that start at the first ``n`` bytes."""
    eight = np.ndarray((len(data) - PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    return mix(mix(mix(eight[:n]) + eight[8 : 8 + n]) + eight[12 : 12 + n])


def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: document, first byte within the block, windows, anchor."""
    size = int(block.offsets[-1])
    if size < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = _grams(block.data, size - ANCHOR + 1)
    reach, wanted = 1, WINDOW - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.arange(len(least))
    doc = np.repeat(np.arange(block.n_docs), np.diff(block.offsets))[: len(least)]
    whole = start + WINDOW <= block.offsets[doc + 1]
    start, doc, least = start[whole], doc[whole], least[whole]
    new = np.ones(len(start), bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    place = np.arange(len(start)) - np.repeat(first, np.diff(np.append(first, len(start))))
    first = np.flatnonzero(place % MAX_PIECE == 0)
    return doc[first], start[first], np.diff(np.append(first, len(start))), least[first]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            doc, _, _, anchor = _pieces(block)
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=block.n_docs))]).astype(np.int32)
            anchors = pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n_docs), anchors], ["doc", "anchors"])


def _shared_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each text that have one of the anchors listed for it."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            own = batch.column(3).slice(block.first, block.n_docs)
            of = np.repeat(np.arange(block.n_docs), own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.uint64)
            wanted = mix(own.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + of)
            doc, start, n, anchor = _pieces(block)
            shared = np.isin(mix(anchor + doc.astype(np.uint64)), wanted)
            doc, start, n, anchor = doc[shared], start[shared], n[shared], anchor[shared]
            raw = block.data.tobytes()
            row = pa.array(block.first + doc)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row),
                    batch.column(2).take(row),
                    pa.array((start - block.offsets[doc]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array([raw[a : a + b + WINDOW - 1] for a, b in zip(start.tolist(), n.tolist())], pa.binary()),
                ],
                ["doc", "version", "at", "n", "anchor", "bytes"],
            )


def _in_line(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces as rows of bytes with their anchors in one column.

    Returns the piece of each row, the window that starts in its first column (below 0
    if that lies before the piece), the rows, and the rows as one buffer.  A piece that
    holds its anchor twice has two rows.
    """
    size = pieces["n"].to_numpy() + WINDOW - 1
    start = np.cumsum(size) - size
    data = np.frombuffer(b"".join(pieces["bytes"].to_pylist()) + bytes(PAD + COLUMNS), np.uint8)
    piece = np.repeat(np.arange(len(size)), size)
    at = np.flatnonzero(_grams(data, len(piece)) == pieces["anchor"].to_numpy().view(np.uint64)[piece])
    piece = piece[at]
    inside = at + ANCHOR <= start[piece] + size[piece]
    at, piece = at[inside], piece[inside]
    first = at - BEFORE
    buffer = np.zeros((len(at), COLUMNS + PAD), np.uint8)
    for column in range(COLUMNS):
        own = (first + column >= start[piece]) & (first + column < start[piece] + size[piece])
        buffer[own, column] = data[(first + column)[own]]
    return piece, first - start[piece], buffer[:, :COLUMNS], buffer


def _held_before(pieces: pa.Table) -> Iterator[pa.RecordBatch]:
    """Windows of pieces that a piece of a smaller document has as well, as runs."""
    size = pieces["n"].to_numpy() + WINDOW - 1
    data = np.frombuffer(b"".join(pieces["bytes"].to_pylist()) + bytes(PAD), np.uint8)
    spans = np.cumsum(size) - size, np.cumsum(size)
    text, check = (hash_spans(data, *spans, seed=i) for i in range(2))
    doc, at = pieces["doc"].to_numpy(), pieces["at"].to_numpy()
    order = np.lexsort((doc, check, text))
    new = np.append(True, (text[order][1:] != text[order][:-1]) | (check[order][1:] != check[order][:-1]))
    kind = np.cumsum(new) - 1
    later = doc[order[new]][kind] < doc[order]

    # The first holder may have a piece several times; what goes from one of them goes from each.
    own, own_kind = order[~later], kind[~later]
    found, window, run = _shared_windows(pieces.take(pa.array(order[new])).combine_chunks())
    times = np.bincount(own_kind)[found]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    twins = own[np.repeat(np.searchsorted(own_kind, found), times) + nth]
    copies = order[later]
    for row, start, n in ((copies, at[copies], pieces["n"].to_numpy()[copies]), (twins, at[twins] + np.repeat(window, times), np.repeat(run, times))):
        ids = [pieces[x].combine_chunks().take(pa.array(row)) for x in ("doc", "version")]
        yield pa.RecordBatch.from_arrays([*ids, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["doc", "version", "at", "n"])


def _shared_windows(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for pieces no two of which are equal: row of the piece, first window within it and number of windows."""
    piece, first, rows, buffer = _in_line(pieces)
    doc, n = pieces["doc"].to_numpy(), pieces["n"].to_numpy()
    columns = np.ascontiguousarray(rows.T)
    order, found = np.arange(len(piece)), []
    for column in reversed(range(COLUMNS)):
        order = order[np.argsort(columns[column][order], kind="stable")]
        if column > BEFORE:
            continue
        window = first[order] + column
        real = (window >= 0) & (window < n[piece[order]])
        row, window = order[real], window[real]
        if not len(row):
            continue
        opens = np.zeros(len(row), bool)
        opens[0] = True
        for part in (0, 8, 16, 24, 32, 40, WINDOW - 8):
            eight = np.ndarray((len(buffer),), "<u8", buffer, column + part, (buffer.shape[1],))[row]
            opens[1:] |= eight[1:] != eight[:-1]
        low = np.minimum.reduceat(doc[piece[row]], np.flatnonzero(opens))[np.cumsum(opens) - 1]
        later = low < doc[piece[row]]
        found.append(piece[row][later] * (2 * MAX_PIECE) + window[later])
    place = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1] + 1)) if len(place) else place
    run = np.diff(np.append(starts, len(place)))
    return place[starts] // (2 * MAX_PIECE), place[starts] % (2 * MAX_PIECE), run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pieces of each anchor; they come sorted by it, and an anchor is never split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            pieces = pa.Table.from_batches(held).combine_chunks()
            anchor = pieces["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield from _held_before(pieces.slice(0, whole).combine_chunks())
            held = pieces.slice(whole).to_batches()
    if sum(map(len, held)):
        yield from _held_before(pa.Table.from_batches(held).combine_chunks())


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of each piece."""
    for batch in batches:
        n = batch.column(3).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(batch.column(4).to_pylist()) + bytes(PAD), np.uint8)
        piece = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        size = n + WINDOW - 1
        start = (np.cumsum(size) - size)[piece] + nth
        row = pa.array(piece)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(row),
                batch.column(1).take(row),
                pa.array((batch.column(2).to_numpy(zero_copy_only=False)[piece] + nth).astype(np.int32)),
                pa.array(hash_spans(data, start, start + WINDOW).view(np.int64)),
                pa.array(hash_spans(data, start, start + WINDOW, seed=1).astype(np.uint32).view(np.int32)),
            ],
            ["doc", "version", "at", "window", "check"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the windows listed for each text and count what went."""
    for batch in batches:
        rows = []
        for text, found in zip(batch.column(1), batch.column(3)):
            raw = (text.as_py() or "").encode()
            edges = np.zeros(len(raw) + 1, np.int64)
            for x in found.as_py() or ():
                edges[x["at"]] += 1
                edges[x["at"] + x["n"] + WINDOW - 1] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), starts, np.frombuffer(raw, np.uint8)[~gone].tobytes() if starts else raw))
        sizes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _across_tasks(pieces: DataFrame) -> DataFrame:
    """Windows that smaller documents have as well, for anchors of any number of pieces.

    The smallest holder of each distinct piece stands for all, so only windows of
    those are compared, each by a hash of 96 bits.
    """
    pieces = staged(pieces.withColumns({"h1": F.xxhash64("bytes"), "h2": F.xxhash64("bytes", F.lit(1))}), "pieces")
    owners = staged(pieces.groupBy("anchor", "h1", "h2").agg(F.min("doc").alias("low")), "owners")
    held = pieces.join(owners, ["anchor", "h1", "h2"])
    known = staged(held.where("low < doc").select("doc", "version", "at", "n"), "known")
    first = staged(held.where("low = doc").select("doc", "version", "at", "n", "bytes"), "firsts")
    discard(pieces, owners)
    windows = first.mapInArrow(_windows, "doc long, version int, at int, window long, check int")
    lowest = windows.groupBy("window", "check").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    lowest = staged(lowest.select("window", "check", "low"), "windows")
    return known.unionByName(windows.join(lowest, ["window", "check"]).where("low < doc").select("doc", "version", "at", F.lit(1).alias("n")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut from each text what a document with a smaller id also has in 50 bytes or more.

    Texts are UTF-8 bytes; a byte goes if any 50-byte window over it also occurs
    in a smaller document as it was given.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, which may break a character at a cut).

    Null counts as empty.  The first of several copies stays whole.  Rows without
    an id, and repeats within one document or among rows of one id, lose nothing.
    Rows of one id may have different texts; each is cut on its own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), F.hash(text_column).alias("version"))
    held = texts.where("doc is not null").mapInArrow(_anchors, "doc long, anchors array<long>")
    held = held.select("doc", F.explode(F.array_distinct("anchors")).alias("anchor"))
    several = held.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count(F.lit(1)).alias("docs")).where("low < high")
    several = staged(several.select("anchor", "docs"), "anchors")
    crowded = staged(several.where(F.col("docs") > CROWDED).select("anchor"), "crowded")
    wanted = held.join(several, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))

    # A copy of a whole text goes as a whole, so only the first holder of each text is looked into.
    whole = texts.where("doc is not null and text is not null").select(
        "doc", "version", F.octet_length("text").alias("size"), F.xxhash64("text").alias("t1"), F.xxhash64("text", F.lit(1)).alias("t2")
    )
    whole = staged(whole, "whole")
    holders = whole.groupBy("t1", "t2").agg(F.min("doc").alias("low"))
    whole = staged(whole.join(holders, ["t1", "t2"]).select("doc", "version", "size", "low"), "holders")
    copies = whole.where(f"low < doc and size >= {WINDOW}").select("doc", "version", F.lit(0).alias("at"), (F.col("size") - (WINDOW - 1)).alias("n"))
    wanted = staged(wanted.join(whole.where("low = doc"), "doc", "left_semi"), "wanted")
    discard(several)
    piece = "doc long, version int, at int, n int, anchor long, bytes binary"
    pieces = texts.join(wanted, "doc").select("doc", "text", "version", "anchors").mapInArrow(_shared_pieces, piece)
    across = None
    if not crowded.isEmpty():
        # One row for so many documents of an anchor at least, so there are few.
        across = _across_tasks(pieces.join(crowded, "anchor", "left_semi"))
        pieces = pieces.join(crowded, "anchor", "left_anti")
    partly = pieces.select("doc", "version", "at", "n", "anchor", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    partly = staged(partly.mapInArrow(_compared, "doc long, version int, at int, n int"), "runs")
    discard(wanted)
    partly = partly if across is None else partly.unionByName(across)

    found = copies.distinct().unionByName(partly).groupBy("doc", "version").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    cut = texts.join(staged(found, "found"), ["doc", "version"], "left").select("doc", "text", "version", "found")
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

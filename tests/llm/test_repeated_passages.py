"""Removal of repeated passages against a dictionary of all windows, by both ways of comparing."""

from __future__ import annotations

import random

import pytest

from reelrank.llm import repeated_passages
from reelrank.llm.repeated_passages import WINDOW, remove_repeated_passages


def plain_removal(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    """Size, removed bytes, removed runs and the rest of every text."""
    first, out = {}, {}
    for doc in sorted(texts):
        raw = (texts[doc] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - WINDOW + 1):
            if first.setdefault(raw[i : i + WINDOW], doc) < doc:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("crowded, together", [(1 << 16, 1 << 15), (1 << 16, 10), (3, 50)])
def test_removal_equals_plain_windows(spark, data_root, monkeypatch, crowded, together):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id % 3 = 0").collect()}
    # Made-up texts whose passages repeat with short periods, at every offset.
    rng = random.Random(6)
    passages = ["ab" * 60, "a" * 130, "xyz" * 30 + "q", "é" * 55, "".join(rng.choices("ab", k=200))]
    for i in range(150):
        parts = [rng.choice(passages)[rng.randrange(40) : rng.randrange(50, 200)] for _ in range(3)]
        texts[10**6 + i] = "".join(x + rng.choice(["", "-", "ab", "a"]) for x in parts)
    got = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain_removal(texts)


def test_a_passage_held_twice_goes_twice(spark):
    """An earlier document has a part of the passage only, so both copies of it lose just that part."""
    rng = random.Random(4)
    texts: dict[int, str | None] = {}
    for i in range(0, 40, 2):
        passage = "".join(rng.choices("abcdefghij ", k=150))  # made-up text
        texts[i], texts[i + 1] = passage[40 : 95 + i], f"{passage}-{passage}"
    got = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain_removal(texts)

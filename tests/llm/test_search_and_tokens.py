"""Periodic runs, byte-pair encoding and ranked search against plain versions of each."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import ranked_search
from reelrank.llm.byte_pairs import LEXICON_BYTES, build_lexicon, decode_ids, encode_texts, look_up, minimal_transducer
from reelrank.llm.periodic_runs import collapse_periodic_runs
from reelrank.llm.ranked_search import best_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing each word at each lag."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[lag:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + lag - start >= max(12, 2 * lag):
                    found.setdefault((start, i + lag - start), lag)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def test_periodic_runs_equal_plain_search(spark):
    # Texts made up for this test: few distinct words, with loops written over them.
    rng = random.Random(5)
    texts: list[list[str]] = [[], ["a"] * 11, ["a"] * 12, ["a", "b"] * 300]
    for _ in range(150):
        words = [rng.choice("abcdefghij"[: rng.choice([2, 3, 10])]) for _ in range(rng.choice([13, 40, 250]))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.randint(1, 60)
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
        texts.append(words)
    rows = [(i if i % 9 else None, "\n".join(x), "x") for i, x in enumerate(texts)] + [(1, None, "x")]
    got = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for words, r in zip([*texts, []], got):
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_a_very_long_loop_is_one_run(spark):
    docs = spark.createDataFrame([("x", "one two  three\t" * 100_000)], "doc_id string, text string")
    found = collapse_periodic_runs(docs).first()
    assert ([tuple(x) for x in found.runs], found.collapsed) == ([(0, 300_000, 3)], "one two three")
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_transducer_numbers_its_words_and_shares_endings():
    words = sorted({f"{a}{b}ing".encode() for a in "abcdefgh" for b in ("", "walk", "talk")} | {b"a", b"\xc3\xa9"})
    lexicon = minimal_transducer(words)
    asked = [*words, b"", b"b", b"aing ", b"x" * 100, b"walk"]
    ends = np.cumsum([len(x) for x in asked])
    data = np.frombuffer(b"".join(asked) + bytes(LEXICON_BYTES), np.uint8)
    got = look_up(lexicon, data, np.append(0, ends[:-1]), ends)
    assert got.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert len(lexicon["final"]) < 25


@pytest.fixture(scope="module")
def pieces():
    # Odd pieces made up for this test, special tokens and rare characters among them.
    return [
        "'s", "'re", "'ll", "'", "'v", "'S", " ", "  ", "\n", "\r\n", "\t", " ", " ", "a", "don't", " the", "hello", "l", "é", "é", "日本語",
        "١٢", "½", "!", "''", "😀", "Ᲊ", "\x00", "�", "12345", "x" * 50, "<|endoftext|>", "<|endoftext",
    ]


@pytest.mark.parametrize("lexicon_words", [0, 40, 5000])
def test_tokens_equal_the_tokenizer(spark, pieces, lexicon_words):
    rng = random.Random(lexicon_words)
    texts = [None, "", *pieces, *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(1500))]
    texts += ["=" * 100_000, "".join(rng.choices("abcXYZ", k=20_000))]
    docs = spark.createDataFrame([(i % 50 or None, x) for i, x in enumerate(texts)], "doc_id int, text string").coalesce(1)
    lexicon = build_lexicon(docs, TOKENIZER, words=lexicon_words)
    model = Tokenizer.from_file(TOKENIZER)
    got = decode_ids(encode_texts(docs, lexicon), lexicon).collect()
    assert len(got) == len(texts)
    for text, r in zip(texts, got):
        assert (r.ids, r.text) == (model.encode(text or "", add_special_tokens=False).ids, text or "")


def test_ids_that_spell_no_character_and_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    lexicon = build_lexicon(none, TOKENIZER)
    assert encode_texts(none, lexicon).count() == 0
    broken = spark.createDataFrame([(1, [160, 64]), (2, None), (3, [])], "doc_id long, ids array<int>")
    model = Tokenizer.from_file(TOKENIZER)
    assert [r.text for r in decode_ids(broken, lexicon).orderBy("doc_id").collect()] == [model.decode([160, 64]), "", ""]


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def words(text):
        return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counted = [(i, words(t)) for i, t in docs if i is not None and words(t)]
    n, total = len(counted), sum(sum(x.values()) for _, x in counted)
    held = Counter(w for _, x in counted for w in x)
    rows = []
    for item, text in items:
        scores = []
        for i, x in counted:
            m = 10 + 90 * sum(x.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * x[w] // (1000 * x[w] + 8 * m)) for w in words(text) if x[w])
            if score:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("id_type, pass_words", [("long", 1 << 16), ("string", 60)])
def test_search_equals_plain_scoring(spark, monkeypatch, id_type, pass_words):
    monkeypatch.setattr(ranked_search, "PASS_WORDS", pass_words)
    # Made up for this test: many equal scores, since texts repeat.
    rng = random.Random(3)
    kind = int if id_type == "long" else str
    docs = [(kind(i), " ".join(f"W{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.choice([1, 5, 60])))) for i in range(1500)]
    docs += [(kind(i + 5000), docs[i][1]) for i in range(200)] + [(kind(9000), None), (kind(9001), "-"), (None, "w1 w2")]
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 8, 40])))) for i in range(40)] + [(41, None), (42, "unheard"), (43, "w1")]
    rows = spark.createDataFrame(docs, f"doc_id {id_type}, text string").selectExpr("*", "0 as score", "0 as n").repartition(3)
    got = best_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, 7)


def test_search_in_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "word")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert best_documents(none, some, item_column="doc_id").count() == 0
    assert best_documents(some, none, item_column="doc_id").count() == 0

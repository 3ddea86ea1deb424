"""Very long texts without blanks take time in proportion, and base spans equal plain patterns."""

from __future__ import annotations

import re
import time

import ahocorasick
import pytest

from reelrank.llm.personal_data import BASE_KINDS, find_personal_data
from reelrank.llm.toxicity import _HIDDEN, _figures


def _seconds(work) -> float:
    start = time.process_time()
    work()
    return time.process_time() - start


# Made-up texts that repeat a cue, a key prefix, an account cue, an address part or digits up to a megabyte.
@pytest.mark.parametrize("piece", ["password=", "secret:AKIA", "ACCT", "acct 1234-", "a@", "x://", "1.2", "+1 ", "é"])
def test_spans_of_one_kind_never_overlap_however_long_the_text(piece):
    text = piece * (1_000_000 // len(piece))
    spans: list = []
    assert _seconds(lambda: spans.extend(find_personal_data(text))) < 15
    for kind in {x[0] for x in spans}:
        own = [x[1:] for x in spans if x[0] == kind]
        assert all(a[1] <= b[0] for a, b in zip(own, own[1:]))


def test_unbroken_letters_take_one_pass():
    finder = ahocorasick.Automaton()
    finder.add_word("idiot", (5, frozenset({"word"})))
    finder.make_automaton()
    # Made up for this test, like the disguised words below.
    assert _seconds(lambda: _figures("字" * 1_000_000 + "1", finder)) < 10
    assert _HIDDEN.findall("you l0ser, b1tch3s 1diot x!!! abc 4a a4 a4a") == ["l0ser", "b1tch3s", "a4a"]


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits):
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
        return total % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]
    return sorted(found, key=lambda x: (x[1], BASE_KINDS.index(x[0])))


def test_base_spans_equal_plain_patterns(spark, data_root):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    assert sum(len(_plain_spans(t)) for t in texts) > 20
    for text in texts:
        assert [x for x in find_personal_data(text) if x[0] in BASE_KINDS] == _plain_spans(text)

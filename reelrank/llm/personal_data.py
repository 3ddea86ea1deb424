"""Personal data in texts: anchors found in one pass, then expanded by local parsers.

One Aho-Corasick automaton finds at-signs, ``://``, digits and cue words such as
``password``.  Each anchor starts a small parser that looks only at the
characters around it, so a text costs one pass however many kinds there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]

#: Words that announce an account number or a secret, if a separator and a value follow.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn")
SECRET_CUES = ("password", "passwd", "api_key", "apikey", "secret", "access_token")
KEY_ID_PREFIXES = ("AKIA", "ASIA")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = frozenset("0123456789 ().+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN = re.compile(r"[\x20().0-9+-]+")
# A match can start only where a run of digits starts, since the one before it takes whole runs.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[^\s/?#@]+")
_ACCOUNT = re.compile(r"(?:\s?(?:no\.?|number|id))?\s?[:=#]?\s?((?=[A-Z0-9-]{0,30}[0-9]{4})[A-Z0-9][A-Z0-9-]{5,33})(?![A-Za-z0-9])")
_SECRET = re.compile(r"\s?[:=]\s?([^\s,;\"']{6,})")
_KEY_ID = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(form, kind)
    for prefix in KEY_ID_PREFIXES:
        found.add_word(prefix, "key")
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phones among digits, blanks, dots, brackets and signs."""
    for m in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text, start, end):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of personal data as (kind, start, end) in characters, by start, then kind.

    Spans of one kind never overlap; those of different kinds may.
    """
    if not text:
        return []
    spans, email_end, numbers_end = [], 0, 0
    told_end = {"account": 0, "secret": 0}
    for last, anchor in _anchors().iter(text):
        after = last + 1
        if anchor == "digit":
            if last >= numbers_end:
                start = last
                while start > numbers_end and text[start - 1] in _NUMERIC:
                    start -= 1
                numbers_end = _NUMERIC_RUN.match(text, last).end()
                spans += _numbers(text, start, numbers_end)
        elif anchor == "email":
            start = last
            while start > email_end and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, after)):
                email_end = m.end()
                spans.append(("email", start, email_end))
        elif anchor == "login":
            if m := _LOGIN.match(text, after):
                spans.append(("login", *m.span()))
        elif anchor == "key":
            if last - 3 >= told_end["secret"] and (m := _KEY_ID.match(text, after)) and not text[last - 4 : last - 3].isalnum():
                told_end["secret"] = m.end()
                spans.append(("secret", last - 3, m.end()))
        elif last >= told_end[anchor] and (m := (_ACCOUNT if anchor == "account" else _SECRET).match(text, after)):
            # A cue within a value that is known already announces nothing more.
            told_end[anchor] = m.end()
            spans.append((anchor, *m.span(1)))
    return sorted(set(spans), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def mask_personal_data(text: str | None) -> str | None:
    """Put ``[KIND]`` in place of each span; spans that overlap become one, named for the first."""
    parts, end = [], 0
    for kind, start, stop in find_personal_data(text):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return text if not parts else "".join([*parts, text[end:]])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), x)) for x in find_personal_data(t.as_py())] for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])


def personal_data_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with ``doc_id`` and ``spans``, an array of (kind, start, end).

    Positions count characters (code points); ``end`` is exclusive.  Null and
    empty texts have no spans.  Every row is judged alone, so repeated and null
    ids come out as they went in.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_spans, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def masked(text: Column) -> Column:
    """The text with its personal data masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_personal_data, na_action="ignore")

    return mask(text)

"""The only Python that runs inside tasks.

Two small helpers that Spark has no built-in for: Unicode title folding
(NFC normalization, trimming, case folding) and the Misra-Gries frequency
summary.  Both work on Arrow batches.  The module is registered to be pickled
by value, so executors need no copy of this package.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle


def fold_titles(titles: pd.Series) -> pd.Series:
    """Unicode NFC form, trimmed of white space at both ends, case-folded."""
    return titles.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().casefold())


def prune_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters by subtracting the next-largest one."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(capacity: int):
    """A ``mapInPandas`` function emitting one task's frequency summary.

    Output rows are ``(movie_id, counter, 0)`` per kept counter plus one row
    ``(NULL, 0, rows)`` with the number of rows the task saw.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            ids = batch["movie_id"]
            rows += len(ids)
            counts = ids.dropna().astype("int64").value_counts()
            summary = prune_counters(summary.add(counts, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame(
            {"movie_id": summary.index.astype("int64"), "counter": summary.values.astype("int64"), "rows": 0}
        )
        total = pd.DataFrame({"movie_id": [None], "counter": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype(
            {"movie_id": "Int64", "counter": "int64", "rows": "int64"}
        )

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text quality by an additive model of single figures and pairs of them.

The model is a sum of lookup tables: one per figure of a text, and one per pair
of figures that explains what the single tables leave.  Training boosts shallow
trees in turn, one table at a time in small steps, so that each figure gets
credit for what it alone explains.  A score is a handful of table look-ups whose
parts can be read off one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import boosting
from reelrank.llm.quality_rules import text_figures
from reelrank.llm.samples import labelled_sample
from reelrank.llm.staging import staged

CYCLES = 60
PAIR_CYCLES = 20
MAX_PAIRS = 6
RATE = 0.3


#: Figures of a text that the model looks at, besides its number of words: counts and what they are set against.
SHARES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_cries", "n_words"),
    ("n_ends", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)


@dataclass
class AdditiveModel:
    """``base`` plus the entries of one table per figure and one per chosen pair, as log-odds."""

    edges: list[np.ndarray]
    base: float
    singles: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, figures: np.ndarray) -> np.ndarray:
        bins = boosting.binned(figures, self.edges)
        odds = self.base + self.singles[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            odds += table[bins[:, a], bins[:, b]]
        return boosting.logistic(odds)


def fit_additive_model(figures: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit the tables; without rows, every score is one half."""
    n = boosting.N_BINS
    width = figures.shape[1]
    share = (label.sum() + 1) / (len(label) + 2)
    model = AdditiveModel([np.zeros(0)] * width, float(np.log(share / (1 - share))), np.zeros((width, n)), {})
    if not len(label):
        return model
    model.edges = boosting.bin_edges(figures)
    bins = boosting.binned(figures, model.edges)
    odds = np.full(len(label), model.base)

    def step(columns: tuple[int, ...], depth: int) -> tuple[boosting.Tree, float]:
        p = boosting.logistic(odds)
        tree = boosting.grow(bins, label - p, p * (1 - p), columns, depth)
        return tree, float(((label - p) * boosting.values(tree, bins)).sum())

    grid = np.repeat(np.arange(n)[:, None], width, axis=1)
    for _ in range(CYCLES):
        for column in range(width):
            tree, _ = step((column,), 2)
            model.singles[column] += RATE * boosting.values(tree, grid)
            odds += RATE * boosting.values(tree, bins)
    gains = {pair: step(pair, 3)[1] for pair in combinations(range(width), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:MAX_PAIRS]:
        model.pairs[pair] = np.zeros((n, n))
    cells = np.zeros((n * n, width), int)
    for _ in range(PAIR_CYCLES):
        for (a, b), table in model.pairs.items():
            tree, _ = step((a, b), 3)
            cells[:, a], cells[:, b] = np.divmod(np.arange(n * n), n)
            table += RATE * boosting.values(tree, cells).reshape(n, n)
            odds += RATE * boosting.values(tree, bins)
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs`` (``doc_id``, ``text``) is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); up to 20,000 of
    them are used.  Returns ``doc_id`` and ``score``, one row per row of ``docs``.
    Null and empty texts are scored as texts without words.  Without labels every
    score is 0.5.  Ids, languages and sources play no part in a score.
    """
    shares = [(F.col(count) / F.greatest(F.col(of), F.lit(1))).alias(f"{count}_share") for count, of in SHARES]
    figures = staged(text_figures(docs).select("doc_id", F.col("n_words").cast("double").alias("words"), *shares), "figures")
    names = figures.columns[1:]
    sample = figures.join(labelled_sample(labels, "quality"), "doc_id").orderBy("doc_id", *names).toPandas()
    model = fit_additive_model(sample[names].to_numpy(float), sample["label"].to_numpy(float))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.scores(part[names].to_numpy(float))})

    return figures.mapInPandas(score, f"doc_id {figures.schema['doc_id'].dataType.simpleString()}, score double")

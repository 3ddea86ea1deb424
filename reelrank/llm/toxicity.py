"""Toxic texts by boosted trees over a few dense figures.

The lexicon of insults is learned: words, and beginnings of words, that occur in
toxic texts of the labelled sample far more often than in others.  Beginnings
catch inflected forms.  The trees see how densely a text uses the lexicon, how
close it stands to a second-person word, how often it hides behind digits or
signs (``l0ser``), and how much the text shouts.  Isotonic calibration on rows
the trees never saw turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import boosting
from reelrank.llm.samples import labelled_sample
from reelrank.llm.staging import staged

TREES = 60
DEPTH = 3
RATE = 0.2
#: Bounds of the learned lexicon: entries, toxic texts that must hold one, and how much more often than others.
LEXICON_SIZE = 2000
MIN_TEXTS = 5
MIN_RATIO = 20.0
STEM_LETTERS = (4, 5, 6)

#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "you're", "u", "tu", "toi", "vous", "du", "dich", "dir", "ihr", "tú", "te", "usted", "vosotros")
NEAR_CHARS = 40

FIGURES = ["words", "lexicon", "stems", "near_you", "hidden", "capitals", "cries", "signs"]

# Tried only where letters start, and never from fewer of them, so that long runs take one pass.
_HIDDEN = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$*!]++[^\W\d_][\w@$*!]*")
_PLAIN = str.maketrans("013457@$!*", "oieastasi ")
_WORDS = r"[^\p{L}\p{M}'’]+"


def learn_lexicon(texts: DataFrame) -> list[tuple[str, bool]]:
    """Words and stems typical of toxic texts, as (text, is a whole word).

    ``texts`` has ``text`` and ``label`` and is a bounded sample.
    """
    word = F.explode(F.array_distinct(F.split(F.lower("text"), _WORDS))).alias("word")
    stems = F.array(*(F.when(F.char_length("word") > n, F.struct(F.substring("word", 1, n).alias("entry"), F.lit(False).alias("whole"))) for n in STEM_LETTERS))
    entries = F.explode(F.array_append(F.array_compact(stems), F.struct(F.col("word").alias("entry"), F.lit(True).alias("whole"))))
    held = texts.select(F.monotonically_increasing_id().alias("row"), "label", word).where("char_length(word) > 2").select("row", "label", entries.alias("e"))
    counts = held.select("row", "label", "e.*").distinct().groupBy("entry", "whole").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    sizes = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    ratio = F.col("toxic") * ((sizes["other"] or 0) + 1) / ((F.col("other") + 0.5) * ((sizes["toxic"] or 0) + 1))
    best = counts.where((F.col("toxic") >= MIN_TEXTS) & (ratio >= MIN_RATIO)).orderBy(F.desc("toxic"), "entry", "whole").limit(LEXICON_SIZE)
    return [(r.entry, r.whole) for r in best.collect()]


def _measure(lexicon: list[tuple[str, bool]]) -> Callable:
    """Figures of each text, for :meth:`DataFrame.mapInArrow`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        kinds: dict[str, set[str]] = {}
        for entry, whole in lexicon:
            kinds.setdefault(entry, set()).add("word" if whole else "stem")
        for entry in SECOND_PERSON:
            kinds.setdefault(entry, set()).add("you")
        for entry, of in kinds.items():
            finder.add_word(entry, (len(entry), frozenset(of)))
        finder.make_automaton()
        for batch in batches:
            rows = np.array([_figures(text.as_py() or "", finder) for text in batch.column(1)], float).reshape(-1, len(FIGURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *FIGURES])

    return run


def _hits(text: str, finder: ahocorasick.Automaton) -> dict[str, list[int]]:
    """Where words of each kind start; a stem needs a word's start, a word both its ends."""
    found: dict[str, list[int]] = {"word": [], "stem": [], "you": []}
    for last, (length, kinds) in finder.iter(text):
        start = last - length + 1
        if start and text[start - 1].isalpha():
            continue
        ends = last + 1 == len(text) or not text[last + 1].isalpha()
        for kind in kinds:
            if kind == "stem" or ends:
                found[kind].append(start)
    return found


def _figures(text: str, finder: ahocorasick.Automaton) -> tuple[float, ...]:
    low = text.lower()
    found = _hits(low, finder)
    insults = np.unique(found["word"] + found["stem"])
    near = 0
    if len(insults) and found["you"]:
        you = np.array(found["you"])
        after = np.searchsorted(you, insults)
        gap = np.minimum(np.abs(insults - you[np.minimum(after, len(you) - 1)]), np.abs(insults - you[np.maximum(after - 1, 0)]))
        near = int((gap <= NEAR_CHARS).sum())
    hidden = 0
    if any(c in low for c in "013457@$!*"):
        hidden = sum(any(_hits(word.translate(_PLAIN), finder)[kind] for kind in ("word", "stem")) for word in _HIDDEN.findall(low))
    bytes_ = np.bincount(np.frombuffer(text.encode(errors="replace"), np.uint8), minlength=256)
    words, size = text.count(" ") + text.count("\n") + 1, max(len(text), 1)
    return (
        words,
        len(set(found["word"])) / words,
        len(set(found["stem"])) / words,
        near / words,
        hidden / words,
        bytes_[65:91].sum() / size,
        (bytes_[33] + bytes_[63]) / words,
        (bytes_[35:39].sum() + bytes_[42] + bytes_[64]) / words,
    )


@dataclass
class TreeModel:
    edges: list[np.ndarray]
    trees: list[boosting.Tree]
    base: float
    steps: np.ndarray
    levels: np.ndarray

    def odds(self, figures: np.ndarray) -> np.ndarray:
        bins = boosting.binned(figures, self.edges)
        return self.base + sum((RATE * boosting.values(tree, bins) for tree in self.trees), np.zeros(len(bins)))

    def scores(self, figures: np.ndarray) -> np.ndarray:
        odds = self.odds(figures)
        return np.interp(odds, self.steps, self.levels) if len(self.steps) else boosting.logistic(odds)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps that fit ``y`` best in order of ``x``, as points to interpolate between."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []
    for at, value in zip(x[order].tolist(), y[order].tolist()):
        blocks.append([value, 1, at, at])
        while len(blocks) > 1 and (blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1] or blocks[-2][3] == blocks[-1][2]):
            total, n, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], end]
    points = [(at, total / n) for total, n, start, end in blocks for at in dict.fromkeys((start, end))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def fit_trees(figures: np.ndarray, label: np.ndarray) -> TreeModel:
    """Boost trees on three quarters of the rows and calibrate on the rest."""
    share = (label.sum() + 1) / (len(label) + 2)
    model = TreeModel([np.zeros(0)] * figures.shape[1], [], float(np.log(share / (1 - share))), np.zeros(0), np.zeros(0))
    rest = np.arange(len(label)) % 4 == 0
    if len(label) < 8:
        return model
    train, target = figures[~rest], label[~rest]
    model.edges = boosting.bin_edges(train)
    # Most texts hold no insult at all, so zero needs a bin of its own.
    model.edges = [np.unique(np.append(edges, [0.0, *np.quantile(c[c > 0], [0.05, 0.25, 0.5])]))[: boosting.N_BINS - 1] if (c > 0).any() else edges for edges, c in zip(model.edges, train.T)]
    bins, odds = boosting.binned(train, model.edges), np.full(len(target), model.base)
    for _ in range(TREES):
        p = boosting.logistic(odds)
        tree = boosting.grow(bins, target - p, p * (1 - p), range(bins.shape[1]), DEPTH)
        model.trees.append(tree)
        odds += RATE * boosting.values(tree, bins)
    model.steps, model.levels = isotonic(model.odds(figures[rest]), label[rest])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs`` (``doc_id``, ``text``) is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); up to 20,000 of them are
    used.  Returns ``doc_id`` and ``score``, one row per row of ``docs``.  Null
    texts count as empty; with fewer than eight labels every text gets the same
    score.  Ids, languages and sources play no part in a score.
    """
    texts = docs.select("doc_id", "text")
    sample = labelled_sample(labels, "toxic")
    # The sample has a fixed number of rows at most, so it can go to every task.
    lexicon = learn_lexicon(staged(texts.join(F.broadcast(sample), "doc_id").select("text", "label"), "sample-texts"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    figures = staged(texts.mapInArrow(_measure(lexicon), f"doc_id {kind}, " + ", ".join(f"{name} double" for name in FIGURES)), "figures")
    known = figures.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), *FIGURES).toPandas()
    model = fit_trees(known[FIGURES].to_numpy(float), known["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in FIGURES])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return figures.mapInArrow(score, f"doc_id {kind}, score double")

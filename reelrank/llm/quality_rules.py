"""Text quality from rules that vote, weighed by how often they turn out right.

Each rule looks at one figure of a text and votes good or bad, or abstains.  An
expectation-maximisation over the vote patterns of all texts estimates how often
each rule's votes are right, without any labels: a rule is trusted as far as the
others agree with it.  A text then has a probability of being good, where a row
of hard filters would throw it out for a single odd figure.

Everything runs as DataFrame expressions; the driver sees only how many texts
share each pattern of votes, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import staged

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

#: Prior belief in a vote, as counts of right and wrong ones; it steadies rules that seldom vote.
_PRIOR_RIGHT, _PRIOR_WRONG = 9.0, 1.0
_ROUNDS = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use``, which may refer to it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three that occurs at least twice."""

    def covered(runs: Column) -> Column:
        """Words in the runs whose neighbour in sort order is an equal run."""
        twice = F.filter(
            runs,
            lambda x, i: (x["h"] == F.get(runs, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(runs, F.greatest(i - 1, F.lit(0)))["h"])),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")),
            lambda s: s["n"],
        )

    def runs(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    def repeated(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(placed, covered))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: bound(runs(h), repeated))


def text_figures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that the rules look at, one row per row of ``docs``; a null text counts as empty.

    Words are separated by ASCII blanks.  ``n_dup_lines`` counts lines with a
    word that equal an earlier one, ``n_repeat_words`` the words in three-word
    runs that occur at least twice, the first time included.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    words = F.array_remove(F.split("text", BLANKS), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    of_words = bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return split.select(
        "doc_id",
        F.inline(F.array(of_words)),
        of_lines.alias("lines"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[!?]").alias("n_cries"),
        count(r"[\p{L}][.!?:]+(?=[\x20\x09-\x0D]|$)").alias("n_ends"),
    ).select("*", "lines.*").drop("lines")


def _share(count: str, of: str = "n_words") -> Column:
    return F.coalesce(F.col(count) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0))


def _vote(good: Column | bool, bad: Column | bool) -> Column:
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.when(as_column(bad), -1).when(as_column(good), 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote from a text's figures: 1 good, -1 bad, 0 no opinion."""
    symbols, capitals, cries, ends = _share("n_symbols"), _share("n_capitals", "word_chars"), _share("n_cries"), _share("n_ends")
    repeats, copies = _share("n_repeat_words"), _share("n_dup_lines", "n_lines")
    letters = _share("word_chars")
    plain = (symbols < 0.05) & (capitals < 0.25) & (cries < 0.1) & (repeats < 0.3)
    return {
        "symbols": _vote(False, symbols > 0.1),
        "capitals": _vote(False, capitals > 0.35),
        "cries": _vote(False, cries > 0.15),
        "repeats": _vote(False, repeats > 0.4),
        "copied_lines": _vote(False, copies > 0.5),
        "word_length": _vote(letters.between(2.5, 12) & plain, ~letters.between(2, 20)),
        "sentences": _vote(ends.between(0.01, 0.4) & plain, ends > 0.6),
        "unsentenced": _vote(False, (ends < 0.002) & (F.col("n_words") > 100)),
        "odd_marks": _vote(plain, (symbols + cries) > 0.3),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """Share of good texts and each rule's accuracy, from vote patterns and their counts.

    Expectation-maximisation that starts at the majority of votes.  Accuracies
    stay between 0.5 and 1: a rule can be worthless, but not reliably wrong.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    good, right = 0.5, [_PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG)] * n_rules
    for _ in range(_ROUNDS):
        total, sum_good = 2.0, 1.0
        hits, votes = [_PRIOR_RIGHT] * n_rules, [_PRIOR_RIGHT + _PRIOR_WRONG] * n_rules
        for pattern, count in patterns:
            odds = math.log(good / (1 - good)) + sum(v * math.log(a / (1 - a)) for v, a in zip(pattern, right))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            total += count
            sum_good += count * p
            for i, v in enumerate(pattern):
                if v:
                    hits[i] += count * (p if v > 0 else 1 - p)
                    votes[i] += count
        good = sum_good / total
        right = [min(max(h / n, 0.5), 0.999) for h, n in zip(hits, votes)]
    return good, right


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Figures, probability of being good, and verdict of every text.

    Returns one row per row of ``docs`` with the columns of :func:`text_figures`,
    ``probability``, ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated three-word runs) and ``kept``: not failed, and good with a
    probability of 0.5 or more.  Null and empty texts fail.  Rows are judged one
    by one, so repeated and null ids are kept.
    """
    figures = staged(text_figures(docs, id_column, text_column), "figures")
    names, votes = zip(*rules().items())
    voted = figures.select("*", *(vote.alias(f"vote_{name}") for name, vote in zip(names, votes)))
    columns = [f"vote_{name}" for name in names]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*columns).count().collect()]
    good, right = estimate_accuracies(sorted(patterns))
    odds = F.lit(math.log(good / (1 - good)))
    for column, a in zip(columns, right):
        odds = odds + F.col(column) * F.lit(math.log(a / (1 - a)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = voted.withColumn("probability", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))

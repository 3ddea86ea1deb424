"""Exact two-decimal arithmetic.

Means are stored with two decimals and ranks move on a single cent, so every
rounding here is exact: sums are kept as decimals, divisions are integer
divisions on values scaled by 100, and ties round half away from zero.
Floating point only appears in the final DOUBLE columns, which hold values
of the form ``k / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type used to sum ratings exactly.  A double converts to the decimal
# it prints as (3.5 -> 3.5, 0.1 -> 0.1), which is the value the sender wrote.
EXACT = T.DecimalType(38, 12)
WIDE_INT = T.DecimalType(38, 0)


#: Ratings from this size on have no exact sum; doubles of that size hold no decimals either.
EXACT_BELOW = 1e15
#: Largest mean that the catalog's column holds, in cents.
MAX_MEAN_CENTS = 999
#: A batch mean from this size on cannot be blended into a mean that fits, whatever the stored count.
BLENDED_BELOW = 1e12


def exact_decimal(c: Column) -> Column:
    """A rating as an exact decimal, or NULL if it is too large for exact sums."""
    return F.when(F.abs(c) < EXACT_BELOW, c.cast(EXACT))


def has_exact_decimal(c: Column) -> Column:
    """Whether :func:`exact_decimal` keeps every digit: the rating is not too large and has twelve decimals at most."""
    return F.coalesce(exact_decimal(c).cast(T.DoubleType()) == c, F.lit(False))


def sum_parts(c: Column) -> tuple[Column, Column]:
    """Two aggregates that add up to the sum of all ratings: an exact one, and a DOUBLE one of ratings without exact decimals."""
    return F.sum(F.when(has_exact_decimal(c), exact_decimal(c))), F.sum(F.when(~has_exact_decimal(c), c))


def total(exact: Column, rest: Column) -> Column:
    """The sum of :func:`sum_parts` as DOUBLE; exact where all ratings have exact decimals."""
    return F.coalesce(exact.cast(T.DoubleType()) + rest, exact.cast(T.DoubleType()), rest)


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for a non-negative decimal ``a`` and positive ``b``.

    The remainder of two decimals is exact, so ``a - a mod b`` is an exact
    multiple of ``b`` and the final division has an integer result.
    """
    a = a.cast(EXACT)
    b = b.cast(WIDE_INT)
    return ((a - F.pmod(a, b)) / b).cast(WIDE_INT)


def div_round_half_away(num: Column, den: Column) -> Column:
    """``round(num / den)`` to a whole number, ties away from zero, exactly.

    ``num`` may be a decimal or an integer; ``den`` must be a positive integer.
    """
    num = num.cast(EXACT)
    den = den.cast(WIDE_INT)
    q = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def mean_cents(total: Column, count: Column) -> Column:
    """Cents of ``round(total / count, 2)``, half away from zero."""
    return div_round_half_away(total.cast(EXACT) * 100, count)


def cents_to_double(cents: Column) -> Column:
    return cents.cast(T.DoubleType()) / F.lit(100.0)


def double_to_cents(x: Column) -> Column:
    """Inverse of :func:`cents_to_double` for values that hold whole cents."""
    return F.round(x.cast(EXACT) * 100, 0).cast(WIDE_INT)


def cents_to_decimal(cents: Column, precision: int = 3) -> Column:
    return (cents.cast(WIDE_INT) / F.lit(100)).cast(T.DecimalType(precision, 2))


def round2_half_away(x: Column) -> Column:
    """Round a DOUBLE to two decimals, half away from zero, via its decimal form."""
    return F.round(x.cast(EXACT), 2)


def round2_double(x: Column) -> Column:
    """:func:`round2_half_away`, returned as DOUBLE; values too large for exact decimals stay as they are."""
    small = F.when(F.abs(x) < EXACT_BELOW, x)
    return F.when(F.abs(x) >= EXACT_BELOW, x).otherwise(round2_half_away(small).cast(T.DoubleType()))


def blend_cents(a: Column, n: Column, b_cents: Column, m: Column) -> Column:
    """Cents of the count-weighted blend of a stored mean and a batch mean.

    ``a`` is the stored two-decimal mean and ``n`` its count; a NULL mean or
    count gives the stored side zero weight.  ``b_cents`` is the batch mean in
    cents and ``m`` the batch count (at least 1).
    """
    has_store = a.isNotNull() & n.isNotNull()
    zero = F.lit(0).cast(WIDE_INT)
    a_cents = F.when(has_store, (a * 100).cast(WIDE_INT)).otherwise(zero)
    n_eff = F.when(has_store, n.cast(WIDE_INT)).otherwise(zero)
    num = a_cents * n_eff + b_cents.cast(WIDE_INT) * m.cast(WIDE_INT)
    return div_round_half_away(num, n_eff + m.cast(WIDE_INT))


def effective_count(a: Column, n: Column) -> Column:
    """Stored count as blending weighs it: zero when the mean or count is NULL."""
    return F.when(a.isNotNull() & n.isNotNull(), n.cast(T.LongType())).otherwise(F.lit(0).cast(T.LongType()))

"""Exact money arithmetic.

Money arrives as doubles holding whole cents. Sums run as ``decimal(18,2)``
so they do not depend on row order, and rounded means are computed in
integer cents with round-half-up, which no double rounding can disturb.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact decimal sum of a money column (an aggregate)."""
    return F.sum(money(c))


def unrounded_sum(c: Column) -> Column:
    """Sum that keeps parts of a cent and doesn't depend on row order (an aggregate)."""
    return F.sum(c.cast("decimal(28,10)")).cast("double")


def cents(c: Column) -> Column:
    return (money(c) * 100).cast("long")


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative longs."""
    rest = num - F.pmod(num, den)
    return (rest.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")


def ratio_r2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to 2 places, for integer ``num`` and positive ``den``.

    Null when ``den`` is 0 or null.
    """
    den = F.when(den > 0, den)
    mag = _floor_div(F.abs(num) * 200 + den, den * 2)
    return F.when(num < 0, -mag).otherwise(mag).cast("double") / F.lit(100.0)


def rounded_mean_money(total_cents: Column, n: Column) -> Column:
    """Mean of money values, rounded to cents: ``total_cents / n`` half-up, as a double."""
    den = F.when(n > 0, n)
    mag = _floor_div(F.abs(total_cents) * 2 + den, den * 2)
    return F.when(total_cents < 0, -mag).otherwise(mag).cast("double") / F.lit(100.0)


def percent_r2(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places."""
    return ratio_r2(part * 100, whole)


def exact_mean(total: Column, n: Column) -> Column:
    """Unrounded mean from an exact (decimal or integer) total and a count."""
    return F.try_divide(total.cast("double"), n.cast("double"))

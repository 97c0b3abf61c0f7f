"""Aggregate expressions with exactly defined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact sums of double metrics (feed metrics carry few decimals).
EXACT_SUM_TYPE = "decimal(38,12)"


def exact_times(c: Column, copies: Column) -> Column:
    """``copies`` times the exact decimal value of ``c``.

    A decimal product keeps all 12 decimals only if both factors are short
    enough. Values from 1e14 on have fewer decimals and take the second way.
    """
    short = c.try_cast("decimal(26,12)") * copies.cast("decimal(11,0)")
    return F.coalesce(short, (c.cast(EXACT_SUM_TYPE) * copies).cast(EXACT_SUM_TYPE))


def exact_mean(c: Column, copies: Column | None = None) -> Column:
    """Mean as the exact decimal sum divided by the number of non-null values, each counted ``copies`` times (or once).

    Summing decimals makes the result independent of partitioning and order,
    so two runs over the same rows give bit-identical means.
    """
    if copies is None:
        return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double") / F.count(c)
    return F.sum(exact_times(c, copies)).cast("double") / F.sum(F.when(c.isNotNull(), copies))


def changed(a: Column, b: Column, rel_tol: float | None = None) -> Column:
    """Null-safe 'differs' test; doubles may use a relative tolerance."""
    if rel_tol is None:
        return ~a.eqNullSafe(b)
    both = a.isNotNull() & b.isNotNull()
    far = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    nan_mismatch = F.isnan(a) != F.isnan(b)
    return F.when(both, nan_mismatch | (~F.isnan(a) & far)).otherwise(~a.eqNullSafe(b))

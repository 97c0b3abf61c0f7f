"""Repeatable fill values for missing or non-positive release metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of the whole numbers that replace a missing metric.
METRIC_RANGES = {
    "popularity": (1, 10),
    "vote_average": (1, 10),
    "vote_count": (1, 20),
}


def bounded_int(seed: int, key: Column, field: str, lo: int, hi: int) -> Column:
    """Uniform-looking whole number in ``[lo, hi]`` that depends only on its inputs.

    The draw is ``lo + v mod (hi - lo + 1)``, where ``v`` is the unsigned number
    written by the first 8 hex digits of ``md5('<seed>|<key>|<field>')``.
    """
    text = F.concat_ws("|", F.lit(str(seed)), key.cast("string"), F.lit(field))
    v = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.lit(lo) + F.pmod(v, F.lit(hi - lo + 1))


def needs_fill(c: Column) -> Column:
    """True when a metric is null, NaN, zero or negative."""
    return c.isNull() | F.isnan(c) | (c <= 0)

"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna based ``percentile_approx``; both merge
partial sketches map-side, so a hot group costs no more memory than any
other.

Heavy hitters use the frequent-items sketch behind ``approx_top_k``. It keeps a
fixed number of counters per task and merges them, in one pass over the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 1% error).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch.
ITEMS_TRACKED = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null ``col`` per ``keys`` (as a double)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, qs: list[float],
                     names: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count ``n`` and approximate quantiles of ``col`` per ``keys``."""
    pct = F.percentile_approx(col, qs, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, share: float, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """``item`` and ``share_est`` of the non-null values that hold about ``share`` of all rows or more.

    An estimate is never below the true share and at most
    ``3 / tracked`` above it, so no value holding ``share`` is missed.
    """
    listed = F.expr(f"approx_top_k(`{col}`, {math.floor(1 / share) + 1}, {tracked})")
    found = df.agg(listed.alias("top"), F.count(F.lit(1)).alias("n"))
    each = found.select(F.explode("top").alias("t"), "n")
    return each.select(F.col("t.item").alias("item"), (F.col("t.count") / F.col("n")).alias("share_est")).where(
        F.col("share_est") >= share
    )

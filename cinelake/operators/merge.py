"""Generic keyed merges of a batch into a table (no deletes).

Parquet tables cannot be merged in place, so a merge returns the new table,
which the caller writes to a new folder. A folded load of many batches (see
:func:`cinelake.operators.feed.fold_releases`) equals applying these merges
one batch after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """A batch row replaces the whole target row with the same key; new keys insert.

    The batch must hold at most one row per key (see :func:`last_per_key`).
    An empty batch leaves the target unchanged.
    """
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def last_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (the last arrival wins)."""
    cols = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in cols])
    agg = batch.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_last_wins(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge a batch whose keys may repeat: per key the last row by ``order`` wins."""
    dedup = last_per_key(batch, keys, order)
    return upsert(target, dedup.select(*[c for c in dedup.columns if c in target.columns]), keys)

"""Gapless numbering of very large groups without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.store import write_and_read

# Cells per group. A group of ten billion rows still numbers only about
# two million rows per window partition.
CELLS = 4096


def number_rows(df: DataFrame, group: str, key: str, name: str, seed: int = 0) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in a repeatable mixed order.

    Rows are dealt by a hash of ``key`` into ``CELLS`` cells per group. Each
    cell is numbered on its own and starts where the smaller cells' counts
    end, so a group holding most of the table is numbered by many tasks. A
    null group is a group of its own; rows equal in ``group`` and ``key``
    follow each other in any order.
    """
    cell: Column = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(CELLS)).cast("int")
    dealt = df.withColumn("_cell", cell)
    before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_cell"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_group", F.col("_cell").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(group, "_cell").orderBy(F.xxhash64(F.lit(seed + 1), F.col(key)), key)
    return (
        dealt.withColumn("_nth", F.row_number().over(within))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
        .withColumn(name, F.col("_offset") + F.col("_nth") - 1)
        .drop("_cell", "_nth", "_group", "_at", "_offset")
    )


def number_in_order(spark: SparkSession, df: DataFrame, order: list[Column], name: str, folder: str) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... over the whole table, sorted by ``order``.

    The table is sorted in ranges, one per task, and written to the new
    ``folder`` with each row's place in its range. Only the ranges' row counts
    are added up in one task. Rows equal in ``order`` follow each other in any
    order, which the written table then fixes.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = write_and_read(spark, ranges, folder).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(F.col("_range").alias("_start")).agg(F.count(F.lit(1)).alias("_rows"))
        .select("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    number = F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(offsets, F.col("_range") == F.col("_start")).withColumn(name, number).drop("_at", "_range", "_start", "_offset")

"""Data-quality checks that gate the change histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The checked (relation, column) pairs: three not-null checks and one unique check.
NOT_NULL_CHECKS = [
    ("top_10_most_popular_movies", "movie_id"),
    ("most_popular_genres", "genre_name"),
    ("avg_popularity_by_language", "original_language"),
]
UNIQUE_CHECKS = [("top_10_most_popular_movies", "movie_id")]


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str, keys: list[str] | None = None) -> DataFrame:
    """Repeated non-null values of ``col`` with their number of rows (``copies``)."""
    keys = keys or []
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys, col)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def null_count(df: DataFrame, relation: str, col: str, keys: list[str] | None = None) -> DataFrame:
    """One row (per ``keys``) with the number of null values of ``col``."""
    keys = keys or []
    return df.groupBy(*keys).agg(
        F.lit(relation).alias("relation"),
        F.lit(col).alias("column"),
        F.sum(F.col(col).isNull().cast("long")).alias("null_rows"),
    )


def not_null_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """Exactly one row per not-null check with its count of null values."""
    parts = [null_count(marts[rel], rel, col) for rel, col in NOT_NULL_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column", F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"))


def check_report(marts: dict[str, DataFrame]) -> DataFrame:
    """One pass-or-fail row per check: ``check, relation, column, failures, passed``.

    Not-null failures count offending rows; the unique failure counts
    repeated values. Histories may be updated only when every row passes.
    """
    nn = not_null_checks(marts).select(
        F.lit("not_null").alias("check"), "relation", "column", F.col("null_rows").alias("failures")
    )
    parts = [nn]
    for rel, col in UNIQUE_CHECKS:
        u = unique(marts[rel], col).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(u.select(F.lit("unique").alias("check"), F.lit(rel).alias("relation"),
                              F.lit(col).alias("column"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "passed", F.col("failures") == 0
    )


def all_passed(report: DataFrame) -> bool:
    """True when every check of a (four-row) report passed."""
    return report.filter(~F.col("passed")).isEmpty()

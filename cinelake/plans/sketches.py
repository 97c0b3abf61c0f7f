"""Approximate reports over the landed tables and the loaded releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import sketches as sk
from cinelake.operators.staging import explode_genres
from cinelake.plans.model import Landed, Pipeline

# Smallest share of all lines that a reported title text holds.
HEAVY_SHARE = 0.01


def approx_distinct_movies_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct movies per genre after the title join (fan-out counts once)."""
    ex = explode_genres(Pipeline(spark, sf_dir).counted_staging)
    return sk.approx_distinct(ex, ["genre"], "movie_id", "distinct_movies_est")


def approx_distinct_titles_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct title ids per title type over every dump line."""
    d = Landed(spark, sf_dir).title_dump
    return sk.approx_distinct(d, ["titleType"], "tconst", "distinct_titles_est")


def approx_popularity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile popularity of loaded releases per language."""
    rel = Pipeline(spark, sf_dir).releases
    return sk.approx_quantiles(rel, ["original_language"], "popularity", [0.5, 0.9, 0.99],
                               ["p50", "p90", "p99"])


def approx_title_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Title texts holding at least 1% of all dump lines, found in one bounded-memory pass."""
    found = sk.heavy_hitters(Landed(spark, sf_dir).title_dump, "primaryTitle", HEAVY_SHARE)
    return found.withColumnRenamed("item", "primary_title")

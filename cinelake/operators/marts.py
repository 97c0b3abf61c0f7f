"""The analytics marts built from staging, and their close relatives.

Means are exact decimal sums divided by row counts (see
:func:`cinelake.functions.stats.exact_mean`), so they do not depend on
partitioning. ``keys`` lets every mart be built for many refreshes at once
(for example per week), grouping by those columns as well. A staging row with
``copies`` counts as that many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.stats import exact_mean
from cinelake.operators.staging import copies_of, explode_genres

TOP_K = 10


def avg_popularity_by_language(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean popularity and row count per original language (exact text)."""
    keys = keys or []
    return staging.groupBy(*keys, "original_language").agg(
        exact_mean(F.col("popularity"), copies_of(staging)).alias("avg_popularity"),
        F.sum(copies_of(staging)).alias("movie_count"),
    )


def order_language_mart(df: DataFrame) -> DataFrame:
    """Highest mean first, then language."""
    return df.orderBy(F.desc_nulls_first("avg_popularity"), F.asc("original_language"))


def avg_vote_count_by_genre(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean vote count per exploded genre."""
    keys = keys or []
    return explode_genres(staging, keys).groupBy(*keys, "genre").agg(
        exact_mean(F.col("vote_count"), copies_of(staging)).alias("avg_vote_count")
    )


def most_popular_genres(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count and mean popularity per exploded genre, named ``genre_name``."""
    keys = keys or []
    return (
        explode_genres(staging, keys)
        .groupBy(*keys, F.col("genre").alias("genre_name"))
        .agg(
            F.sum(copies_of(staging)).alias("movie_count"),
            exact_mean(F.col("popularity"), copies_of(staging)).alias("avg_popularity"),
        )
    )


def order_genre_mart(df: DataFrame) -> DataFrame:
    """Most popular genre first, then genre name."""
    return df.orderBy(F.desc_nulls_first("avg_popularity"), F.asc("genre_name"))


def movies_by_genre(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count of exploded rows with a movie id, per genre (not a distinct count)."""
    keys = keys or []
    return explode_genres(staging, keys).groupBy(*keys, "genre").agg(
        F.sum(F.when(F.col("movie_id").isNotNull(), copies_of(staging)).otherwise(0)).alias("movie_count")
    )


def movies_by_release_year(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count and mean popularity per calendar year of release."""
    keys = keys or []
    return staging.groupBy(*keys, F.year("release_date").alias("release_year")).agg(
        F.sum(copies_of(staging)).alias("total_movies"),
        exact_mean(F.col("popularity"), copies_of(staging)).alias("avg_popularity"),
    )


def order_year_mart(df: DataFrame) -> DataFrame:
    """Newest year first."""
    return df.orderBy(F.desc_nulls_first("release_year"))


def genre_language_popularity(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count and mean popularity per (genre, original language)."""
    keys = keys or []
    ex = explode_genres(staging, keys, extra=["original_language"])
    return ex.groupBy(*keys, "genre", "original_language").agg(
        F.sum(copies_of(staging)).alias("rows"),
        exact_mean(F.col("popularity"), copies_of(staging)).alias("avg_popularity"),
    )


def language_year_popularity(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count and mean popularity per (original language, release year)."""
    keys = keys or []
    return staging.groupBy(*keys, "original_language", F.year("release_date").alias("release_year")).agg(
        F.sum(copies_of(staging)).alias("total_movies"),
        exact_mean(F.col("popularity"), copies_of(staging)).alias("avg_popularity"),
    )


MOVIE_COLUMNS = [
    "movie_id",
    "movie_title",
    "release_date",
    "original_language",
    "vote_count",
    "vote_average",
    "popularity",
]


def latest_per_movie(staging: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per movie id: its staging row with the latest release date.

    The title columns are dropped. Rows of one movie agree on the kept
    columns, so a grouped ``max`` over ``(release_date, ...)`` picks the row
    and removes fan-out duplicates in one partial aggregation.
    """
    keys = keys or []
    cols = [c for c in MOVIE_COLUMNS if c != "movie_id"]
    packed = F.struct(*cols)
    agg = staging.groupBy(*keys, "movie_id").agg(F.max(packed).alias("_r"))
    return agg.select(*keys, "movie_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def _ranked(df: DataFrame, k: int, keys: list[str], cols: list[str]) -> DataFrame:
    if "copies" in df.columns:
        # Every row stands for at least one, so the best k rows come from the best k of these.
        best = _ranked(df.withColumnRenamed("copies", "_copies"), k, keys, [*cols, "_copies"])
        each = F.explode(F.array_repeat(F.lit(1), F.least("_copies", F.lit(k)).cast("int"))).alias("_one")
        df = best.select(*keys, *cols, each)
    order = [F.desc_nulls_first("popularity"), F.asc("movie_id")]
    if not keys:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*keys, "rank", *cols)


def top_movies(staging: DataFrame, k: int = TOP_K, keys: list[str] | None = None,
               cols: list[str] | None = None) -> DataFrame:
    """The ``k`` most popular staging rows, ties by movie id; fan-out rows may repeat a movie.

    Without ``keys`` this is a sort-limit (``TakeOrderedAndProject``); with
    ``keys`` a per-key rank whose limit Spark applies before the shuffle.
    """
    cols = cols or ["movie_id", "movie_title", "release_date", "popularity"]
    return _ranked(staging, k, keys or [], cols)


def top_movies_distinct(staging: DataFrame, k: int = TOP_K, keys: list[str] | None = None,
                        cols: list[str] | None = None) -> DataFrame:
    """The ``k`` most popular distinct movies (ranked over :func:`latest_per_movie`)."""
    cols = cols or ["movie_id", "movie_title", "release_date", "popularity"]
    return _ranked(latest_per_movie(staging, keys), k, keys or [], cols)
